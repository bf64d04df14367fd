"""Brute-force reference implementations of the searches and model fits, for data that fits in memory."""

import re
from collections import defaultdict

import numpy as np


def trigram_similarity(left: str, right: str) -> float:
    """Return the trigram Jaccard similarity of two normalised names."""
    left_grams, right_grams = (_trigrams(name) for name in (left, right))
    return (
        len(left_grams & right_grams) / len(left_grams | right_grams)
        if left_grams and right_grams
        else 0.0
    )


def standardise_cross_sections(
    cross_sections: dict[tuple, dict[str, float]],
) -> tuple[list[tuple], list[str], np.ndarray]:
    """Return the keys, regions and z-score matrix of the cross-sections with at least ten distinct values."""
    keys = sorted(
        key for key, values in cross_sections.items() if len(set(values.values())) >= 10
    )
    regions = sorted({region for key in keys for region in cross_sections[key]})
    matrix = np.zeros((len(keys), len(regions)))
    for index, key in enumerate(keys):
        values = np.array(list(cross_sections[key].values()))
        matrix[index, [regions.index(name) for name in cross_sections[key]]] = (
            values - values.mean()
        ) / values.std()
    return keys, regions, matrix


def assert_matches_near_optimal(
    matches: list[dict], cross_sections: dict[tuple, dict[str, float]]
) -> None:
    """Assert that each match has a different code and the correct similarity, and 95% are within 0.02 of the best."""
    keys, _, matrix = standardise_cross_sections(cross_sections)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    codes = np.array([code for code, _ in keys])
    index_by_key = {key: index for index, key in enumerate(keys)}
    assert sorted((row["indicator_code"], row["subsection"]) for row in matches) == keys
    near_optimal_count = 0
    for row in matches:
        key = row["indicator_code"], row["subsection"]
        cosines = unit_vectors @ unit_vectors[index_by_key[key]]
        assert row["region_count"] == len(cross_sections[key])
        assert row["match_code"] not in (None, row["indicator_code"])
        assert (
            abs(
                row["similarity"]
                - cosines[index_by_key[row["match_code"], row["match_subsection"]]]
            )
            < 1e-9
        )
        near_optimal_count += row["similarity"] >= cosines[codes != key[0]].max() - 0.02
    assert near_optimal_count >= 0.95 * len(matches)


def assert_clusters_near_optimal(
    assignments: list[dict], cross_sections: dict[tuple, dict[str, float]]
) -> None:
    """Assert that eligible regions form five converged clusters with a cost within 25% of the best k-means restart."""
    keys, regions, matrix = standardise_cross_sections(cross_sections)
    counts = {
        name: sum(name in cross_sections[key] for key in keys) for name in regions
    }
    assert {row["object_name"]: row["profile_count"] for row in assignments} == {
        name: count for name, count in counts.items() if 2 * count >= len(keys)
    }
    if not assignments:
        return
    points = matrix.T[[regions.index(row["object_name"]) for row in assignments]]
    clusters = np.array([row["cluster"] for row in assignments])
    assert set(clusters) == set(range(5))
    distances = _distances_to_centroids(points, clusters)
    assert np.allclose(
        [row["distance"] for row in assignments],
        distances[np.arange(len(points)), clusters],
    )
    assert np.allclose([row["distance"] for row in assignments], distances.min(axis=1))
    assert distances.min(axis=1).sum() <= 1.25 * min(
        _k_means_cost(points, seed) for seed in range(100)
    )


def fit_two_way_fixed_effects(cells: list[tuple[str, int, float]]) -> np.ndarray:
    """Return fitted values for (region, year, value) cells from an OLS fit of log values on region and year dummies."""
    regions, years, values = zip(*cells)
    dummies = [
        np.array(factor) == level
        for factor in (regions, years)
        for level in set(factor)
    ]
    design = np.array(dummies, dtype=float).T
    return np.exp(design @ np.linalg.lstsq(design, np.log(values), rcond=1e-10)[0])


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack.extend(neighbours[node])
    return component_ids


def _trigrams(name: str) -> set[str]:
    normalised = re.sub(r"[\W_]+", " ", name.lower().replace("ё", "е")).strip()
    return {normalised[start : start + 3] for start in range(len(normalised) - 2)}


def _distances_to_centroids(points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in np.unique(clusters)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def _k_means_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).permutation(points)[:5]
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    for _ in range(20):
        distances = _distances_to_centroids(points, distances.argmin(axis=1))
    return distances.min(axis=1).sum()
