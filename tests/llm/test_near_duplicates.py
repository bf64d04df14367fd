from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, lit

from statpanel.llm import linking, near_duplicates, queries
from statpanel.llm.minhash import SimilarityConfig, minhash_signature
from statpanel.llm.near_duplicates import (
    BlockSize,
    drop_near_duplicates,
    near_duplicate_groups,
)
from statpanel.llm.overlap import confirm_links, find_cross_component_candidates
from statpanel.plans.staging import checkpoint
from tests import brute_force
from tests.comparing import get_query_plan, rows
from tests.llm.corpus import (
    assert_columns_preserved,
    make_corpus,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_similar_pairs(documents, threshold_percent: int) -> list[tuple]:
    shingle_sets = [
        (doc_id, shingles(text)) for doc_id, text, *_ in documents if doc_id is not None
    ]
    inverted_index = defaultdict(list)
    for i, (_, doc_shingles) in enumerate(shingle_sets):
        for shingle in doc_shingles:
            inverted_index[shingle].append(i)
    intersection_sizes = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    return [
        (shingle_sets[left][0], shingle_sets[right][0])
        for (left, right), overlap in intersection_sizes.items()
        if 100 * overlap
        >= threshold_percent
        * (len(shingle_sets[left][1]) + len(shingle_sets[right][1]) - overlap)
    ]


def brute_force_duplicate_groups(documents, threshold_percent: int) -> Counter:
    component_ids = brute_force.components(
        {row[0] for row in documents} - {None},
        brute_force_similar_pairs(documents, threshold_percent),
    )
    return Counter(
        (
            doc_id,
            len(shingles(text)),
            component_ids.get(doc_id),
            component_ids.get(doc_id) == doc_id,
        )
        for doc_id, text, *_ in documents
    )


def make_numbered_words(name: str, start: int, end: int) -> str:
    return " ".join(f"{name}{number}" for number in range(start, end))


@pytest.fixture
def cell_sizes(monkeypatch):
    """Record the number of documents per cell for each call to `confirm_links`."""
    sizes = []

    def confirm_links_spy(cells, similarity):
        cells = checkpoint(cells)
        sizes.append([size for _, size in cells.groupBy("cell").count().collect()])
        return confirm_links(cells, similarity)

    monkeypatch.setattr(near_duplicates, "confirm_links", confirm_links_spy)
    return sizes


def test_duplicate_groups_match_brute_force_on_full_corpus(spark, ordinary_dir, duck):
    documents = duck.sql("SELECT doc_id, text FROM documents").fetchall()
    assert Counter(
        rows(queries.near_duplicates(spark, ordinary_dir))
    ) == brute_force_duplicate_groups(documents, 85)


def test_edge_cases_match_brute_force_with_small_blocks(spark, cell_sizes):
    rng = Random(2)
    template = generate_text("template", 120)
    texts = [
        *(
            make_numbered_words("chain", start, start + 104)
            for start in range(0, 200, 7)
        ),
        *(make_numbered_words("on", 0, end) for end in (21, 24)),
        *(make_numbered_words("below", 0, end) for end in (88, 104)),
        *[
            "One two",
            "ONE\ttwo ",
            "one two three",
            "É a",
            "é a",
            "x x x x x",
            "x x x x x x x",
        ],
        *[generate_text("copied", 30)] * 30,
        *(
            replace_random_words(template, rng.choice([1, 2, 2, 3, 6]), seed)
            for seed in range(250)
        ),
        *(
            replace_random_words(template, 3, seed % 9).rsplit(" ", seed % 13)[0]
            for seed in range(40)
        ),
    ]
    rng.shuffle(texts)
    documents = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (906, generate_text("copied", 30)),
        *[(950, template)] * 60,
    ]
    groups_df = near_duplicate_groups(
        make_corpus(spark, documents), SimilarityConfig(0.85), BlockSize(documents=8)
    )
    assert Counter(rows(groups_df)) == brute_force_duplicate_groups(documents, 85)
    assert len(cell_sizes) == 2 and max(map(max, cell_sizes)) < 40


def test_large_near_duplicate_group_scales_linearly(spark, cell_sizes):
    original = generate_text("popular", 150)
    copies = [
        original,
        *(
            replace_random_words(original, [1, 2, 6, 12][seed % 4], seed)
            for seed in range(3000)
        ),
    ]
    groups_df = near_duplicate_groups(
        make_corpus(spark, copies), SimilarityConfig(0.85), BlockSize(documents=64)
    )
    assert groups_df.filter("component_id = 0").count() >= 1501
    assert max(map(max, filter(None, cell_sizes))) < 200
    assert sum(map(sum, cell_sizes)) < 8 * len(copies)


@pytest.mark.parametrize("bridges", [1, 10, 10**6])
def test_connected_components_are_independent_of_bridges_per_cell(
    spark, monkeypatch, bridges
):
    monkeypatch.setattr(linking, "CELL_BRIDGES", bridges)
    groups = [Random(seed).sample(range(-200, 200), 3) for seed in range(80)]
    edges = [(doc_id, min(group)) for group in groups for doc_id in group]
    components_df = linking.find_connected_components(
        spark.createDataFrame(edges, "doc_id long, partner long")
    )
    assert rows(components_df) == sorted(
        brute_force.components({doc_id for doc_id, _ in edges}, edges).items()
    )


def test_prefix_filter_keeps_near_duplicates_and_drops_template_only_matches(spark):
    template = generate_text("template", 60)
    documents = list(
        enumerate(f"{template} {generate_text(seed, 25)}" for seed in range(60))
    )
    documents += [
        (100, replace_random_words(documents[0][1], 1, 0)),
        (101, documents[1][1].rsplit(" ", 16)[0]),
    ]
    candidates_df = find_cross_component_candidates(
        make_corpus(spark, documents).withColumn("component", col("doc_id")),
        SimilarityConfig(),
    )
    assert sorted(brute_force_similar_pairs(documents, 80)) == [(0, 100), (1, 101)]
    assert rows(candidates_df) == [(0,), (1,), (100,), (101,)]


def test_half_keys_match_theoretical_collision_rate_at_sqrt_of_banding_cost(spark):
    similarity = SimilarityConfig(0.8)
    pairs = [
        (pair_id, make_numbered_words(f"p{pair_id}w", 0, end))
        for pair_id in range(300)
        for end in (84, 104)
    ]
    half_keys_df = make_corpus(spark, pairs).select(
        "doc_id",
        explode(minhash_signature("text", similarity)["half_keys"]).alias("key"),
    )
    collisions_df = half_keys_df.groupBy("doc_id").agg(
        F.count("key") - count_distinct("key")
    )
    collision_counts = [count for _, count in collisions_df.collect()]
    assert min(collision_counts) >= 2
    assert sum(collision_counts) / 300 / similarity.half_keys == pytest.approx(
        0.8**4, abs=0.02
    )
    num_tables = similarity.half_keys * (similarity.half_keys - 1) // 2
    assert (num_tables, similarity.half_keys * similarity.hashes_per_half) == (528, 132)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd):
    docs = odd.union(odd.filter("doc_id = 904").withColumn("doc_id", lit(999)))
    deduplicated_df = checkpoint(drop_near_duplicates(docs))
    assert [doc_id for (doc_id,) in rows(deduplicated_df, "doc_id")] == [
        None,
        None,
        -907,
        901,
        902,
        903,
        904,
        905,
        906,
    ]
    assert_columns_preserved(deduplicated_df, docs)


def test_deduplication_uses_shuffled_hash_join_without_sort(spark):
    deduplicated_df = drop_near_duplicates(
        make_corpus(spark, [generate_text(doc_id % 8, 40) for doc_id in range(10)])
    )
    plan = get_query_plan(deduplicated_df, "simple")
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert rows(deduplicated_df, "doc_id") == [(doc_id,) for doc_id in range(8)]


def test_skewed_doc_id_keeps_first_row_without_broadcast_joins(spark, no_broadcasts):
    hot_key_rows = [
        (7, None),
        *((7, generate_text(i % 5, 30), f"source {i % 3}") for i in range(300)),
    ]
    other_rows = [
        (1, generate_text("one", 30), "web"),
        (2, generate_text("one", 30), "web"),
        *[(None, generate_text("one", 30), "web")] * 2,
    ]
    deduplicated_df = drop_near_duplicates(
        make_corpus(spark, [*hot_key_rows, *other_rows])
    )
    assert rows(deduplicated_df, "doc_id", "text", "source") == [
        *other_rows[2:],
        other_rows[0],
        min(hot_key_rows[1:]),
    ]


def test_empty_input_returns_empty_output(nothing):
    assert drop_near_duplicates(nothing).isEmpty()


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(0)
