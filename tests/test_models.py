import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql.functions import col

from statpanel.model import HIDDEN_VALUE, NO_DATA_VALUE
from statpanel.models import clustering, similarity
from statpanel.models.classification import suggest_sections
from statpanel.models.effects import estimate_expected_values
from statpanel.models.imputation import impute
from statpanel.models.profiles import build_regional_profiles
from tests import brute_force
from tests.building import frame, row
from tests.comparing import rows


def make_cross_sections(matrix, codes, rng=None):
    """Build one cross-section per matrix row. If ``rng`` is given, randomly drop about 10% of the regions."""

    def index_by_region(values):
        return {
            f"R{n:02}": float(value)
            for n, value in enumerate(values)
            if not rng or rng.random() > 0.1
        }

    return {
        (code, f"S{index:04}"): index_by_region(values)
        for index, (code, values) in enumerate(zip(codes, matrix))
    }


def build_profiles(spark, cross_sections):
    observations = [
        row(code=code, subsection=subsection, place=region, value=value)
        for (code, subsection), values in cross_sections.items()
        for region, value in values.items()
    ]
    return build_regional_profiles(frame(spark, observations))


def test_similarity_search_handles_noise_duplicates_and_skewed_codes(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "TILE_ROWS", 64)
    rng = np.random.default_rng(1)
    noise = rng.normal(size=(900, 24))
    hot_key_vectors = rng.normal(size=24) + 0.1 * rng.normal(size=(600, 24))
    duplicates = np.tile(rng.normal(size=24), (300, 1))
    cross_sections = {
        **make_cross_sections(noise, [f"N{n}" for n in range(900)], rng),
        **make_cross_sections(hot_key_vectors, ["hot"] * 600, rng),
        **make_cross_sections(duplicates, [f"C{n % 3}" for n in range(300)]),
    }
    matches_df = similarity.find_most_similar(build_profiles(spark, cross_sections))
    brute_force.assert_matches_near_optimal(
        matches_df.toArrow().to_pylist(), cross_sections
    )


def test_profile_is_matched_when_all_nearest_neighbours_share_its_code(spark):
    rng = np.random.default_rng(2)
    cross_sections = make_cross_sections(
        rng.normal(size=(200, 12)), ["A"] * 199 + ["B"]
    )
    matches_df = similarity.find_most_similar(
        build_profiles(spark, cross_sections), recall=0.0
    )
    assert rows(matches_df.groupBy("match_code").count()) == [("A", 1), ("B", 199)]


def test_single_indicator_has_no_match(spark):
    cross_sections = make_cross_sections(
        np.random.default_rng(3).normal(size=(2, 12)), ["A", "A"]
    )
    matches_df = similarity.find_most_similar(build_profiles(spark, cross_sections))
    assert (
        rows(matches_df, "region_count", "match_code", "similarity")
        == [(12, None, None)] * 2
    )


def test_full_recall_is_exact_across_multiple_indexes(spark, monkeypatch):
    monkeypatch.setattr(similarity, "INDEX_BYTES", 5000)
    noise = np.random.default_rng(7).normal(size=(300, 12))
    cross_sections = make_cross_sections(noise, [f"K{n % 40}" for n in range(300)])
    keys, _, matrix = brute_force.standardise_cross_sections(cross_sections)
    codes = np.array([code for code, _ in keys])
    best_scores = np.where(codes[:, None] == codes, -1, matrix @ matrix.T / 12).max(
        axis=1
    )
    matches_df = similarity.find_most_similar(
        build_profiles(spark, cross_sections), tolerance=0.0, recall=1.0
    )
    assert [record[-1] for record in rows(matches_df)] == pytest.approx(best_scores)


def test_fraction_of_pairs_compared_decreases_as_clustered_data_grows(
    spark, monkeypatch
):
    original_search = similarity._Index.search
    comparison_counts = []

    def search_spy(index, routed_df):
        comparison_counts.append(
            sum(
                index.sizes[pivots].sum()
                for (pivots,) in routed_df.select("pivots").collect()
            )
        )
        return original_search(index, routed_df)

    def measure_compared_fraction(size):
        rng = np.random.default_rng(8)
        matrix = np.tile(rng.normal(size=(size // 20, 12)), (20, 1)) + 0.3 * rng.normal(
            size=(size, 12)
        )
        cross_sections = make_cross_sections(matrix, [f"K{n}" for n in range(size)])
        comparison_counts.clear()
        matches_df = similarity.find_most_similar(build_profiles(spark, cross_sections))
        brute_force.assert_matches_near_optimal(
            matches_df.toArrow().to_pylist(), cross_sections
        )
        return sum(comparison_counts) / size**2

    monkeypatch.setattr(similarity._Index, "search", search_spy)
    assert measure_compared_fraction(8000) < min(
        0.06, measure_compared_fraction(500) / 2
    )


def test_clustering_is_near_optimal_for_many_loosely_clustered_regions(spark):
    rng = np.random.default_rng(9)
    matrix = np.tile(rng.normal(size=(12, 7)), 160) + 0.8 * rng.normal(size=(12, 1120))
    cross_sections = make_cross_sections(matrix, ["K"] * 12)
    clusters_df = clustering.region_types(build_profiles(spark, cross_sections))
    brute_force.assert_clusters_near_optimal(
        clusters_df.toArrow().to_pylist(), cross_sections
    )


@pytest.mark.parametrize("band_slots", [64, 1], ids=["usual sketch", "coarse sketch"])
def test_clustering_recovers_ground_truth_clusters(spark, monkeypatch, band_slots):
    monkeypatch.setattr(clustering, "_BAND_SLOTS", band_slots)
    rng = np.random.default_rng(4)
    matrix = np.tile(rng.normal(size=(60, 5)), 8) + 0.1 * rng.normal(size=(60, 40))
    cross_sections = make_cross_sections(matrix, ["K"] * 60)
    cross_sections["K", "S0000"]["seldom present"] = 1.0
    assignments = (
        clustering.region_types(build_profiles(spark, cross_sections))
        .toArrow()
        .to_pylist()
    )
    brute_force.assert_clusters_near_optimal(assignments, cross_sections)
    assert (
        len(
            {
                (int(record["object_name"][1:]) % 5, record["cluster"])
                for record in assignments
            }
        )
        == 5
    )


def test_clustering_does_not_load_all_regions_into_one_task(spark, monkeypatch):
    original_apply = GroupedData.applyInArrow

    def apply_with_size_limit(grouped_data, func, schema):
        def check_size_and_apply(group):
            if len(group) > 30:
                raise MemoryError(f"{len(group)} regions in one task")
            return func(group)

        return original_apply(grouped_data, check_size_and_apply, schema)

    rng = np.random.default_rng(10)
    matrix = np.tile(rng.normal(size=(20, 5)), 12) + 0.1 * rng.normal(size=(20, 60))
    cross_sections = make_cross_sections(matrix, ["K"] * 20)
    profiles_df = build_profiles(spark, cross_sections)
    monkeypatch.setattr(clustering, "_PART_REGIONS", 10, raising=False)
    monkeypatch.setattr(GroupedData, "applyInArrow", apply_with_size_limit)
    brute_force.assert_clusters_near_optimal(
        clustering.region_types(profiles_df).toArrow().to_pylist(), cross_sections
    )


def test_clusters_are_deterministic_and_capped_at_distinct_region_count(spark):
    duplicated_regions = np.tile(np.random.default_rng(5).normal(size=(9, 10)), 2)
    profiles_df = build_profiles(
        spark, make_cross_sections(duplicated_regions, "ABCDEFGHI")
    )
    first_run = rows(
        clustering.region_types(profiles_df, count=12), "object_name", "cluster"
    )
    assert (
        rows(
            clustering.region_types(profiles_df.repartition(3), count=12),
            "object_name",
            "cluster",
        )
        == first_run
    )
    assert [cluster for _, cluster in first_run] == [*range(10), *range(10)]


def test_fits_fixed_effects_on_disconnected_panel(spark):
    rng = np.random.default_rng(6)
    staggered_keys = [
        (f"R{n}", 2000 + n + offset) for n in range(12) for offset in range(3)
    ]
    cells = [
        (region, year, rng.uniform(1, 1e9))
        for region, year in [*staggered_keys, ("island", 1990), ("lonely", 2003)]
    ]
    fitted_df = estimate_expected_values(
        frame(
            spark,
            [
                row(place=region, year=year, value=value)
                for region, year, value in cells
            ],
        )
    )
    fitted_values = [
        value for *_, value in rows(fitted_df, "object_name", "year", "expected_value")
    ]
    assert fitted_values == pytest.approx(
        brute_force.fit_two_way_fixed_effects(sorted(cells)), rel=1e-9
    )


def make_panel_with_shock(**overrides):
    """Build a six-region panel whose values double in 2012 only. ``overrides`` apply to the first region's 2012 row."""
    panel = {
        (n, year): row(
            place=f"R{n}", year=year, value=(n + 1) * (20.0 if year == 2012 else 10.0)
        )
        for n in range(6)
        for year in range(2010, 2015)
    }
    return list((panel | {(0, 2012): row(place="R0", year=2012, **overrides)}).values())


def test_imputation_reflects_shock_observed_in_other_regions(spark):
    [estimate] = impute(
        frame(spark, make_panel_with_shock(value=NO_DATA_VALUE, unit="ND"))
    ).collect()
    assert (estimate.held_out, estimate.actual_value, estimate.estimate) == (
        False,
        None,
        pytest.approx(20.0),
    )


def test_suppressed_values_are_not_imputed(spark):
    assert impute(frame(spark, make_panel_with_shock(value=HIDDEN_VALUE))).isEmpty()


def test_held_out_value_and_later_duplicates_do_not_leak_into_estimate(spark):
    observations = [
        *make_panel_with_shock(value=-1e9),
        row(place="R0", year=2012, value=-1e9),
    ]
    [estimate] = impute(
        frame(spark, observations), held_out=col("row_id") == 3
    ).collect()
    assert (estimate.held_out, estimate.actual_value, estimate.estimate) == (
        True,
        -1e9,
        pytest.approx(20.0),
    )


def test_imputation_ignores_decimal_shift_outlier(spark):
    values = [10.0, 10.0, 11.0, NO_DATA_VALUE, 1200.0, 12.0]
    observations = [
        row(year=year, value=value) for year, value in enumerate(values, start=2010)
    ]
    assert rows(impute(frame(spark, observations)), "estimate") == [(11.0,)]


def test_imputation_converts_single_known_value_to_target_unit(spark):
    observations = [
        row(value=2500.0, unit="тыс. руб."),
        row(year=2021, value=NO_DATA_VALUE, unit="млн руб."),
    ]
    assert rows(impute(frame(spark, observations)), "estimate") == [(2.5,)]


def test_predicts_sections_of_held_out_indicators_without_training_on_them(spark):
    training_data = [
        ("1", "Число школ", "Обучение"),
        ("2", "Штат школ", "Обучение"),
        ("3", "Число больниц", "Здоровье"),
    ]
    held_out_data = [
        ("t1", "Штат БОЛЬНИЦ", "Тайна"),
        ("t2", "Площадь школ", "Тайна"),
        ("t3", "…", None),
    ]
    df = frame(
        spark,
        [
            row(code=code, name=name, section=section)
            for code, name, section in training_data + held_out_data
        ],
    )
    predictions_df = suggest_sections(df, col("indicator_code").startswith("t")).filter(
        "held_out"
    )
    expected = [("t1", "Здоровье"), ("t2", "Обучение"), ("t3", "Обучение")]
    assert rows(predictions_df, "indicator_code", "predicted_section") == expected
