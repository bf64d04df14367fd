import pytest

from statpanel.operators import sampling
from statpanel.plans import numbering
from tests.building import frame, row
from tests.comparing import rows

SAMPLERS = [sampling.stratified_sample, sampling.uniform_sample]


def make_stratified_df(spark, *stratum_sizes, unfiled=0):
    section_rows = [
        row(section=f"S{i:03}")
        for i, size in enumerate(stratum_sizes)
        for _ in range(size)
    ]
    return frame(spark, [*section_rows, *[row(section=None)] * unfiled])


@pytest.mark.parametrize(
    ("sizes", "unfiled", "size", "quotas", "kept"),
    [
        ((5, 5), 0, 5, [2, 2], 4),
        ((98, 1, 1), 0, 10, [10, 1, 1], 10),
        ((3, 4), 0, 100, [3, 4], 7),
        ((10,), 30, 20, [5], 5),
    ],
    ids=["halves to even", "trimmed", "larger than the table", "null stratum"],
)
def test_quotas_and_sample_size(spark, sizes, unfiled, size, quotas, kept):
    df = make_stratified_df(spark, *sizes, unfiled=unfiled)
    assert [
        quota for _, quota in rows(sampling.quotas(df, size), "section", "quota")
    ] == quotas
    assert len(set(rows(sampling.stratified_sample(df, size), "row_id"))) == kept


@pytest.mark.parametrize("draw", SAMPLERS)
def test_sample_depends_on_seed_but_not_partitioning(spark, draw):
    df = make_stratified_df(spark, 900, 90, 10)
    baseline = rows(draw(df, 50), "position", "row_id")
    assert rows(draw(df.repartition(7), 50), "position", "row_id") == baseline
    assert rows(draw(df, 50, seed=43), "position", "row_id") != baseline


@pytest.mark.parametrize("draw", SAMPLERS)
def test_retry_after_undersized_draw_returns_same_sample(spark, monkeypatch, draw):
    df = make_stratified_df(spark, *[100] * 10)
    expected = rows(draw(df, 400), "position", "row_id")
    monkeypatch.setattr(sampling, "MARGIN", -3.0)
    assert rows(draw(df, 400), "position", "row_id") == expected


@pytest.mark.parametrize("draw", SAMPLERS)
def test_distributed_sample_matches_single_task_sample(
    spark, monkeypatch, no_broadcasts, draw
):
    df = make_stratified_df(spark, 900, 90, 10)
    expected = rows(draw(df, 200), "position", "row_id")
    monkeypatch.setattr(numbering, "SINGLE_TASK_ROWS", 10)
    assert rows(draw(df, 200), "position", "row_id") == expected


def test_trimming_does_not_favour_large_strata(spark):
    sample_df = sampling.stratified_sample(
        make_stratified_df(spark, 9600, *[1] * 400), 400
    )
    assert 160 < sample_df.filter("section = 'S000'").count() < 230


@pytest.mark.parametrize("draw", SAMPLERS)
def test_rejects_zero_sample_size(spark, draw):
    with pytest.raises(ValueError, match="at least one"):
        draw(make_stratified_df(spark, 3), 0)
