from collections import Counter

import pytest
from pyspark import TaskContext

import corpus_pipeline
from statpanel.plans.staging import materialise_as_parquet
from tests.building import columns
from tests.comparing import rows
from tests.llm.corpus import (
    assert_columns_preserved,
    make_corpus,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)

QUESTION = generate_text("question", 30)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 200), f"source {doc_id % 3}") for doc_id in range(60)
]
REPETITIVE_DOCS = [(100, generate_text(100, 8) * 30)]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1]),
    (201, replace_random_words(CLEAN_DOCS[1][1], 2, 0)),
]
CONTAMINATED_DOCS = [
    (300, f"{generate_text(300, 90)} {QUESTION} {generate_text(301, 50)}")
]


def die_on_first_attempt(batches):
    yield from batches
    if TaskContext.get().attemptNumber() == 0:
        raise ConnectionError("A failure staged by the test")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("pipeline")
    columns(spark, item_id=[1], text=[QUESTION]).write.parquet(
        f"{path}/benchmark.parquet"
    )
    make_corpus(spark, []).write.parquet(f"{path}/documents.parquet")
    return str(path)


@pytest.fixture(scope="module")
def stages(spark, folder):
    """Run the stages in order and return the input and each stage's output, keyed by name."""
    docs = materialise_as_parquet(
        with_colliding_columns(
            make_corpus(
                spark,
                [
                    *CLEAN_DOCS,
                    *REPETITIVE_DOCS,
                    *DUPLICATE_DOCS,
                    *CONTAMINATED_DOCS,
                    *make_edge_case_rows(),
                ],
            )
        )
    )
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialise_as_parquet(stage(spark, docs, folder))
    return results


def test_each_filter_removes_expected_documents_and_keeps_clean_ones(stages):
    id_counts = {
        name: Counter(doc_id for (doc_id,) in rows(docs, "doc_id"))
        for name, docs in stages.items()
    }
    assert id_counts["input"] - id_counts["quality_rules"] == Counter(
        [100, 901, 902, 903, 905, -907, None]
    )
    assert id_counts["quality_rules"] - id_counts["near_dedup"] == Counter(
        [200, 201, 906]
    )
    assert id_counts["near_dedup"] - id_counts["decontamination"] == Counter([300])
    assert set(id_counts["mixing"]) <= set(id_counts["decontamination"])
    assert {id_counts["mixing"][doc_id] for doc_id, *_ in CLEAN_DOCS} == {3}
    assert id_counts["sharding"] == id_counts["mixing"]


def test_stages_preserve_columns_and_sharding_assigns_unique_slots(stages):
    for name, docs in stages.items():
        assert_columns_preserved(docs, stages["input"])
        assert docs.columns[len(stages["input"].columns) :] == (
            ["shard", "slot"] if name == "sharding" else []
        )
    assignments = rows(stages["sharding"], "shard", "slot")
    assert len(set(assignments)) == len(assignments)


@pytest.mark.parametrize(
    ("before", "name"), [("decontamination", "mixing"), ("mixing", "sharding")]
)
def test_randomised_stages_are_deterministic_under_task_retries(
    spark, folder, stages, before, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    stable_df = stages[before].drop("a.b", "tags").coalesce(1)
    flaky_df = stable_df.mapInArrow(die_on_first_attempt, stable_df.schema)
    assert rows(stage(spark, flaky_df, folder)) == rows(stage(spark, stable_df, folder))


def test_pipeline_handles_empty_corpus(spark, folder):
    result = corpus_pipeline.run(spark, folder)
    assert result.isEmpty() and result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
