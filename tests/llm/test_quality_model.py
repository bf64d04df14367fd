from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import lit

from statpanel.llm.quality_model import (
    QualityTrainingConfig,
    predict,
    score_quality,
    extract_text_features,
    train_quality_model,
)
from statpanel.llm.queries import quality_scores
from tests.building import columns
from tests.comparing import rows
from tests.llm.corpus import assert_columns_preserved, make_corpus, generate_text


def test_sum_of_squares_identity_matches_explicit_pairwise_sum():
    parameters = np.random.default_rng(1).normal(size=(5, 400))
    features = extract_text_features(
        [generate_text(1, 30).encode(), b"", b"A 1 #"], np.array([[3], [-4], [5]]), 400
    )
    for row_index, logit in enumerate(predict(parameters, features)[0]):
        terms = (parameters[:, features.slot] * features.value)[
            :, features.row == row_index
        ].T
        assert logit == pytest.approx(
            terms[:, 0].sum() + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        )


def test_learns_nonlinear_interaction_between_text_and_metadata(spark):
    xor_cases = [
        ("recipe", "kitchen", 1),
        ("recipe", "garage", 0),
        ("manual", "kitchen", 0),
        ("manual", "garage", 1),
    ]
    docs = make_corpus(
        spark, [(doc_id, *xor_cases[doc_id % 4][:2]) for doc_id in range(400)]
    )
    labels = columns(
        spark,
        doc_id=range(300),
        label=[xor_cases[doc_id % 4][2] for doc_id in range(300)],
    )
    config = QualityTrainingConfig(part_examples=100, passes=2)
    model = train_quality_model(docs, labels, ["source"], config)
    for doc_id, score in rows(
        score_quality(docs.filter("doc_id >= 300"), model), "doc_id", "score"
    ):
        assert abs(score - xor_cases[doc_id % 4][2]) < 0.1
    retrained_model = train_quality_model(
        docs.repartition(5), labels.repartition(2), ["source"], config
    )
    assert np.array_equal(retrained_model.parameters, model.parameters)


def test_classifies_held_out_documents_accurately(spark, ordinary_dir, duck):
    scores = {row.doc_id: row for row in quality_scores(spark, ordinary_dir).collect()}
    assert sorted(scores) == [
        doc_id
        for (doc_id,) in duck.sql("SELECT doc_id FROM documents ORDER BY 1").fetchall()
    ]
    for doc_id, row in scores.items():
        assert (row.held_out, row.predicted) == (
            crc32(str(doc_id).encode()) % 5 == 0,
            row.score >= 0.3,
        )
    labels = duck.sql("SELECT doc_id, quality FROM labels").fetchall()
    for label in (0, 1):
        held_out_rows = [
            scores[doc_id]
            for doc_id, quality in labels
            if quality == label and scores[doc_id].held_out
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


def test_training_and_scoring_handle_edge_case_rows_and_labels(spark, odd):
    labels = columns(
        spark,
        doc_id=[901, 902, 904, 906, 906, None, 903, 5],
        label=[0, 0, 1, 1, 1, 1, None, 1],
    )
    model = train_quality_model(
        odd,
        labels,
        ["n_chars", "lang", "a.b", "tags"],
        QualityTrainingConfig(passes=1, steps=5),
    )
    scored_df = score_quality(odd, model)
    assert_columns_preserved(scored_df, odd)
    scores = rows(scored_df, "doc_id", "score")
    assert len(scores) == 10 and all(0 <= score <= 1 for _, score in scores)
    assert scores[-1] == scores[-2] and dict(scores)[901] < 0.5 < dict(scores)[906]


def test_scores_default_to_one_half_without_training_examples(odd, nothing):
    model = train_quality_model(nothing, odd.select("doc_id", lit(1).alias("label")))
    assert set(rows(score_quality(odd, model), "score")) == {(0.5,)}
    assert score_quality(nothing, model).isEmpty()
