import math
from collections import Counter

import pytest

from statpanel.llm.cross_entropy import NgramConfig, cross_entropy_difference
from statpanel.llm.queries import cross_entropy_scores
from tests.building import columns
from tests.comparing import rows
from tests.llm.corpus import make_corpus, generate_text, split_words


def brute_force_entropies(
    texts: list[str | None], target_ids: set[int], config: NgramConfig
) -> list[list[float]]:
    """Compute leave-one-out target and background cross-entropies, retraining both models for each text."""
    frequencies = Counter(word for text in texts for word in split_words(text))
    vocabulary = {
        word for word, count in frequencies.items() if count >= config.min_count
    }

    def get_ngrams(text):
        tokens = (
            ["<s>"] * (config.order - 1)
            + [w if w in vocabulary else "<unk>" for w in split_words(text)]
            + ["</s>"]
        )
        return [
            tuple(tokens[i : i + config.order])
            for i in range(len(tokens) - config.order + 1)
        ]

    def compute_entropy(doc_ngrams, train_ngrams, scale):
        ngram_counts = Counter(
            ngram[start:] for ngram in train_ngrams for start in range(config.order)
        )
        context_counts = Counter(
            ngram[start:-1] for ngram in train_ngrams for start in range(config.order)
        )
        loss = 0
        for ngram in doc_ngrams:
            probability = (scale * ngram_counts[ngram[-1:]] + 1) / (
                scale * len(train_ngrams) + len(vocabulary) + 2
            )
            for suffix in (ngram[-length:] for length in range(2, config.order + 1)):
                denominator = scale * context_counts[suffix[:-1]] + config.smoothing
                probability = (
                    scale * ngram_counts[suffix] + config.smoothing * probability
                ) / denominator
            loss -= math.log2(probability)
        return loss / len(doc_ngrams)

    def score_held_out(held_out_id):
        train = [
            (doc_id, ngram)
            for doc_id, text in enumerate(texts)
            if doc_id != held_out_id
            for ngram in get_ngrams(text)
        ]
        target_ngrams = [ngram for doc_id, ngram in train if doc_id in target_ids]
        doc_ngrams = get_ngrams(texts[held_out_id])
        return [
            compute_entropy(doc_ngrams, target_ngrams, 1),
            compute_entropy(
                doc_ngrams,
                [ngram for _, ngram in train],
                len(target_ngrams) / len(train),
            ),
        ]

    return [score_held_out(doc_id) for doc_id in range(len(texts))]


@pytest.mark.parametrize(
    ("order", "min_count", "block_tokens"),
    [(1, 2, 300), (2, 2, 100), (2, 2, 10**6), (3, 2, 200), (4, 4, 200), (2, 1, 100)],
)
def test_entropies_match_leave_one_out_reference(spark, order, min_count, block_tokens):
    texts = [
        *(f"ba de {generate_text(seed % 25, 2 * seed)} ba de fi" for seed in range(30)),
        None,
        "",
        "ba",
        "ba",
    ]
    target_ids = {0, 3, 4, 9, 20, 29, 31, 32}
    config = NgramConfig(
        order, min_count=min_count, smoothing=5.0, block_tokens=block_tokens
    )
    scored = cross_entropy_difference(
        make_corpus(spark, texts),
        columns(spark, doc_id=[*target_ids, 3, 777, None]),
        config,
    )
    for row, expected, text in zip(
        sorted(scored.collect()),
        brute_force_entropies(texts, target_ids, config),
        texts,
        strict=True,
    ):
        assert (row.in_target, row.n_tokens) == (
            row.doc_id in target_ids,
            len(split_words(text)) + 1,
        )
        assert [row.target_entropy, row.background_entropy] == pytest.approx(
            expected, rel=1e-5
        )
        assert row.score == row.target_entropy - row.background_entropy


def test_higher_quality_non_target_documents_score_lower(spark, ordinary_dir, duck):
    duck.register("scored", cross_entropy_scores(spark, ordinary_dir).toArrow())
    assert duck.sql("FROM documents ANTI JOIN scored USING (doc_id)").fetchall() == []
    [(pairwise_accuracy,)] = duck.sql("""
        WITH judged AS (FROM scored JOIN labels USING (doc_id) WHERE NOT in_target)
        SELECT avg((good.score < bad.score)::INT) FROM judged good, judged bad WHERE good.quality > bad.quality
    """).fetchall()
    assert pairwise_accuracy > 0.8


def test_edge_case_scores_are_finite_and_empty_target_scores_zero(odd, nothing):
    target = odd.filter("doc_id IS NULL OR doc_id = 906")
    scored = rows(cross_entropy_difference(odd, target), "doc_id", "in_target", "score")
    assert [row[:2] for row in scored] == [
        (doc_id, doc_id == 906) for (doc_id,) in rows(odd, "doc_id")
    ]
    assert all(math.isfinite(score) for *_, score in scored)
    assert set(rows(cross_entropy_difference(odd, nothing), "score")) == {(0.0,)}
    assert cross_entropy_difference(nothing, odd).isEmpty()


def test_vocabulary_size_is_not_capped(spark):
    texts = [
        " ".join(f"w{i}" for i in range(start, 270_000, 2)) for start in (0, 1, 0, 1)
    ]
    config = NgramConfig(order=1, block_tokens=200_000)
    scored = cross_entropy_difference(
        make_corpus(spark, texts), columns(spark, doc_id=[0]), config
    )
    entropies = dict(rows(scored, "doc_id", "target_entropy"))
    unseen_token_loss = math.log2(135_001 + 270_000 + 2)
    assert [entropies[2], entropies[3]] == pytest.approx(
        [unseen_token_loss - 1, unseen_token_loss - 1 / 135_001], rel=1e-6
    )


def test_rejects_ngram_order_below_one():
    with pytest.raises(ValueError, match="at least 1"):
        NgramConfig(order=0)
