import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from statpanel.llm import decontamination, latent_space
from statpanel.llm.alignment import LeakCriteria, Item
from statpanel.llm.decontamination import RetrievalConfig, drop_contaminated, find_leaks
from statpanel.llm.latent_space import (
    BackgroundMatrix,
    Passages,
    TargetVectors,
    randomised_svd,
    term_weights,
)
from statpanel.llm.queries import benchmark_leaks
from statpanel.llm.words import split_terms
from statpanel.plans.staging import checkpoint
from tests.comparing import get_query_plan, rows
from tests.llm.corpus import (
    assert_columns_preserved,
    make_corpus,
    replace_random_words,
    generate_text,
)

TERMS = st.lists(st.integers(0, 4), max_size=30)


def brute_force_lcs_length(left, right) -> int:
    lengths = [0] * (len(right) + 1)
    for term in left:
        previous = lengths.copy()
        for i, candidate in enumerate(right):
            lengths[i + 1] = (
                previous[i] + 1
                if term == candidate
                else max(lengths[i], previous[i + 1])
            )
    return lengths[-1]


def make_benchmark(spark, items):
    return spark.createDataFrame(
        [(*item, None)[:3] for item in items],
        "item_id long, text string, answer string",
    )


def paraphrase(text: str, seed: int) -> str:
    """Simulate a paraphrase by replacing a fifth of the words, swapping an adjacent pair and inserting a few more."""
    rng = Random(seed)
    words = replace_random_words(text, len(text.split()) // 5, seed).split()
    i = rng.randrange(len(words) - 1)
    words[i : i + 2] = words[i + 1], words[i]
    for word in generate_text(seed, len(words) // 6).split():
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


@settings(deadline=None, database=None)
@given(TERMS.filter(len), TERMS)
def test_best_window_matches_brute_force(item_terms, doc_terms):
    item = Item(item_terms[:9], [], LeakCriteria(min_terms=2))
    max_lcs = max(
        (
            brute_force_lcs_length(item_terms[:9], doc_terms[i : i + item.window])
            for i in range(len(doc_terms))
        ),
        default=0,
    )
    is_leak = max_lcs >= max(math.ceil(item.size * 6 / 10), 2)
    assert item.confirm(doc_terms) == (
        (max_lcs / item.size, False) if is_leak else None
    )
    assert Item(item_terms, [], LeakCriteria()).common_subsequence(
        doc_terms
    ) == brute_force_lcs_length(item_terms, doc_terms)


def test_distributed_svd_matches_exact_singular_values(spark):
    texts = [
        replace_random_words(generate_text(topic % 6, 30), 3, topic)
        for topic in range(90)
    ]
    docs = make_corpus(spark, texts).withColumns(
        {"part": col("doc_id") % 4, "mass": lit(1.0)}
    )
    weights, n_passages = term_weights(docs)
    vectors, values = randomised_svd(docs, weights, rank=6, power_iterations=2, seed=0)

    slots = Passages.of(split_terms([text.encode() for text in texts])).sorted_slots()
    matrix = np.array(
        [
            np.bincount(
                passage_slots % len(vectors), weights[passage_slots], len(vectors)
            )
            for passage_slots in slots
        ]
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    assert n_passages == 90
    assert values == pytest.approx(
        np.linalg.svd(matrix, compute_uv=False)[:6], rel=0.01
    )
    assert np.linalg.norm(matrix @ vectors, axis=0) == pytest.approx(values, rel=0.01)
    assert vectors.T @ vectors == pytest.approx(np.eye(6), abs=1e-4)


@pytest.mark.parametrize("power_iterations", [0, 1])
def test_svd_with_background_matrix_matches_svd_of_all_passages(
    spark, power_iterations
):
    docs = make_corpus(
        spark,
        [
            replace_random_words(generate_text(topic % 6, 80), 3, topic)
            for topic in range(60)
        ],
    )
    weights, n_passages = term_weights(docs)
    weighted_docs = docs.withColumns(
        {"part": col("doc_id") % 4, "mass": lit(1 / n_passages)}
    )
    background = BackgroundMatrix(docs.filter("doc_id >= 5"), weights, n_passages)
    _, values = randomised_svd(
        weighted_docs.filter("doc_id < 5"), weights, 6, power_iterations, 0, background
    )
    assert values == pytest.approx(
        randomised_svd(weighted_docs, weights, 6, power_iterations, 0)[1], rel=1e-4
    )


def test_gram_product_matches_reference_and_processes_each_term_once(monkeypatch):
    texts = ["", "one", *(generate_text(i, 7 * i) for i in range(100))]
    rng = np.random.default_rng(0)
    weights = np.append(rng.standard_normal(1 << 18), 0).astype(np.float32)
    test_matrix = rng.standard_normal((1 << 14, 4), np.float32)
    doc_weights = rng.random(len(texts))
    passages = Passages.of(split_terms([text.encode() for text in texts]))
    expected = np.zeros(test_matrix.shape)
    for passage_slots, doc_weight in zip(
        passages.sorted_slots(), doc_weights[passages.owner]
    ):
        slots, counts = np.unique(passage_slots, return_counts=True)
        entries = counts * weights[slots]
        columns = slots % len(test_matrix)
        np.add.at(
            expected,
            columns,
            np.outer(entries, entries @ test_matrix[columns])
            * doc_weight
            / (entries @ entries),
        )

    term_counts = []
    weighted_sums = latent_space._weighted_sums

    def weighted_sums_spy(matrix, indices, factors):
        term_counts.append(0 if matrix is test_matrix else indices.size)
        return weighted_sums(matrix, indices, factors)

    monkeypatch.setattr(latent_space, "_weighted_sums", weighted_sums_spy)
    for batch_rows in (1, len(texts)):
        term_counts.clear()
        batches = pa.table({"text": texts, "mass": doc_weights}).to_batches(batch_rows)
        np.testing.assert_allclose(
            latent_space._gram_product(batches, weights, test_matrix),
            expected,
            rtol=1e-5,
            atol=1e-5,
        )
        assert sum(term_counts) == np.count_nonzero(weights[passages.halves])


def test_norm_pruning_reduces_dot_products_without_losing_matches():
    product_counts = []

    class CountingArray(np.ndarray):
        def __matmul__(self, other):
            product_counts.append(len(self) * other.shape[1])
            return np.asarray(self) @ other

    rng = np.random.default_rng(0)
    unit_vectors = rng.standard_normal((300, 8))
    thresholds = rng.uniform(0.1, 0.5, 300)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    borderline_vectors = unit_vectors * (thresholds[:, None] + 1e-9)
    vectors = np.vstack([borderline_vectors, 0.05 * rng.standard_normal((2000, 8))])
    products = vectors @ unit_vectors.T
    matches = sorted(
        TargetVectors(unit_vectors, thresholds).reached_by(vectors.view(CountingArray))
    )
    assert [[row, target] for row, target, _ in matches] == np.argwhere(
        products >= thresholds
    ).tolist()
    assert [product for *_, product in matches] == pytest.approx(
        products[products >= thresholds]
    )
    assert 0 < sum(product_counts) < products.size / 2


def test_latent_space_is_fitted_on_every_document_of_large_corpus(spark, monkeypatch):
    spaces = []

    def svd_spy(weighted_docs, weights, *args):
        basis, values = randomised_svd(weighted_docs, weights, *args)
        spaces.append((weights, basis))
        return basis, values

    monkeypatch.setattr(decontamination, "randomised_svd", svd_spy)
    phrases = [
        " ".join(f"topic{topic}term{term}" for term in range(16)) for topic in range(50)
    ]
    docs = make_corpus(spark, [" ".join([phrase] * 2000) for phrase in phrases])
    find_leaks(docs, make_benchmark(spark, [(1, generate_text("item", 30))]))
    [space] = spaces
    [(_, embeddings)] = Passages.of(
        split_terms([phrase.encode() for phrase in phrases])
    ).project(*space)
    assert np.linalg.norm(embeddings, axis=1).min() > 0.9


@pytest.mark.parametrize(
    "retrieval",
    [RetrievalConfig(), RetrievalConfig(block_bytes=60_000)],
    ids=["one block", "three blocks"],
)
def test_paraphrase_recall_is_close_to_brute_force(spark, retrieval):
    items = [generate_text(f"item {i}", 10 + i % 50) for i in range(550)]
    contaminated_texts = [
        f"{generate_text(n + 0.25, n % 70)} {paraphrase(items[n], n)} {generate_text(n + 0.5, 40)}"
        for n in range(250)
    ]
    texts = [
        *contaminated_texts,
        *(generate_text(f"clean {i}", 300) for i in range(50)),
    ]

    def hash_terms(text):
        return split_terms([text.encode()]).hashes.tolist()

    matchers = [
        Item(terms, terms[-3:], LeakCriteria()) for terms in map(hash_terms, items)
    ]
    expected_ids = {
        doc_id
        for doc_id, terms in enumerate(map(hash_terms, texts))
        if any(item.confirm(terms) for item in matchers)
    }
    leaks = find_leaks(
        make_corpus(spark, texts), make_benchmark(spark, enumerate(items)), retrieval
    ).filter("contaminated")
    matches = dict(rows(leaks, "doc_id", "item_id"))
    assert len(expected_ids) > 240 and max(expected_ids) < 250
    assert all(
        doc_id == item_id and doc_id in expected_ids
        for doc_id, item_id in matches.items()
    )
    assert len(matches) >= 0.97 * len(expected_ids)


def test_shared_and_separate_block_scans_find_same_leaks(spark):
    items = [generate_text(f"item {i}", 30) for i in range(30)]
    texts = [
        f"{items[n]} {generate_text(n, 50)} {paraphrase(items[n + 15], n)}"
        for n in range(15)
    ]
    docs = make_corpus(spark, [*texts, generate_text("clean", 300)])
    benchmark = make_benchmark(spark, enumerate(items))
    block_bytes = math.ceil(len("".join(items).encode()) / 3)
    separate, shared = (
        find_leaks(
            docs, benchmark, RetrievalConfig(block_bytes=block_bytes, blocks_per_scan=n)
        )
        for n in (1, 2)
    )
    assert [
        get_query_plan(leaks, "simple").count("FileScan")
        for leaks in (separate, shared)
    ] == [3, 2]
    assert rows(shared) == rows(separate)
    assert rows(shared, "doc_id", "n_items") == [*((n, 2) for n in range(15)), (15, 0)]


def test_loose_paraphrase_requires_answer_and_reversed_words_do_not_match(spark):
    question = " ".join(f"term{i}" for i in range(24))
    loose_paraphrase = " ".join(
        word if i % 2 else "ba" for i, word in enumerate(question.split())
    )
    reversed_question = " ".join(question.split()[::-1])
    texts = [
        f"{loose_paraphrase}? It is: Lake-Baikal!",
        f"{loose_paraphrase}? Lake Tahoe.",
        reversed_question,
        question.upper(),
    ]
    docs = make_corpus(spark, [*texts, *["ba lake baikal"] * 50])
    leaks = find_leaks(docs, make_benchmark(spark, [(7, question, "lake Baikal")]))
    matches = rows(
        leaks.filter("contaminated"), "doc_id", "item_id", "lcs_share", "answer_found"
    )
    assert matches == [(0, 7, 0.5, True), (3, 7, 1.0, False)]


def test_detects_short_quotation_surrounded_by_repeated_word(spark):
    item = generate_text("short", 10)
    texts = [f"{f'spam{n} ' * (40 + n)}{item}{f' spam{n}' * 40}" for n in range(16)]
    docs = make_corpus(spark, [*texts, *(generate_text(n, 2000) for n in range(5))])
    assert (
        find_leaks(docs, make_benchmark(spark, [(1, item)]))
        .filter("contaminated")
        .count()
        == 16
    )


def test_detects_contiguous_excerpt_of_long_item_but_not_short_phrase(spark):
    item = generate_text("essay", 15_000).split()
    excerpts = [
        *(item[start : start + 24] for start in range(0, 342, 18)),
        item[-60:],
        item[100:112],
    ]
    texts = [
        " ".join([generate_text(n, 50 + n), *excerpt, generate_text(n + 0.5, 50)])
        for n, excerpt in enumerate(excerpts)
    ]
    leaks = find_leaks(
        make_corpus(spark, texts), make_benchmark(spark, [(1, " ".join(item))])
    )
    assert rows(leaks.filter("NOT contaminated"), "doc_id") == [(20,)]


@pytest.mark.parametrize(("joint", "length"), [(" ", 20), (" | ", 20), (" ", 30)])
def test_detects_excerpt_spanning_section_boundary(spark, joint, length):
    item = generate_text("essay", 1000).split()
    excerpts = [
        item[491 : 490 + length],
        item[481:519],
        *(item[start : start + length] for start in range(500 - length, 501)),
    ]
    texts = [
        " ".join(
            [generate_text(n, 50 + n), "so", *excerpt, "on", generate_text(-n, 50)]
        )
        for n, excerpt in enumerate(excerpts)
    ]
    benchmark = make_benchmark(spark, [(1, joint.join(item))])
    leaks = find_leaks(
        make_corpus(spark, texts),
        benchmark,
        evidence=LeakCriteria(excerpt_terms=length),
    )
    assert rows(leaks.filter("NOT contaminated"), "doc_id") == [(0,)]


def test_benchmark_leaks_flags_exactly_the_documents_quoting_an_item(
    spark, ordinary_dir, duck
):
    normalise_text_sql = (
        r"' ' || regexp_replace(lower({}.text) || ' ', '[^\pL\pN]+', ' ', 'g')".format
    )
    expected = duck.sql(
        f"""
        WITH d AS MATERIALIZED (SELECT doc_id, {normalise_text_sql("documents")} AS text FROM documents),
             b AS MATERIALIZED (SELECT {normalise_text_sql("benchmark")} AS text FROM benchmark)
        SELECT doc_id, bool_or(contains(d.text, b.text)) FROM d, b GROUP BY doc_id ORDER BY doc_id"""
    ).fetchall()
    assert any(contaminated for _, contaminated in expected)
    assert (
        rows(benchmark_leaks(spark, ordinary_dir), "doc_id", "contaminated") == expected
    )


def test_handles_edge_cases_and_detects_leak_at_end_of_long_text(spark, odd):
    suffix = " ".join(generate_text("long", 150_000).split()[-20:])
    duplicate_text = generate_text("twice", 40)
    items = [
        (1, suffix),
        (2, duplicate_text),
        (2, duplicate_text),
        (3, duplicate_text),
        (None, generate_text("no id", 40)),
    ]
    items += [(4, None), (5, "…"), (6, "ba de")]
    benchmark = make_benchmark(spark, items)
    actual = rows(
        find_leaks(odd, benchmark), "doc_id", "contaminated", "n_items", "item_id"
    )
    assert [row for row in actual if row[1]] == [
        (None, True, 1, None),
        (904, True, 1, 1),
        (906, True, 2, 3),
    ]
    assert [row[0] for row in actual if not row[1]] == [-907, 901, 902, 903, 905]
    clean_docs = checkpoint(drop_contaminated(odd, benchmark))
    assert [doc_id for (doc_id,) in rows(clean_docs, "doc_id")] == [
        None,
        -907,
        901,
        902,
        903,
        905,
    ]
    assert_columns_preserved(clean_docs, odd)


def test_empty_benchmark_or_corpus_has_no_leaks(spark, odd, nothing):
    assert drop_contaminated(odd, make_benchmark(spark, [])).count() == odd.count()
    assert set(
        rows(find_leaks(odd, make_benchmark(spark, [(1, "?")])), "contaminated")
    ) == {(False,)}
    assert find_leaks(
        nothing, make_benchmark(spark, [(1, generate_text(1, 20))])
    ).isEmpty()
