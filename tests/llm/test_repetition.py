from collections import Counter
from random import Random

from statpanel.llm.queries import repetition_report
from statpanel.llm.repetition import (
    RepetitionRules,
    drop_repetitive,
    measure_repetition,
)
from tests.comparing import get_query_plan, rows
from tests.llm.corpus import (
    assert_columns_preserved,
    make_corpus,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def brute_force_repetition_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = (text or "").split("\n")
    char_count = sum(map(len, words))
    repeated_lines = [
        line for i, line in enumerate(lines) if split_words(line) and line in lines[:i]
    ]
    windows = list(zip(*(words[offset:] for offset in range(5))))
    window_counts = Counter(windows)
    repeated_word_count = len(
        {
            i + offset
            for i, window in enumerate(windows)
            if window_counts[window] > 1
            for offset in range(5)
        }
    )

    def compute_duplicate_ngram_fraction(n: int) -> float:
        seen, covered = set(), set()
        for i, ngram in enumerate(zip(*(words[offset:] for offset in range(n)))):
            if ngram in seen:
                covered.update(range(i, i + n))
            seen.add(ngram)
        return sum(len(words[i]) for i in covered) / max(char_count, 1)

    fractions = [
        sum(map(len, split_words(" ".join(repeated_lines)))) / max(char_count, 1),
        *map(compute_duplicate_ngram_fraction, range(5, 11)),
    ]
    base_failed = len(words) < 10 or 100 * repeated_word_count > 20 * len(words)
    passes_filter = not base_failed and all(
        fraction <= limit
        for fraction, limit in zip(fractions, [0.2, 0.15, 0.14, 0.13, 0.12, 0.11, 0.1])
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        char_count,
        symbol_count,
        len(repeated_lines),
        repeated_word_count,
        base_failed,
        passes_filter,
        *fractions,
    )


def test_metrics_match_brute_force_on_random_and_edge_case_texts(spark):
    rng, fragments = Random(1), [
        "a ",
        "a ",
        "A ",
        "é𝛽 ",
        "<#>",
        "\n",
        "\n",
        "\r\n",
        "\t",
        "a\xa0a",
    ]
    documents = [
        *enumerate("".join(rng.choices(fragments, k=length)) for length in range(150)),
        *make_edge_case_rows(),
    ]
    actual = Counter(rows(measure_repetition(make_corpus(spark, documents))))
    assert actual == Counter(
        (doc_id, *brute_force_repetition_metrics(text))
        for doc_id, text, *_ in documents
    )


def test_report_matches_brute_force_on_full_corpus(spark, ordinary_dir, duck):
    documents = duck.sql(
        "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ).fetchall()
    assert rows(repetition_report(spark, ordinary_dir)) == [
        (doc_id, *brute_force_repetition_metrics(text)) for doc_id, text in documents
    ]


def test_coverage_rules_reject_repetition_missed_by_base_filter(spark):
    long_words = " ".join(letter * 30 for letter in "abcde")
    menus = "".join(
        f"Navigationsleiste Startseite\n{generate_text(line, 6)}\n" for line in range(9)
    )
    docs = make_corpus(
        spark,
        [
            generate_text(1, 80),
            f"{long_words} {generate_text(2, 60)} {long_words}",
            menus,
        ],
    )
    results = rows(measure_repetition(docs), "doc_id", "base_failed", "kept")
    assert results == [(0, False, True), (1, False, False), (2, False, False)]
    assert (
        drop_repetitive(
            docs, RepetitionRules(max_line_share=1, max_ngram_shares={3: 0.9})
        ).count()
        == 3
    )


def test_filter_preserves_columns_and_duplicate_rows_and_runs_udf_once_without_shuffle(
    odd, nothing
):
    filtered_df = drop_repetitive(odd)
    assert rows(filtered_df, "doc_id") == [(None,), (904,), (906,), (906,)]
    assert_columns_preserved(filtered_df, odd)
    plan = get_query_plan(filtered_df, "simple")
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)
    assert drop_repetitive(nothing).isEmpty() and measure_repetition(nothing).isEmpty()
