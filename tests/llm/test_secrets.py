"""All credentials in these tests are fake, either handwritten or generated from a seeded RNG."""

import string
from random import Random

import pytest

from statpanel.llm.__main__ import main
from statpanel.llm.secret_candidates import find_candidate_spans, dictionary_coverage
from statpanel.llm.secret_scan import (
    SecretTrainingConfig,
    score_candidates,
    scan_secrets,
    find_secret_candidates,
    train_secret_classifier,
)
from tests.comparing import get_query_plan, rows
from tests.llm.corpus import make_corpus, generate_text

FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def generate_token(seed, alphabet=string.ascii_letters + string.digits) -> str:
    return "".join(Random(seed).choices(alphabet, k=Random(seed).randint(24, 40)))


def labelled(seed: int) -> tuple:
    """Build a labelled finding. False positives differ from secrets in exactly one of value, context or path."""
    context = generate_text(seed, 4)
    value = (
        generate_token(seed, "0123456789abcdef")
        if seed % 7 < 3
        else generate_token(seed)
    )
    placeholder = "_".join(
        Random(seed).choices(["your", "api", "key", "here", "example", "token"], k=6)
    )
    path = None if seed % 3 == 0 else "src/app.py"
    return [
        (value, f'{context} token = "', context, path, True),
        (value, f"{context} password: ", None, path, True),
        (value, f'{context} checksum = "', context, path, False),
        (value, f'{context} token = "', context, "tests/fixtures/app.py", False),
        (placeholder, f'{context} token = "', context, path, False),
    ][seed % 5]


@pytest.fixture(scope="module")
def model(spark, odd):
    findings = [
        *map(labelled, range(1000)),
        labelled(0),
        (None, None, None, None, False),
        ("x", "", "", "", None),
    ]
    return train_secret_classifier(
        spark.createDataFrame(findings, FINDING_SCHEMA),
        odd,
        SecretTrainingConfig(trees=20, depth=6),
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f'é key = "{generate_token(1)}==";', [f"{generate_token(1)}=="]),
        ("PASSWORD: 'x9!kq2$zz' colour: x9!kq2$zz", ["x9!kq2$zz"]),
        ("db://admin:x9kq2zz@db.example/main", ["x9kq2zz"]),
        (
            f"{generate_token(2)}.{generate_token(3)}.{generate_token(4)}. Next",
            [f"{generate_token(2)}.{generate_token(3)}.{generate_token(4)}"],
        ),
        ("short words = only", []),
        ("password=hunter2 pwd: 'x' key => k9 pass := q", ["hunter2", "x", "k9", "q"]),
        (
            "postgres://app:s3cr3@db redis://:z@db https://token:t0@git.example/a",
            ["s3cr3", "z", "t0"],
        ),
        ("note: password=abc auth: pwd= de", ["abc", "pwd=", "de"]),
        ("https://site.example/?token=t0&page=2&key=k1", ["t0", "k1"]),
        ('password = ";a"', [";a"]),
        ('password = "" db://app:@db key =>', []),
    ],
)
def test_candidates_are_long_tokens_assigned_values_and_url_passwords(text, expected):
    assert [text[start:end] for start, end in find_candidate_spans(text)] == expected


def test_dictionary_coverage_counts_characters_in_known_words():
    dictionary = frozenset({"api", "key", "keys", "my"})
    assert [
        dictionary_coverage(value, dictionary) for value in ("xxAPIKeys_9", "my", "")
    ] == [7 / 11, 0, 0]


def test_classifies_held_out_findings_by_value_context_and_path(spark, model):
    held_out_labels = {
        finding[:4]: finding[4] for finding in map(labelled, range(5000, 5500))
    }
    scored_df = score_candidates(
        spark.createDataFrame(
            [(*candidate, None) for candidate in held_out_labels], FINDING_SCHEMA
        ),
        model,
    )
    assert (
        sum(
            (row.probability >= 0.5) == held_out_labels[row[:4]]
            for row in scored_df.collect()
        )
        >= 490
    )


def test_candidates_include_context_and_path_for_labelling(spark):
    docs = make_corpus(
        spark, [(1, None), (2, f"{'é' * 60} {generate_token(1)} end", "a.py")]
    )
    expected = (
        2,
        61,
        61 + len(generate_token(1)),
        generate_token(1),
        "é" * 47 + " ",
        " end",
        "a.py",
    )
    assert rows(find_secret_candidates(docs, "source")) == [expected]


def test_scan_reports_redacted_secrets_with_character_offsets(spark, model):
    secret = generate_token(9)
    text = f'𝛽 checksum = "{generate_token(8)}" {generate_text(1, 100_000)} token = "{secret}"'
    doc_paths = [
        (1, "src/app.py"),
        (1, "src/app.py"),
        (None, None),
        (2, "tests/fixtures/app.py"),
    ]
    docs = make_corpus(spark, [(doc_id, text, path) for doc_id, path in doc_paths])
    findings_df = scan_secrets(docs, model, path="source")
    reported = [
        (doc_id, text[start:end], hint)
        for doc_id, start, end, hint, _ in rows(findings_df)
    ]
    assert reported == [
        (doc_id, secret, f"{secret[: len(secret) // 10]}…") for doc_id in (None, 1, 1)
    ]
    assert "Exchange" not in get_query_plan(findings_df)


def test_edge_case_and_empty_inputs_have_no_findings(odd, nothing, model):
    assert scan_secrets(odd, model, path="a.b").isEmpty()
    assert scan_secrets(nothing, model).isEmpty()


@pytest.mark.parametrize(
    "seeds", [[], [0], [2]], ids=["no findings", "only a secret", "only a false alarm"]
)
def test_classifier_trained_without_both_classes_warns_and_reports_all_candidates(
    spark, nothing, seeds
):
    with pytest.warns(UserWarning, match="no candidate will be filtered"):
        model = train_secret_classifier(
            spark.createDataFrame([*map(labelled, seeds)], FINDING_SCHEMA), nothing
        )
    docs = make_corpus(
        spark,
        [
            f'token = "{generate_token(1)}"',
            f'checksum = "{generate_token(2)}"',
            "plain words",
        ],
    )
    assert rows(scan_secrets(docs, model), "doc_id", "probability") == [
        (0, 0.5),
        (1, 0.5),
    ]


def test_cli_trains_on_stored_findings_and_scans_documents(spark, tmp_path):
    docs = make_corpus(
        spark,
        [
            (0, f'token = "{generate_token(9)}"', "src/app.py"),
            (1, f'checksum = "{generate_token(8)}"', "src/app.py"),
        ],
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([*map(labelled, range(500))], FINDING_SCHEMA).write.parquet(
        f"{tmp_path}/labelled_findings.parquet"
    )
    main(["secret_findings", str(tmp_path), f"{tmp_path}/found"], spark)
    assert rows(spark.read.parquet(f"{tmp_path}/found"), "doc_id", "start", "end") == [
        (0, 9, 9 + len(generate_token(9)))
    ]
