import pytest

from statpanel.llm.licences import UNKNOWN, scan_licences, train_licence_model
from statpanel.llm.queries import licence_findings
from tests.comparing import get_query_plan, rows
from tests.llm.corpus import make_corpus, generate_text, with_colliding_columns

# Licence notices worded differently from every notice in the classifier's training data.
REWORDED_NOTICES = {
    "This project is licensed under the MIT licence; see the file LICENSE.": "MIT",
    "Copyright 2020 Example Ltd. All rights reserved. Licensed under the Apache License, Version 2.0": "Apache",
    "# you can redistribute it and/or modify it under the terms of the\n# GNU General Public License, version 2": "GPL",
    "Available under the terms of the GNU Lesser General Public License, version 3 or later.": "LGPL",
    "The server is licensed under the GNU Affero General Public License.": "AGPL",
    "// SPDX-License-Identifier: BSD-2-Clause": "BSD",
    "Photos are licensed under CC BY-SA 3.0 unless noted.": "CC-BY-SA",
    "Content licensed under a Creative Commons Attribution-NonCommercial 3.0 License.": "CC-BY-NC",
    "© 2019 Example Press — ALL RIGHTS RESERVED": "proprietary",
}
OTHER_LICENCES = [
    "Licensed under the Eclipse Public License, version 2.0.",
    "Released under the Zlib License.",
]
NON_LICENCE_TEXTS = [
    "She studied at MIT and later worked under the general manager of a public library.",
    "The Apache lived in the southwest.",
    "All tables are reserved, and the rights of guests are respected.",
    "He lost his driving license in version 2 of the story.",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_licence_model(
        make_corpus(spark, [generate_text(seed, 40) for seed in range(300)])
    )


def test_confirms_reworded_notices_marks_other_licences_unknown_and_ignores_prose(
    spark, model
):
    findings = scan_licences(
        make_corpus(spark, [*REWORDED_NOTICES, *OTHER_LICENCES, *NON_LICENCE_TEXTS]),
        model,
    )
    families = [*REWORDED_NOTICES.values(), *[UNKNOWN] * len(OTHER_LICENCES)]
    expected = [
        (doc_id, family, family != UNKNOWN) for doc_id, family in enumerate(families)
    ]
    assert rows(findings, "doc_id", "family", "confirmed") == expected
    assert "Exchange" not in get_query_plan(findings)


def test_spans_use_character_offsets_throughout_long_text(spark, model):
    first = "Released under the MIT License."
    last = "All rights reserved."
    text = f"𝛽é.\n{first}\n\n{generate_text(1, 150_000)}\n{last}"
    findings = scan_licences(
        with_colliding_columns(make_corpus(spark, [(None, text), (None, text)])), model
    )
    assert [text[start:end] for start, end in rows(findings, "start", "end")] == [
        first,
        first,
        last,
        last,
    ]


def test_prediction_with_insufficient_template_overlap_is_not_confirmed(spark, model):
    docs = make_corpus(
        spark, ["Permission is hereby granted, free of charge, to any person"]
    )
    assert rows(scan_licences(docs, model), "family", "confirmed") == [("MIT", False)]


def test_edge_case_and_empty_inputs_train_and_scan_without_findings(
    odd, nothing, model
):
    assert scan_licences(odd, train_licence_model(nothing)).isEmpty()
    assert scan_licences(nothing, train_licence_model(odd)).isEmpty()


def test_finds_all_licence_notices_in_corpus_without_false_positives(
    spark, ordinary_dir, duck
):
    family_by_marker = {
        "MIT L": "MIT",
        "Apache L": "Apache",
        "GNU G": "GPL",
        "BY-NC": "CC-BY-NC",
        "rights res": "proprietary",
    }
    documents = duck.sql("SELECT doc_id, text FROM documents").fetchall()
    expected = sorted(
        (doc_id, family, True)
        for doc_id, text in documents
        for marker, family in family_by_marker.items()
        if marker in text
    )
    assert (
        expected
        and rows(licence_findings(spark, ordinary_dir), "doc_id", "family", "confirmed")
        == expected
    )
