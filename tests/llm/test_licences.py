"""Tests for the licence scanner, including unseen notices. Copyright holders are fictional."""

import numpy as np
import pyarrow as pa
import pytest

from creditloom.llm.licence_notices import NOTICES
from creditloom.llm.licences import (
    UNKNOWN,
    Template,
    fit_licence_classifier,
    fit_on_paragraphs,
    scan_licences,
)
from creditloom.llm.queries import licence_findings
from tests.llm import corpus

UNSEEN_LICENCE_TEXTS = {
    'Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "This project is distributed under the MIT licence.": "MIT",
    "LICENSED!! UNDER!! THE!! MIT!! LICENSE.!!": "MIT",
    "# Available under the GNU General Public License, version 2 or later": "GPL",
    "It is offered under the GNU Lesser General Public License version 2.1": "LGPL",
    "Photos licensed under CC BY-SA 3.0": "CC-BY-SA",
    "Data: licensed under CC BY 4.0": "CC-BY",
    "Our course is licensed under CC BY-NC-SA 3.0.": "CC-BY-NC",
    "(c) 2031 Example Widgets Ltd. All Rights Reserved.": "proprietary",
    "// SPDX-License-Identifier: BSD-2-Clause": "BSD",
    "They studied at MIT and hold a driving license.": UNKNOWN,
    "Licensed under the Example Widgets Community Agreement.": UNKNOWN,
    "Released under the Example License.": UNKNOWN,
    "The general public has rights, and all tables are reserved.": UNKNOWN,
}


@pytest.fixture(scope="module")
def classifier():
    return fit_on_paragraphs(
        [corpus.generate_text(i) for i in range(200)] + ["All rights reserved."]
    )


def scan(spark, classifier, texts, **options) -> list:
    docs = corpus.documents(spark, enumerate(texts))
    return scan_licences(docs, classifier, **options).orderBy("doc_id").collect()


def test_classifies_known_and_unseen_notices_by_family(spark, classifier):
    expected = {
        text: family for family, texts in NOTICES.items() for text in texts
    } | UNSEEN_LICENCE_TEXTS
    assert {
        row.text: row.licence for row in scan(spark, classifier, expected)
    } == expected


def test_non_licence_paragraphs_are_unknown_with_high_confidence(classifier):
    paragraphs = pa.array([corpus.generate_text(i, i % 90) for i in range(1000, 1200)])
    probabilities = classifier.probabilities(*classifier.ngrams.read(paragraphs))
    assert (
        probabilities.sum(axis=0) == pytest.approx(1) and probabilities[0].min() > 0.95
    )


@pytest.mark.parametrize("separator", ["\n", "\n\n"])
def test_findings_report_paragraph_index_and_offsets(spark, classifier, separator):
    long_paragraph = f"{corpus.generate_text(1, 20_000)} Released under the MIT License. {corpus.generate_text(2)}"
    paragraphs = ["é 😀", long_paragraph, "", "All rights reserved."]
    _, row = scan(
        spark, classifier, ["x", separator.join(paragraphs)], separator=separator
    )
    assert row.families == ["MIT", "proprietary"]
    actual = {f.paragraph: row.text[f.start : f.end] for f in row.findings}
    assert actual == {1: long_paragraph, 3: paragraphs[3]}


def test_prediction_without_matching_notice_is_not_confirmed(spark, classifier):
    (row,) = scan(
        spark, classifier, ["GNU Affero, Affero General: see the GNU Affero page"]
    )
    assert [(f.family, f.confirmed) for f in row.findings] == [("AGPL", False)]
    assert row.licence == UNKNOWN


@pytest.mark.parametrize(
    ("paragraph", "expected"),
    [
        ([9, 1, 2, 3, 4, 9], 1),
        ([1, 2, 9, 3, 4], 0.875),
        ([1, 3, 4], 0.8),
        ([4, 3], 0.4),
        ([], 0),
    ],
)
def test_similarity_uses_weighted_word_edits(paragraph, expected):
    template = Template(np.array([1, 2, 3, 4]), np.array([0.1, 0.2, 0.3, 0.4]))
    assert template.similarity(np.array(paragraph, int)) == expected


def test_no_false_positives_or_negatives_on_sample_corpus(spark, medium_corpus):
    family_by_keyword = {
        "apache": "Apache",
        "by-nc": "CC-BY-NC",
        "general public": "GPL",
        "mit license": "MIT",
        "rights reserved": "proprietary",
    }
    expected = {
        row["doc_id"]: {
            family
            for keyword, family in family_by_keyword.items()
            if keyword in row["text"].lower()
        }
        for row in corpus.read_rows(medium_corpus)
    }
    actual = licence_findings(spark, medium_corpus).collect()
    assert {row.doc_id: set(row.families) for row in actual} == expected
    assert any(expected.values())


@pytest.mark.parametrize(
    "rows", [[], corpus.make_edge_case_rows()], ids=["empty", "odd"]
)
def test_edge_case_rows_have_no_licence(spark, rows):
    docs = corpus.with_colliding_columns(
        corpus.documents(spark, rows), "licence", "findings"
    )
    actual = scan_licences(docs, fit_licence_classifier(docs)).collect()
    assert [(row.licence, row.findings) for row in actual] == [(UNKNOWN, [])] * len(
        rows
    )
    assert corpus.colliding_columns_preserved(actual)
