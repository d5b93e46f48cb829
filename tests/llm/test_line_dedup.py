"""Tests for template-based line deduplication, using synthetic data and a Python reference."""

import math
import re
from collections import Counter, defaultdict

import pytest

from creditloom.llm.line_dedup import remove_recurring_lines
from creditloom.llm.queries import deduplicated_lines
from tests.llm import corpus


def parse(line: str) -> tuple[tuple, tuple]:
    words = corpus.split_words(line)
    masked = [None if re.search(r"[0-9]|.@.|://", word) else word for word in words]
    tokens = masked if any(masked) else words
    return (len(tokens), *tokens[:2]), tuple(tokens[2:])


def reference_removals(texts: list[str]) -> list[list[int]]:
    parsed = [
        {
            i: parse(line)
            for i, line in enumerate(text.split("\n"))
            if corpus.split_words(line)
        }
        for text in texts
    ]
    variants = {variant for lines in parsed for variant in lines.values()}
    support = Counter(
        (leaf, *field) for leaf, fields in variants for field in enumerate(fields)
    )

    def build_template(leaf: tuple, fields: tuple) -> tuple:
        supports = [support[leaf, *field] for field in enumerate(fields)]
        min_fields = max(math.ceil((len(fields) + 2) * 0.7), 5) - 2
        cutoff = sorted(supports)[-min_fields] if min_fields < len(fields) else 0
        return leaf, *(
            field if 2 * n > cutoff else "*" for field, n in zip(fields, supports)
        )

    texts_by_template = defaultdict(set)
    for text, lines in zip(texts, parsed):
        for variant in lines.values():
            texts_by_template[build_template(*variant)].add(text)
    return [
        [i for i, v in lines.items() if len(texts_by_template[build_template(*v)]) >= 3]
        for lines in parsed
    ]


def clean_texts(spark, texts: list[str], **options) -> list[str]:
    docs = corpus.documents(spark, enumerate(texts))
    return [
        row.text
        for row in remove_recurring_lines(docs, **options).orderBy("doc_id").collect()
    ]


@pytest.mark.parametrize("sample", [True, False])
def test_removed_lines_match_reference(spark, medium_corpus, tmp_path, sample):
    data_dir = (
        medium_corpus
        if sample
        else corpus.write_corpus(tmp_path, corpus.make_edge_case_rows())
    )
    rows = corpus.read_rows(data_dir)
    expected = Counter()
    for row, removed in zip(
        rows, reference_removals([row["text"] or "" for row in rows])
    ):
        remaining = (
            line
            for i, line in enumerate((row["text"] or "").split("\n"))
            if i not in removed
        )
        expected[
            row["doc_id"], row["text"] and "\n".join(remaining), len(removed), *removed
        ] += 1
    actual = deduplicated_lines(spark, data_dir).collect()
    assert Counter((*row[:3], *row.removed_lines) for row in actual) == expected


def test_templates_mask_numbers_and_variable_fields(spark):
    names = ["ada", "bo", "cy", "di", "ed", "ada"]
    bodies = [corpus.generate_text(i) for i in range(6)]
    texts = [
        f"2031-01-0{i} 10:0{i} worker started\n{body}\n"
        f"Posted by {name} in the {names[i - 2]} corner of this forum\n"
        f"{corpus.generate_text(50, 200)} {name} {corpus.generate_text(51, 100)}"
        for i, (name, body) in enumerate(zip(names, bodies))
    ]
    assert clean_texts(spark, texts) == bodies


@pytest.mark.parametrize("varying, removed", [(6, True), (30, True), (31, False)])
def test_token_similarity_threshold_applies_to_long_lines(spark, varying, removed):
    # Synthetic 100-word notices, with the site name substituted at evenly spaced positions.
    positions = range(2, 100, 98 // varying)[:varying]
    words = corpus.generate_text(60, 100).split()
    notices = [
        " ".join(site if i in positions else word for i, word in enumerate(words))
        for site in ("north", "south", "west")
    ]
    assert clean_texts(spark, notices) == ([""] * 3 if removed else notices)


def test_preserves_superficially_similar_lines(spark):
    same_leaf = [
        f"In the {corpus.generate_text(i, 12)}\n{i} {i + 7}\n\nIt is {'ab'[i % 2] * i}"
        for i in range(9)
    ]
    duplicates = [corpus.generate_text(20)] * 5
    self_repeating = ["again and again\n" * 5, "again and again"]
    texts = same_leaf + duplicates + self_repeating
    assert clean_texts(spark, texts) == texts


def test_keep_first_preserves_template_in_first_document_and_its_duplicates(spark):
    texts = ["one\nshared", "two\nshared", "shared", "one\nshared"]
    assert clean_texts(spark, texts) == ["one", "two", "", "one"]
    assert clean_texts(spark, texts, keep_first=True) == [
        "one\nshared",
        "two",
        "",
        "one\nshared",
    ]


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "a\nmenu"),
        (1, "a\nmenu"),
        (1, "menu\nb"),
        (None, "c\nmenu\nd"),
        (None, None),
    ]
    docs = corpus.with_colliding_columns(corpus.documents(spark, rows), "removed_lines")
    actual = remove_recurring_lines(docs).collect()
    expected = [(1, "a"), (1, "a"), (1, "b"), (None, "c\nd"), (None, None)]
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(expected)
    assert corpus.colliding_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert clean_texts(spark, []) == []
