"""Line deduplication with a log-template tree.

Each line is routed through a fixed-depth tree, as in the Drain log parser (He et al., 2017): first
by token count, then by leading tokens. Tokens that look like values (numbers, dates, addresses) are
replaced with wildcards up front. Lines in the same leaf are aligned field by field, and any field
that varies among otherwise equal lines also becomes a wildcard. The result is the line's template.

Drain compares a leaf's lines sequentially, which is order-dependent and needs the whole leaf in one
partition. This implementation counts field values within each leaf instead, so a leaf of any size
is distributed across tasks and the templates do not depend on partitioning.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from creditloom.llm.arrays import (
    from_lists,
    concat_ranges,
    run_sums,
    mix64,
    to_lists,
    to_structs,
)
from creditloom.llm.batches import with_kernel_columns
from creditloom.llm.documents import (
    document_key,
    join_document_results,
    bind_once,
    sanitized_text,
    remove_lines_at,
)
from creditloom.llm.tokens import hash_strings, contains_pattern, split_words
from creditloom.operators.joins import lookup_join
from creditloom.sources.workspace import materialize

_WILDCARD = np.uint64(0)
_LINES_SCHEMA = "lines array<struct<position int, leaf long, fields array<int>>>"


@dataclass(frozen=True)
class TemplateTree:
    """Settings for parsing lines into templates.

    The first ``leading_tokens`` tokens route a line to its leaf. Every remaining token is a field,
    regardless of line length. Tokens matching ``value_pattern`` become wildcards, unless every
    token in the line matches. Fields are generalised only if at least a ``similarity`` fraction of
    the line's tokens, and no fewer than ``min_constants``, remain constant.
    """

    leading_tokens: int = 2
    value_pattern: str = r"[0-9]|.@.|://"
    similarity: float = 0.7
    min_constants: int = 5


def remove_recurring_lines(
    docs: DataFrame,
    min_documents: int = 3,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines from ``text`` whose template occurs in at least ``min_documents`` documents.

    Adds ``removed_lines`` with their zero-based positions. With ``keep_first``, a template's lines
    are retained in the document with the smallest id and in its exact duplicates.

    Exact duplicates and repeated rows count as one document, so neither duplication alone nor
    repetition within a document triggers removal. Blank lines and null texts are preserved. A
    document with every line removed is kept with an empty text.
    """
    removed_positions = (
        find_recurring_lines(docs, min_documents, tree)
        .filter(~(col("in_first") & lit(keep_first)))
        .groupBy("key")
        .agg(sort_array(collect_set("position")).alias("positions"))
    )
    return join_document_results(
        docs,
        document_key(),
        removed_positions,
        lambda result: {
            "text": remove_lines_at(col("text"), result["positions"]),
            "removed_lines": coalesce(result["positions"], array()),
        },
    )


def find_recurring_lines(
    docs: DataFrame, min_documents: int = 3, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return the lines whose template occurs in at least ``min_documents`` documents.

    The columns are the document ``key``, line ``position``, ``template`` hash, ``documents`` (the
    template's document count) and ``in_first`` (whether this text is the first to contain it).
    """
    parsed = with_kernel_columns(
        docs.select("doc_id", "text"),
        partial(_parse_lines, tree),
        _LINES_SCHEMA,
        sanitized_text(),
    )
    lines = parsed.select(document_key().alias("key"), "lines").select(
        "key", inline("lines")
    )

    # Most prose lines fall in single-line leaves and are filtered out here. Their fields are about
    # as large as their text, so parse the texts twice and materialize only the remaining lines.
    frequent_leaves = (
        lines.groupBy("leaf")
        .count()
        .filter(col("count") >= min_documents)
        .select("leaf")
    )
    lines = lookup_join(lines, materialize(frequent_leaves), ["leaf"], "left_semi")
    lines = materialize(lines.withColumn("variant", xxhash64("leaf", "fields")))

    templates = materialize(_extract_templates(lines, tree))
    line_templates = lookup_join(
        lines.drop("leaf", "fields"), templates, ["variant"], "left"
    ).select("key", "position", coalesce("template", "variant").alias("template"))
    sort_key = struct(col("doc_id").isNull(), "doc_id", "content")
    recurring_templates = (
        line_templates.groupBy("template", col("key.content").alias("content"))
        .agg(F.min("key.doc_id").alias("doc_id"))
        .groupBy("template")
        .agg(count("*").alias("documents"), F.min(sort_key)["content"].alias("first"))
        .filter(col("documents") >= min_documents)
    )
    in_first = col("key.content") == col("first")
    matches = lookup_join(
        line_templates, materialize(recurring_templates), ["template"]
    )
    return matches.select(
        "key", "position", "template", "documents", in_first.alias("in_first")
    )


def _parse_lines(tree: TemplateTree, texts: pa.Array) -> list[pa.Array]:
    """Parse each text's non-blank lines into their position, leaf hash and field hashes."""
    lines, lines_per_text = from_lists(pc.split_pattern(texts, "\n"))
    vocabulary, ids, all_sizes = split_words(lines)
    has_tokens = all_sizes > 0
    sizes = all_sizes[has_tokens].astype(np.int64)

    is_value = contains_pattern(vocabulary, tree.value_pattern)[ids]
    is_value &= np.repeat(run_sums(is_value, sizes, np.int64) < sizes, sizes)
    hashes = np.where(is_value, _WILDCARD, hash_strings(vocabulary)[ids])
    token_positions = concat_ranges(1, sizes)
    hashes = mix64(hashes + token_positions.view(np.uint64))

    is_leading = token_positions <= tree.leading_tokens
    field_counts = np.maximum(sizes - tree.leading_tokens, 0)
    leaf_hashes = mix64(run_sums(hashes[is_leading], sizes - field_counts)) + mix64(
        sizes
    )

    parsed_lines = to_structs(
        position=concat_ranges(0, lines_per_text)[has_tokens],
        leaf=leaf_hashes.view(np.int64),
        fields=to_lists(hashes[~is_leading].astype(np.int32), field_counts),
    )
    return [to_lists(parsed_lines, run_sums(has_tokens, lines_per_text, np.int64))]


def _extract_templates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Compute the ``template`` of each distinct line (``variant``) similar to others in its leaf.

    A field's support is the number of variants in the leaf with the same value at that position.
    Fields are ranked by support, and a line needs its top ``needed`` fields to meet the similarity
    threshold. Any field with at most half the minimum support of those top fields is treated as
    variable and excluded from the template.
    """
    num_tokens = size("fields") + tree.leading_tokens
    required_constants = greatest(
        ceil(num_tokens * tree.similarity), lit(tree.min_constants)
    )
    required_fields = greatest(required_constants - tree.leading_tokens, lit(1)).cast(
        "int"
    )
    variants = lines.select(
        "variant", "leaf", "fields", required_fields.alias("needed")
    )
    variants = materialize(variants.filter(col("needed") < size("fields")).distinct())
    cells = variants.select("*", posexplode("fields")).select(
        "variant", "needed", xxhash64("leaf", "pos", "col").alias("cell")
    )
    shared_cells = (
        cells.groupBy("cell").agg(count("*").alias("support")).filter("support > 1")
    )

    def hash_template(min_support: Column) -> Column:
        constant_cells = F.filter(
            "cells", lambda cell: 2 * cell["support"] > min_support
        )
        return xxhash64(sort_array(constant_cells["cell"]))

    return (
        lookup_join(cells, materialize(shared_cells), ["cell"])
        .groupBy("variant", "needed")
        .agg(
            sort_array(collect_list(struct("support", "cell")), asc=False).alias(
                "cells"
            )
        )
        .filter(size("cells") >= col("needed"))
        .select(
            "variant",
            bind_once(
                element_at("cells", col("needed"))["support"], hash_template
            ).alias("template"),
        )
    )
