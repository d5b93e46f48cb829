"""Rule-based quality filtering using only built-in Spark functions.

:func:`with_text_metrics` evaluates each text independently. :func:`remove_frequent_lines` compares
documents from the same host to remove boilerplate such as menus, footers and notices.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from creditloom.functions.columns import column
from creditloom.llm.documents import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    document_key,
    join_document_results,
    bind_once,
    split_lines,
    unique_column_name,
    sanitized_text,
    remove_lines_at,
)
from creditloom.operators.joins import lookup_join
from creditloom.sources.workspace import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 5
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class LineThresholds:
    """Thresholds for removing frequent lines and flagging documents with too little text left.

    A line is removed if it occurs in more than ``host_share`` of its host's documents. The limit is
    at least ``floor`` documents, so small hosts keep coincidental repeats, and at most ``ceiling``.
    A document with removed lines is marked ``depleted`` if it retains fewer than ``min_chars``
    characters or less than ``min_share`` of its characters.
    """

    host_share: float = 0.01
    floor: int = 3
    ceiling: int = 200
    min_chars: int = 30
    min_share: float = 0.2


def with_text_metrics(
    docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20
) -> DataFrame:
    """Add five text metrics (all 0 for null text) and the ``base_failed`` flag.

    ``n_words`` and ``word_chars`` count words and their code points; ``n_symbols`` counts markup
    characters; ``n_dup_lines`` counts non-blank lines that duplicate an earlier line; and
    ``n_repeat_words`` counts words inside a 5-gram that occurs more than once. A text fails if it
    has fewer than ``min_words`` words, or more than ``max_repeat_percent`` are in repeated 5-grams.
    """

    def compute_metrics(text: Column, words: Column) -> Column:
        non_blank_lines = F.filter(
            split_lines(text), lambda line: line.rlike(WORD_PATTERN)
        )
        counts = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            bind_once(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            _count_repeated_words(words),
        )
        return struct(
            *(
                count.cast("long").alias(name)
                for count, name in zip(counts, METRIC_COLUMNS)
            )
        )

    def tokenize_and_measure(text: Column) -> Column:
        return bind_once(
            regexp_extract_all(text, lit(WORD_PATTERN), 0),
            lambda words: compute_metrics(text, words),
        )

    metrics_column = unique_column_name(docs, "measures")
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    too_repetitive = 100 * n_repeat_words > max_repeat_percent * n_words
    return (
        docs.withColumn(
            metrics_column, bind_once(sanitized_text(), tokenize_and_measure)
        )
        .withColumns({name: col(metrics_column)[name] for name in METRIC_COLUMNS})
        .withColumn("base_failed", (n_words < min_words) | too_repetitive)
        .drop(metrics_column)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, found by sorting the text's n-grams."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            neighbours = (
                get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1)
            )
            return entry["window"].isin(*neighbours)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    def count_repeats(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
        )
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_duplicates,
            bind_once(
                bind_once(sort_array(indexed), find_duplicate_starts),
                count_covered_words,
            ),
        )

    starts = sequence(lit(1), size(words) - WINDOW_WORDS + 1)
    ngrams = transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start, WINDOW_WORDS))
    )
    return coalesce(
        when(size(words) > WINDOW_WORDS, bind_once(ngrams, count_repeats)), lit(0)
    )


def normalised(line: Column) -> Column:
    """Lower-case and trim a line, collapse whitespace and replace each run of digits with 0."""
    collapsed = regexp_replace(line, rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " ")
    return lower(trim(regexp_replace(collapsed, "[0-9]+", "0")))


def remove_frequent_lines(
    docs: DataFrame,
    host: Column | str = "source",
    thresholds: LineThresholds = LineThresholds(),
) -> DataFrame:
    """Remove lines from ``text`` that occur in too many documents from the same host.

    Adds ``n_removed_lines`` and a ``depleted`` flag for documents to reject. ``host`` is a column
    or an expression such as ``try_parse_url(url, 'HOST')``; null hosts form one group. Exact copies
    and duplicate rows count as one document, since they should be deduplicated rather than all
    emptied. Blank lines are kept, and null or empty text is unchanged and not marked ``depleted``.
    """
    host = (column(host) if isinstance(host, str) else host).cast("string")
    key = document_key(host)
    lines = _hash_lines(docs, key, host)
    frequent_lines = materialize(_find_frequent_lines(lines, thresholds))
    removals = (
        lookup_join(lines, frequent_lines, ["host", "line"], "left_semi")
        .dropDuplicates(["key", "position"])
        .groupBy("key", "text_chars")
        .agg(
            collect_list("position").alias("positions"),
            F.sum("chars").alias("lost_chars"),
        )
    )
    remaining_chars = col("text_chars") - col("lost_chars")
    is_depleted = (remaining_chars < thresholds.min_chars) | (
        remaining_chars < thresholds.min_share * col("text_chars")
    )
    return join_document_results(
        docs,
        key,
        removals.select("key", "positions", is_depleted.alias("depleted")),
        lambda removal: {
            "text": remove_lines_at(col("text"), removal["positions"]),
            "n_removed_lines": coalesce(array_size(removal["positions"]), lit(0)).cast(
                "long"
            ),
            "depleted": coalesce(removal["depleted"], lit(False)),
        },
    )


def apply_quality_rules(
    docs: DataFrame,
    host: Column | str = "source",
    thresholds: LineThresholds = LineThresholds(),
) -> DataFrame:
    """Measure the original text, remove frequent lines, and set ``kept`` if both checks pass."""
    flagged = remove_frequent_lines(with_text_metrics(docs), host, thresholds)
    return flagged.withColumn("kept", ~col("base_failed") & ~col("depleted"))


def _hash_lines(docs: DataFrame, key: Column, host: Column) -> DataFrame:
    """Return one narrow row per non-blank line, exploded from materialized per-document arrays."""

    def to_line_struct(line: Column, position: Column) -> Column:
        return struct(
            position.alias("position"),
            xxhash64(line).alias("line"),
            length(line).alias("chars"),
        )

    line_structs = transform(
        transform(split_lines(sanitized_text()), normalised), to_line_struct
    )
    hashed_docs = materialize(
        docs.select(
            key.alias("key"),
            xxhash64(host, host.isNull()).alias("host"),
            F.filter(line_structs, lambda line: line["chars"] > 0).alias("lines"),
        )
    )
    total_chars = aggregate("lines.chars", lit(0), lambda acc, x: acc + x)
    with_lengths = hashed_docs.withColumn("text_chars", total_chars)
    return with_lengths.select("key", "host", "text_chars", inline("lines"))


def _find_frequent_lines(lines: DataFrame, thresholds: LineThresholds) -> DataFrame:
    """Return the (``host``, ``line``) pairs whose document frequency exceeds the host's limit."""
    doc_count = count_distinct("key.content")
    line_counts = lines.groupBy("host", "line").agg(doc_count.alias("documents"))
    candidates = materialize(line_counts.filter(col("documents") > thresholds.floor))
    limit = least(doc_count * thresholds.host_share, lit(thresholds.ceiling))
    host_limits = materialize(lines.groupBy("host").agg(limit.alias("allowed")))
    with_limits = lookup_join(candidates, host_limits, ["host"])
    return with_limits.filter(col("documents") > col("allowed")).select("host", "line")
