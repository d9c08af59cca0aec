"""Quality rules: remove per-host boilerplate lines and reject documents with too little text left.

Uses only built-in Spark functions, so no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwatch.functions.columns import evaluate_once
from stillwatch.llm.recurring import salted_join_parts, find_recurring_parts
from stillwatch.operators.joins import Lookup
from stillwatch.runtime import WIDE_ROW_DEFAULTS, apply_defaults, materialize

# In Java regexes, whitespace is exactly the ASCII space and code points 9 to 13.
WORD_PATTERN = r"\S+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5

_CONTROLS_AND_DIGITS = r"[\x09-\x0D0-9]"
_POSITION_BITS = 30

ColumnTransform = Callable[[Column], Column]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `check_quality`.

    A line is boilerplate if it appears in at least ``line_documents`` distinct documents of a host
    and in at least ``line_share`` of that host's documents. The share is ignored once the count
    reaches ``enough_line_documents``. A document must have ``min_words`` both before and after
    boilerplate removal, retain ``min_kept_share`` of its words, and have at most
    ``max_repeat_percent`` of its words in repeated n-grams.
    """

    line_documents: int = 5
    line_share: float = 0.01
    min_words: int = 10
    min_kept_share: float = 0.3
    max_repeat_percent: int = 20
    enough_line_documents: int = 10


def check_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Evaluate the rules for each row, nesting the input columns in the ``document`` struct.

    ======================= ==================================================================
    ``n_words``             runs of characters other than ASCII whitespace
    ``word_chars``          code points in those words
    ``n_symbols``           characters matching `SYMBOL_PATTERN`
    ``n_dup_lines``         non-blank lines that duplicate an earlier line
    ``n_repeat_words``      words in 5-grams that occur more than once in the text
    ``base_failed``         too few words, or too many repeated words
    ``kept``                not ``base_failed``, and enough words remain without boilerplate
    ``n_removed_lines``     boilerplate lines; ``n_removed_words`` counts their words
    ``clean_text``          the text with boilerplate lines removed
    ======================= ==================================================================

    Boilerplate matching ignores case, whitespace and digits; lines with no other content are never
    removed. Identical texts count once per host and get the same result. Null text is treated as
    empty and therefore fails. Null and empty hosts are grouped together. Text is never truncated.

    Near-duplicates would otherwise lose all their shared text. To prevent this, if most documents
    containing a line have at least half of their words in recurring lines, the one among those
    with the smallest id retains the line.
    """
    apply_defaults(docs_df.sparkSession, WIDE_ROW_DEFAULTS)
    texts_df = docs_df.select(
        F.struct("*").alias("document"),
        "doc_id",
        F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
    )
    text = F.coalesce("document.text", F.lit(""))
    texts_df = texts_df.withColumn("content", F.xxhash64("host", text))
    shared_lines_df = _find_shared_lines(
        texts_df.select("doc_id", "host", "content", text.alias("text")), rules
    )
    metrics_df = (
        Lookup(_find_boilerplate_lines(shared_lines_df), "content")
        .join(texts_df, "left")
        .withColumn(
            "found", evaluate_once(_compute_text_metrics(text, F.col("frequent")))
        )
        .select("document", "found.words.*", "found.lines.*")
    )
    n_words = F.col("n_words")
    n_remaining = F.col("n_words") - F.col("n_removed_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    too_few_remaining = (n_remaining < rules.min_words) | (
        n_remaining < rules.min_kept_share * n_words
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~(base_failed | too_few_remaining)}
    )


def apply_quality_rules(
    docs_df: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the documents that pass `check_quality`, with boilerplate removed.

    If an ``n_chars`` column exists, it is recomputed for documents whose text changed.
    """
    cleaned_doc = F.col("document").withField("text", F.col("clean_text"))
    if "n_chars" in docs_df.columns:
        n_chars = F.length("clean_text").cast(docs_df.schema["n_chars"].dataType)
        cleaned_doc = cleaned_doc.withField("n_chars", n_chars)
    document = F.when(F.col("n_removed_lines") > 0, cleaned_doc).otherwise(
        F.col("document")
    )
    passed_df = check_quality(docs_df, rules, host_col).filter("kept")
    return passed_df.select(document.alias("document")).select("document.*")


def _find_shared_lines(texts_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each distinct text's recurring line hashes (``parts``) and ``mostly_shared`` flag."""

    def summarize_line(line: Column) -> Column:
        word_count = F.regexp_count(line, F.lit(WORD_PATTERN))
        return F.struct(_line_hash(line).alias("part"), word_count.alias("words"))

    summaries_df = materialize(
        texts_df.withColumn(
            "lines", F.transform(_split_lines(F.col("text")), summarize_line)
        )
        .groupBy("host", "content")
        .agg(F.min("doc_id").alias("doc_id"), F.first("lines").alias("lines"))
        .withColumn(
            "n_words", F.aggregate("lines.words", F.lit(0), lambda acc, x: acc + x)
        )
    )
    recurring_df = find_recurring_parts(
        summaries_df.withColumn("parts", F.array_compact("lines.part")),
        rules.line_documents,
        rules.line_share,
        rules.enough_line_documents,
    )
    group_cols = ("host", "content", "doc_id", "n_words")
    mostly_shared = 2 * F.sum("words") >= F.col("n_words")
    return materialize(
        salted_join_parts(
            summaries_df.select(*group_cols, F.inline("lines")),
            recurring_df.select("host", "part"),
        )
        .groupBy(*group_cols)
        .agg(F.collect_set("part").alias("parts"), mostly_shared.alias("mostly_shared"))
    )


def _find_boilerplate_lines(shared_lines_df: DataFrame) -> DataFrame:
    """Return the sorted line hashes to remove (``frequent``) for each ``content`` that has any."""
    canonical_doc = F.min(F.when(F.col("mostly_shared"), F.struct("doc_id", "content")))
    exempt_lines_df = (
        shared_lines_df.withColumn("part", F.explode("parts"))
        .groupBy("host", "part")
        .agg(
            canonical_doc.alias("first"),
            F.avg(F.col("mostly_shared").cast("int")).alias("near_copies"),
        )
        .filter("near_copies > 0.5")
        .groupBy(F.col("first.content").alias("content"))
        .agg(F.collect_list("part").alias("spared"))
    )
    hashes_to_remove = F.array_except("parts", F.coalesce("spared", F.array()))
    return materialize(
        shared_lines_df.join(exempt_lines_df.hint("merge"), "content", "left")
        .select("content", F.sort_array(hashes_to_remove).alias("frequent"))
        .filter(F.size("frequent") > 0)
    )


def _let(value: Column, func: ColumnTransform) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if several lambdas reference it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _array_size(items: Column) -> Column:
    return F.size(items).cast("bigint")


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_hash(line: Column) -> Column:
    normalized = F.regexp_replace(
        F.replace(F.lower(line), F.lit(" ")), _CONTROLS_AND_DIGITS, ""
    )
    return _let(normalized, lambda line: F.when(line != "", F.xxhash64(line)))


def _compute_text_metrics(text: Column, boilerplate_hashes: Column) -> Column:
    def compute_word_metrics(words: Column) -> Column:
        return F.struct(
            _array_size(words).alias("n_words"),
            F.length(F.concat_ws("", words)).cast("bigint").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN))
            .cast("bigint")
            .alias("n_symbols"),
            _count_repeated_words(words).alias("n_repeat_words"),
        )

    return F.struct(
        _let(
            F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), compute_word_metrics
        ).alias("words"),
        _let(
            _flag_boilerplate_lines(text, boilerplate_hashes), _compute_line_metrics
        ).alias("lines"),
    )


def _flag_boilerplate_lines(text: Column, boilerplate_hashes: Column) -> Column:
    def flag_line(line: Column) -> Column:
        is_boilerplate = F.when(
            boilerplate_hashes.isNotNull(),
            _let(_line_hash(line), partial(_sorted_array_contains, boilerplate_hashes)),
        )
        return F.struct(
            line.alias("text"),
            F.coalesce(is_boilerplate, F.lit(False)).alias("frequent"),
        )

    return F.transform(_split_lines(text), flag_line)


def _sorted_array_contains(ordered: Column, value: Column) -> Column:
    """Check whether a sorted array contains a value, using binary search."""

    def search_step(index: Column, bit: Column) -> Column:
        next_index = index + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(ordered, next_index) <= value, next_index).otherwise(index)

    bits = F.sequence(F.log2(F.size(ordered)).cast("int"), F.lit(0))
    return ordered[F.aggregate(bits, F.lit(0), search_step)] == value


def _compute_line_metrics(lines: Column) -> Column:
    non_blank_lines = F.filter(lines["text"], lambda line: line.rlike(WORD_PATTERN))
    removed_lines = F.filter(lines, lambda line: line["frequent"])["text"]
    remaining_lines = F.filter(lines, lambda line: ~line["frequent"])["text"]
    n_removed_words = F.regexp_count(
        F.concat_ws(" ", removed_lines), F.lit(WORD_PATTERN)
    )
    n_dup_lines = _let(
        non_blank_lines, lambda x: _array_size(x) - _array_size(F.array_distinct(x))
    )
    return F.struct(
        n_dup_lines.alias("n_dup_lines"),
        _array_size(removed_lines).alias("n_removed_lines"),
        n_removed_words.cast("bigint").alias("n_removed_words"),
        F.concat_ws("\n", remaining_lines).alias("clean_text"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, in O(n log n) time.

    In most texts, all n-gram hashes are distinct. Otherwise, candidates are found by sorting keys
    that pack a hash and a position. Only the candidates are compared as strings, which rules out
    hash collisions and makes the count exact.
    """

    def hash_ngram(start: Column) -> Column:
        return F.xxhash64(
            *(F.get(words, start + offset) for offset in range(WINDOW_WORDS))
        )

    def build_sort_key(ngram_hash: Column, start: Column) -> Column:
        return F.shiftleft(ngram_hash, _POSITION_BITS).bitwiseOR(start)

    def extract_ngram(sort_key: Column) -> Column:
        start = sort_key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        ngram = F.concat_ws(" ", F.slice(words, start + 1, WINDOW_WORDS))
        return F.struct(ngram.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(WINDOW_WORDS))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
        )

    def count_from_hashes(hashes: Column) -> Column:
        sort_keys = F.transform(hashes, build_sort_key)
        candidates = _values_with_duplicate_keys(
            sort_keys, lambda k: F.shiftright(k, _POSITION_BITS), lambda k: k
        )
        ngrams = F.transform(candidates, extract_ngram)
        starts = F.sort_array(
            _values_with_duplicate_keys(
                ngrams, itemgetter("window"), itemgetter("start")
            )
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes),
            _let(starts, count_covered_words),
        )

    last_start = F.size(words) - WINDOW_WORDS
    n_repeated = F.when(
        last_start > 0,
        _let(
            F.transform(F.sequence(F.lit(0), last_start), hash_ngram), count_from_hashes
        ),
    )
    return F.coalesce(n_repeated, F.lit(0)).cast("bigint")


def _values_with_duplicate_keys(
    items: Column, key: ColumnTransform, value: ColumnTransform
) -> Column:
    """Return the distinct values of items with a duplicate ``key``. Items must sort by key first."""

    def pair_if_same_key(item: Column, next_item: Column) -> Column:
        return F.when(
            key(item) == key(next_item), F.array(value(item), value(next_item))
        )

    def compare_adjacent(ordered: Column) -> Column:
        return F.zip_with(
            ordered, F.slice(ordered, 2, F.size(ordered)), pair_if_same_key
        )

    return F.array_distinct(
        F.flatten(F.array_compact(_let(F.sort_array(items), compare_adjacent)))
    )
