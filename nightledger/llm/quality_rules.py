"""Quality rules with adaptive thresholds per language and source, using only Spark built-ins.

Typical values vary by group: German words are long, and manuals contain many symbols. Each
signal is therefore summarized in a quantile sketch per language and source, and a document is
rejected as an outlier when it lies far outside the quartiles of its group.

The sketch is DDSketch (Masson, Rim and Lee, 2019), a histogram with buckets of equal relative
width. Sketches merge by adding counts, so thresholds don't depend on partitioning or retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    grouping_id,
    length,
    lit,
    ln,
    map_from_arrays,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from nightledger.llm.corpus import (
    WORD_PATTERN,
    read_table,
    stored,
    valid_text,
    row_struct,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Characters that rarely appear in prose.
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 3
_POSITION_BITS = 32


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts, flagged when too high or, if ``two_sided``, too low.

    ``min_spread`` is a lower bound on the interquartile range for low-variance groups, so that
    a document isn't rejected for a single symbol when the rest of its group has none.
    """

    name: str
    count: str
    per: str
    min_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return try_divide(self.count, self.per)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", min_spread=0.6, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", min_spread=0.03),
    Signal("repeated_lines", "n_dup_lines", "n_lines", min_spread=0.15),
    Signal("repeated_words", "n_repeat_words", "n_words", min_spread=0.12),
)


@dataclass(frozen=True)
class QualityRules:
    """Applies two fixed base rules, then Tukey fences at ``reach`` IQRs beyond the quartiles.

    Requires ``text``, ``lang`` and ``source`` columns. A (language, source) group with fewer than
    ``min_documents`` falls back to the merged sketch for its language, then for the corpus.

    Null or empty text has no words and fails the base rules. A null language or source forms its
    own group. Fences are inclusive. Duplicate rows are counted and evaluated individually, other
    columns do not affect the outcome, and empty input returns an empty result. Runtime is
    O(n log n) in the number of words per text.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    signals: Sequence[Signal] = SIGNALS
    reach: float = 3.0
    min_documents: int = 50
    relative_error: float = 0.01

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, counts, pass/fail flags and failed signals."""
        results = self._judged(docs, struct("doc_id").alias("row"))
        return results.select(
            "row.doc_id", *COUNT_COLUMNS, "base_failed", "kept", "failed_signals"
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass every rule, with all input columns."""
        return self._judged(docs, row_struct()).filter("kept").select("row.*")

    def sketches(self, counts: DataFrame) -> DataFrame:
        """Count ``documents`` per group, ``signal`` and ``bucket``. Zeros use the null bucket."""
        values = explode(self._by_signal(Signal.value)).alias("signal", "value")
        bucket = when(col("value") > 0, ceil(ln("value") / math.log(self._growth)))
        return (
            counts.select("lang", "source", values)
            .groupBy("lang", "source", "signal", bucket.alias("bucket"))
            .agg(F.count("*").alias("documents"))
        )

    def thresholds(self, sketches: DataFrame) -> DataFrame:
        """Return a ``fences`` map, keyed by signal, for each ``lang`` and ``source``.

        ``sketches`` may be the union of several runs' sketches; they are merged here.
        """
        fences = stored(self._fences(sketches), "fences")
        eligible = fences.filter(col("documents") >= self.min_documents)
        lang_fences = eligible.filter("merged = 1").selectExpr(
            "lang AS of", "fences AS wider"
        )
        corpus_fences = fences.filter("merged = 3").select("fences").scalar()
        group_fences = when(col("documents") >= self.min_documents, col("fences"))
        return (
            fences.filter("merged = 0")
            .join(lang_fences, col("lang").eqNullSafe(col("of")), "left")
            .select(
                "lang",
                "source",
                coalesce(group_fences, "wider", corpus_fences).alias("fences"),
            )
        )

    @property
    def _growth(self) -> float:
        return (1 + self.relative_error) / (1 - self.relative_error)

    def _by_signal(self, value_fn: Callable[[Signal], Column]) -> Column:
        names = lit([signal.name for signal in self.signals])
        return map_from_arrays(names, array(*map(value_fn, self.signals)))

    def _fences(self, sketches: DataFrame) -> DataFrame:
        """Compute fences per language and source (``merged`` 0), language (1) and corpus (3)."""
        group_cols = ["merged", "lang", "source"]
        grouping_sets = [
            ["signal", "bucket", *cols] for cols in (["lang", "source"], ["lang"], [])
        ]
        merged = sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
            grouping_id().alias("merged"), F.sum("documents").alias("documents")
        )
        sketch_window = Window.partitionBy(*group_cols, "signal")
        bucket_value = 2 * F.pow(lit(self._growth), "bucket") / (self._growth + 1)
        ranked = merged.withColumns(
            {
                "value": coalesce(bucket_value, lit(0.0)),
                "rank": F.sum("documents").over(sketch_window.orderBy("bucket")),
                "total": F.sum("documents").over(sketch_window),
            }
        )

        def compute_fence(signal: Signal) -> Column:
            value = when(col("signal") == signal.name, col("value"))
            q1, q3 = (
                F.min(when(col("rank") >= quantile * col("total"), value))
                for quantile in (0.25, 0.75)
            )
            margin = self.reach * greatest(q3 - q1, lit(signal.min_spread))
            lower_bound = q1 - margin if signal.two_sided else lit(0.0)
            return struct(lower_bound.alias("low"), (q3 + margin).alias("high"))

        return ranked.groupBy(*group_cols).agg(
            F.max("total").alias("documents"),
            self._by_signal(compute_fence).alias("fences"),
        )

    def _judged(self, docs: DataFrame, passthrough_col: Column) -> DataFrame:
        words = col("n_words")
        repeats = col("n_repeat_words")
        base_failed = (words < self.min_words) | (
            100 * repeats > self.max_repeat_percent * words
        )
        counts = compute_text_counts(
            docs.select(passthrough_col, "lang", "source", "text")
        )
        counts = stored(counts, "text-counts").withColumn("base_failed", base_failed)
        thresholds = self.thresholds(self.sketches(counts.filter(~col("base_failed"))))

        def flag_outlier(signal: Signal) -> Column:
            fence = col("fences")[signal.name]
            return when(
                ~signal.value().between(fence["low"], fence["high"]), signal.name
            )

        # Materialize the thresholds so they are broadcast only if actually small. Otherwise both
        # sides of the join are plain scans, which lets Spark split skewed keys.
        join_key = struct("lang", "source").alias("kind")
        group_thresholds = stored(thresholds.select(join_key, "fences"), "thresholds")
        return (
            counts.select("*", join_key)
            .join(group_thresholds, "kind", "left")
            .withColumn(
                "failed_signals", array_compact(array(*map(flag_outlier, self.signals)))
            )
            .withColumn("kept", ~col("base_failed") & (size("failed_signals") == 0))
        )


def compute_text_counts(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with :data:`COUNT_COLUMNS` and ``n_lines``, the non-blank line count.

    Repeated word n-grams are found by sorting on a short hash, then sorting the few that share a
    hash by their words. Each array gets its own projection so that it is evaluated only once.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    n_ngrams = greatest(size(words) - (_WINDOW_WORDS - 1), lit(0))

    def get_ngram(pos: Column) -> list[Column]:
        return [get(words, pos + offset) for offset in range(_WINDOW_WORDS)]

    def pack_ngram(_: Column, pos: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(pos)), _POSITION_BITS).bitwiseOR(pos)

    def unpack_ngram(key: Column) -> Column:
        pos = key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(pos)).alias("words"), pos.alias("place")
        )

    def get_positions(ngram: Column) -> Column:
        return array(*(ngram["place"] + offset for offset in range(_WINDOW_WORDS)))

    candidates = _items_with_duplicate_key(
        "hashed", lambda key: shiftright(key, _POSITION_BITS)
    )
    repeated = _items_with_duplicate_key("spelled", lambda ngram: ngram["words"])
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": size(
            array_distinct(flatten(transform(repeated, get_positions)))
        ),
    }
    return (
        docs.withColumn("text", valid_text(text))
        .withColumn("words", regexp_extract_all(text, lit(WORD_PATTERN), 0))
        .withColumn(
            "lines", F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        )
        .withColumn(
            "hashed", sort_array(transform(F.slice(words, 1, n_ngrams), pack_ngram))
        )
        .withColumn("spelled", sort_array(transform(candidates, unpack_ngram)))
        .withColumns({name: count.cast("bigint") for name, count in counts.items()})
        .drop("text", "words", "lines", "hashed", "spelled")
    )


def _items_with_duplicate_key(
    array_col: str, key: Callable[[Column], Column]
) -> Column:
    """Return the items of a sorted array whose key occurs more than once."""

    def is_duplicate(item: Column, pos: Column) -> Column:
        return key(item).isin(
            key(get(array_col, pos - 1)), key(get(array_col, pos + 1))
        )

    return F.filter(array_col, is_duplicate)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the quality thresholds for its language and source."""
    return QualityRules().report(read_table(spark, data_dir, "documents"))
