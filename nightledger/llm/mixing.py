"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 1.4 times its size contributes one full copy of every document. The
remaining 0.4 is a fixed-size sample: each document gets an inclusion probability and is ranked
by the odds of a random draw divided by its inclusion odds, and the lowest ranks are selected.
Sample sizes and targets are both measured in words, so a source deviates from its target by at
most half of one document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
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
    with_offsets,
)

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]

_RANK_BUCKETS = 2**14
_RANDOM_BITS = 52


def fixed_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    cases = [
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(default)))


def cyclic_weights(pattern: Sequence[float] = (3, 1, 2)) -> Weights:
    """Assign a repeating pattern of weights to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", col("source").isNull())
        indexed = with_offsets(flagged, ["unnamed", "source"], lit(1))
        weight = lit([float(w) for w in pattern])[col("offset") % len(pattern)]
        return indexed.select(*sources.columns, weight.alias("weight"))

    return add_weights


@dataclass(frozen=True)
class Mixture:
    """Allocates ``budget`` times the corpus word count across sources by weight.

    No document is sampled more than ``max_copies`` times; a capped source's shortfall is
    redistributed to the others. Inclusion probabilities scale with document size to the power
    ``size_power``: 0 is uniform and 1 is proportional to size. Above 0, fewer words depend on
    the random draw.

    Requires ``doc_id``, ``text`` and ``source`` columns. A null source forms its own group. Null
    or empty text has size 0 and appears only in the full copies of its source. The random draw
    is a hash of ``doc_id`` and ``seed``, so sampling is deterministic. Rows with the same id
    (including null) share a draw, and tied ranks are selected or dropped together. Other columns
    do not affect sampling, and empty input returns an empty result.
    """

    weights: Weights
    budget: float = 1.5
    max_copies: int = 2
    size_power: float = 0.5
    seed: int = 0

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each row's size and sampling outcome, with its source's size and target."""
        doc_sizes = stored(self._sized(docs, col("doc_id")), "sizes")
        return _with_copy_counts(
            doc_sizes, self._plan(doc_sizes), self._measure
        ).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("copies") * col("size")).alias("taken"),
            "source",
            "copies",
            "inclusion",
            "draw",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus: one row per sampled copy, with all input columns."""
        doc_sizes = stored(self._sized(docs, row_struct()), "sizes")
        sampled = _with_copy_counts(
            doc_sizes, self._plan(doc_sizes.drop("row")), self._measure
        )
        return sampled.select("row", explode(array_repeat(lit(0), "copies"))).select(
            "row.*"
        )

    @property
    def _measure(self) -> Column:
        """The size measure that a document's inclusion probability is proportional to."""
        return when(col("size") > 0, F.pow("size", self.size_power)).otherwise(0.0)

    def _sized(self, docs: DataFrame, passthrough_col: Column) -> DataFrame:
        size = regexp_count(valid_text("text"), lit(WORD_PATTERN)).cast("bigint")
        hash_bits = shiftrightunsigned(
            xxhash64(lit(self.seed), "doc_id"), 64 - _RANDOM_BITS
        )
        draw = (hash_bits + 0.5) / 2**_RANDOM_BITS
        # Wrap the source in a struct to make the join key null-safe.
        join_key = struct("source").alias("key")
        return docs.select(
            passthrough_col, join_key, size.alias("size"), draw.alias("draw")
        )

    def _plan(self, doc_sizes: DataFrame) -> DataFrame:
        """Build the sampling plan: one row of sampling parameters per source.

        Per-source tables are materialized before being joined to the documents, so Spark
        broadcasts them only if they are actually small and can otherwise split skewed join keys.
        """
        by_size = stored(
            doc_sizes.groupBy("key", "size").agg(F.sum("size").alias("words")),
            "by-size",
        )
        sources = by_size.groupBy("key").agg(F.sum("words").alias("source_size"))
        targets = self._targets(
            self.weights(sources.withColumn("source", col("key.source")))
        )
        copies = floor(coalesce(try_divide("target", "source_size"), lit(0)))
        quotas = targets.withColumns(
            {
                "whole_copies": copies,
                "quota": col("target") - copies * col("source_size"),
            }
        )
        scales = _compute_sampling_scales(by_size, quotas, self._measure)
        sampling_params = stored(quotas.join(scales, "key", "left"), "designs")
        cutoffs = _compute_rank_cutoffs(
            _with_pareto_rank(doc_sizes, sampling_params, self._measure)
        )
        return stored(sampling_params.join(cutoffs, "key", "left"), "mix-plan")

    def _targets(self, sources: DataFrame) -> DataFrame:
        """Compute targets by water-filling, so uncapped sources absorb the remaining budget."""
        sources = stored(sources, "sources")
        weight = col("weight")
        cap = self.max_copies * col("source_size").cast("double")
        words_per_weight = -math.inf
        while True:
            is_capped = (weight > 0) & (words_per_weight * weight >= cap)
            remaining = self.budget * F.sum("source_size") - F.sum(
                when(is_capped, cap).otherwise(0)
            )
            rate_expr = try_divide(remaining, F.sum(when(~is_capped, weight)))
            min_cap_rate_expr = F.min(when(~is_capped, try_divide(cap, weight)))
            next_rate, min_cap_rate = sources.agg(rate_expr, min_cap_rate_expr).first()
            converged = next_rate is None or next_rate <= max(
                words_per_weight, min_cap_rate
            )
            words_per_weight = max(words_per_weight, next_rate or 0.0)
            if converged:
                return sources.withColumn(
                    "target", least(words_per_weight * weight, cap)
                )


def _compute_sampling_scales(
    by_size: DataFrame, quotas: DataFrame, measure: Column
) -> DataFrame:
    """Compute each source's ``scale`` so that its expected sampled word count equals its quota.

    The inclusion probability is ``min(1, scale * measure)``. Each size is tried as the largest
    with probability below 1. Wrong candidates underestimate the scale, so the maximum is used.
    Each window partition holds a source's distinct sizes, fewer than ``sqrt(2 * source_size)``.
    """
    size_window = Window.partitionBy("key").orderBy("size")
    guaranteed_words = col("source_size") - F.sum("words").over(size_window)
    scale = (col("quota") - guaranteed_words) / F.sum(col("words") * measure).over(
        size_window
    )
    candidates = (
        by_size.filter("size > 0").join(quotas, "key").withColumn("guess", scale)
    )
    return candidates.groupBy("key").agg(F.max("guess").alias("scale"))


def _with_pareto_rank(
    doc_sizes: DataFrame, sources: DataFrame, measure: Column
) -> DataFrame:
    """Add ``inclusion`` and ``rank``, the Pareto odds ratio q mapped to [0, 1] as q / (1 + q)."""
    inclusion = col("inclusion")
    draw = col("draw")
    odds_numerator = draw * (1 - inclusion)
    odds_denominator = inclusion * (1 - draw)
    return (
        doc_sizes.join(sources, "key")
        .withColumn("inclusion", least(coalesce("scale", lit(0.0)) * measure, lit(1.0)))
        .withColumn("rank", odds_numerator / (odds_numerator + odds_denominator))
    )


def _compute_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Compute each source's ``cut``, the exclusive upper bound on sampled ranks.

    To avoid sorting a whole source, a histogram of ranks locates the bucket where the quota is
    reached, and only the ranks in that bucket are sorted.
    """
    ranked = ranked.withColumn("bucket", floor(col("rank") * _RANK_BUCKETS))
    source_window = Window.partitionBy("key")
    words = col("words")

    def sum_preceding_words(order_col: str) -> Column:
        return F.sum(words).over(source_window.orderBy(order_col)) - words

    cutoff_buckets = (
        ranked.groupBy("key", "quota", "bucket")
        .agg(F.sum("size").alias("words"))
        .withColumn("room", col("quota") - sum_preceding_words("bucket"))
        .filter("room > 0")
        .groupBy("key")
        .agg(F.max("bucket").alias("bucket"), F.min("room").alias("room"))
    )
    bucket_upper_bound = least((col("bucket") + 1) / _RANK_BUCKETS, lit(1.0))
    exceeds_quota = sum_preceding_words("rank") + words / 2 > col("room")
    return (
        ranked.join(stored(cutoff_buckets, "last-buckets"), ["key", "bucket"])
        .groupBy("key", "bucket", "room", "rank")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "cut", when(exceeds_quota, col("rank")).otherwise(bucket_upper_bound)
        )
        .groupBy("key")
        .agg(F.min("cut").alias("cut"))
    )


def _with_copy_counts(
    doc_sizes: DataFrame, plan: DataFrame, measure: Column
) -> DataFrame:
    extra_copy = when(col("rank") < col("cut"), 1).otherwise(0)
    copies = (col("whole_copies") + extra_copy).cast("int")
    return _with_pareto_rank(doc_sizes, plan, measure).withColumn("copies", copies)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a mix at 150% of the corpus word count, with source weights cycling 3, 1, 2."""
    return Mixture(cyclic_weights()).report(read_table(spark, data_dir, "documents"))
