"""Amount enumeration fraud rule: declined attempts with decreasing amounts, then a success."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lag,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

from nightledger.functions.payments import is_rejected, is_successful
from nightledger.functions.times import MICROSECOND, interval, slot_index
from nightledger.operators.rows import bloom_semi_join
from nightledger.operators.sequences import (
    KeyedWindow,
    WindowColumns,
    apply_keyed_window,
)
from nightledger.operators.skew import salted_join
from nightledger.rules.alerts import as_alerts
from nightledger.rules.enrichment import SUSPECT_COLUMNS, TRANSACTION_ORDER, Enrichment
from nightledger.runtime import frees_scratch, materialize
from nightledger.schemas import AMOUNT_ENUMERATION, REJECT
from nightledger.sources.tables import open_tables

ENUMERATION_WINDOW = timedelta(minutes=20)
MIN_DECLINES = 3


def client_attempts(
    enrichment: Enrichment, condition: Column | None = None
) -> DataFrame:
    """Return this rule's input: deduplicated transactions with a client, optionally filtered."""
    df = (
        enrichment.transactions
        if condition is None
        else enrichment.transactions.filter(condition)
    )
    df = df.select("trans_id", "trans_date", "card_num", "amnt", "oper_result")
    return enrichment.attach_once(df, "client_id").filter(col("client_id").isNotNull())


def filter_attempts_near_declines(
    attempts: DataFrame, within: timedelta = ENUMERATION_WINDOW
) -> DataFrame:
    """Prefilter to attempts that could belong to or interrupt a chain, shuffling only declines.

    Time is bucketed by the maximum chain duration, so every chain falls within two adjacent
    buckets with at least ``MIN_DECLINES`` declines for its client. Each (client, bucket) is kept
    or dropped as a whole, so no rows are missing between two retained attempts that are close
    enough to share a chain.
    """
    bucket = slot_index("trans_date", max(within, MICROSECOND))
    last_bucket = col("last_slot")
    candidate_buckets_df = (
        attempts.filter(is_rejected())
        .select("client_id", explode(array(bucket, bucket + 1)).alias("last_slot"))
        .groupBy("client_id", last_bucket)
        .count()
        .filter(col("count") >= MIN_DECLINES)
        .select("client_id", explode(array(last_bucket - 1, last_bucket)).alias("slot"))
        .select(xxhash64("client_id", "slot").alias("_client_slot"))
    )
    # explode() stops the optimizer from recomputing the bucket for each Bloom filter bit.
    bucketed_df = attempts.withColumn(
        "_client_slot", explode(array(xxhash64("client_id", bucket)))
    )
    return bloom_semi_join(bucketed_df, candidate_buckets_df, "_client_slot").drop(
        "_client_slot"
    )


def is_success_after_decreasing_declines(window: WindowSpec) -> Column:
    """Check for a success directly after declines, with strictly decreasing amounts throughout."""
    amounts = [
        col("amnt"),
        *(lag("amnt", n + 1).over(window) for n in range(MIN_DECLINES)),
    ]
    matches_pattern = is_successful()
    for offset in range(1, MIN_DECLINES + 1):
        is_declined = lag("oper_result", offset).over(window) == REJECT
        matches_pattern = (
            matches_pattern & is_declined & (amounts[offset] > amounts[offset - 1])
        )
    return matches_pattern


def flag_enumeration(
    attempts: DataFrame,
    within: timedelta = ENUMERATION_WINDOW,
    details: WindowColumns = lambda window: {},
    *,
    screened: bool = False,
) -> DataFrame:
    """Return the successful transactions that end a chain, each with its ``chain_start``.

    ``attempts`` must be deduplicated. ``details`` can add window columns computed from the chain.
    Set ``screened`` if :func:`filter_attempts_near_declines` has already been applied.
    """
    attempts = attempts.filter(col("client_id").isNotNull())
    if not screened:
        attempts = materialize(
            filter_attempts_near_declines(attempts, within),
            "near-declines",
            compact=True,
        )

    def build_chain_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "_ends_chain": is_success_after_decreasing_declines(window),
            "chain_start": lag("trans_date", MIN_DECLINES).over(window),
            **details(window),
        }

    marked_df = apply_keyed_window(
        attempts,
        "client_id",
        TRANSACTION_ORDER,
        lambda df, keyed_window: keyed_window.neighbours(
            df, build_chain_columns, back=MIN_DECLINES
        ),
    )
    is_within_window = col("trans_date") - col("chain_start") <= interval(within)
    flagged_df = marked_df.filter(col("_ends_chain") & is_within_window).drop(
        "_ends_chain"
    )
    return flagged_df.withColumn("event_type", lit(AMOUNT_ENUMERATION))


def find_full_chains(
    attempts: DataFrame, within: timedelta = ENUMERATION_WINDOW
) -> DataFrame:
    """Summarize the longest run of declines with decreasing amounts before each flagged success."""
    runs_df = materialize(_find_decreasing_runs(attempts), "falling-runs")
    successes_df = runs_df.filter(is_successful()).select(
        "run", struct("trans_id", "trans_date", "amnt").alias("success")
    )
    is_within_window = col("success.trans_date") - col("trans_date") <= interval(within)
    chain_attempts_df = salted_join(
        runs_df, successes_df, "run", spread_by=["trans_id"], where=is_within_window
    )
    return (
        chain_attempts_df.groupBy("client_id", "success")
        .agg(
            count("*").alias("attempts"),
            F.min(struct(*TRANSACTION_ORDER, "amnt")).alias("first"),
            count_distinct("card_num").alias("cards"),
        )
        .filter(col("attempts") > MIN_DECLINES)
        .select(
            "success.trans_id",
            "client_id",
            "attempts",
            col("first.trans_id").alias("first_trans_id"),
            col("first.amnt").alias("first_amount"),
            col("success.amnt").alias("final_amount"),
            "cards",
        )
    )


def _find_decreasing_runs(attempts: DataFrame) -> DataFrame:
    """Return the attempts in runs where each decline is followed by a smaller amount.

    The ``run`` column holds the ID of the run's first transaction.
    """

    def build_run_flags(window: WindowSpec) -> dict[str, Column]:
        is_after_decline = lag("oper_result").over(window) == REJECT
        continues_run = is_after_decline & (lag("amnt").over(window) > col("amnt"))
        return {
            "_follows": coalesce(continues_run, lit(False)),
            "_followed": is_rejected() & (col("amnt") > lead("amnt").over(window)),
        }

    def assign_run_ids(df: DataFrame, keyed_window: KeyedWindow) -> DataFrame:
        marked_df = keyed_window.neighbours(df, build_run_flags, back=1, ahead=1)
        run_attempts_df = marked_df.filter(col("_follows") | col("_followed"))
        run_start = when(~col("_follows"), struct(*TRANSACTION_ORDER))
        runs_df = keyed_window.running(
            run_attempts_df.withColumn("run", run_start), {"run": F.max}
        )
        return runs_df.withColumn("run", col("run.trans_id")).drop(
            "_follows", "_followed"
        )

    return apply_keyed_window(attempts, "client_id", TRANSACTION_ORDER, assign_run_ids)


@frees_scratch
def rule_amount_enumeration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a client's successes after three declines with decreasing amounts within 20 minutes."""
    enrichment = Enrichment(
        open_tables(spark, data_dir), ("client_id", *SUSPECT_COLUMNS)
    )
    flagged_df = flag_enumeration(materialize(client_attempts(enrichment), "attempts"))
    return as_alerts(enrichment.attach(flagged_df, *SUSPECT_COLUMNS), "chain_start")


@frees_scratch
def amount_enumeration_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the full chain, with any number of attempts, for each amount enumeration alert."""
    attempts = client_attempts(Enrichment(open_tables(spark, data_dir), ["client_id"]))
    return find_full_chains(materialize(attempts, "attempts"))
