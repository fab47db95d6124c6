"""Fraud rules based on the cardholder's documents: blacklist, passport and account agreement.

Each rule evaluates a transaction independently of the others, so no window is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, datediff, explode, when

from nightledger.functions.payments import is_successful
from nightledger.functions.times import calendar_day, cast_to_date, start_of_day
from nightledger.rules.alerts import as_alerts
from nightledger.rules.enrichment import (
    SUSPECT_COLUMNS,
    Enrichment,
    profile_transactions,
)
from nightledger.schemas import (
    BLACKLISTED_CLIENT,
    EXPIRED_PASSPORT,
    INEFFECTIVE_AGREEMENT,
)
from nightledger.sources.tables import Tables, open_tables


@dataclass(frozen=True)
class DocumentRule:
    """A fraud rule that compares a transaction with a date in the cardholder's documents."""

    event_type: str
    deadline: str
    raised: Callable[[], Column]


BLACKLIST_RULE = DocumentRule(
    BLACKLISTED_CLIENT,
    "listed_since",
    lambda: is_successful() & (col("trans_date") >= start_of_day("listed_since")),
)
PASSPORT_RULE = DocumentRule(
    EXPIRED_PASSPORT,
    "passport_valid_to",
    lambda: is_successful() & (col("trans_date") > start_of_day("passport_valid_to")),
)
AGREEMENT_RULE = DocumentRule(
    INEFFECTIVE_AGREEMENT,
    "valid_to",
    lambda: cast_to_date("trans_date") > col("valid_to"),
)
DOCUMENT_RULES = (BLACKLIST_RULE, PASSPORT_RULE, AGREEMENT_RULE)
DEADLINE_COLUMNS = tuple(rule.deadline for rule in DOCUMENT_RULES)


def flag_document_violations(
    df: DataFrame, rules: Sequence[DocumentRule] = DOCUMENT_RULES
) -> DataFrame:
    """Return one row per transaction and violated rule. ``df`` must have the deadline columns."""
    event_types = array(*(when(rule.raised(), rule.event_type) for rule in rules))
    return (
        df.filter(reduce(or_, (rule.raised() for rule in rules)))
        .withColumn("event_type", explode(event_types))
        .filter(col("event_type").isNotNull())
    )


def has_deadline_by(
    cutoff_date: date, rules: Sequence[DocumentRule] = DOCUMENT_RULES
) -> Column:
    """Return whether a cardholder has a deadline on or before ``cutoff_date``.

    Only these cardholders can violate a rule by that date. The predicate references no
    transaction columns, so it can filter the lookup before the join.
    """
    return reduce(
        or_, (col(rule.deadline) <= calendar_day(cutoff_date) for rule in rules)
    )


def build_document_alerts(
    tables: Tables, rules: Sequence[DocumentRule], *detail_cols: Column | str
) -> DataFrame:
    """Apply the given document rules to all stored transactions and return deduplicated alerts."""
    columns = (*(rule.deadline for rule in rules), *SUSPECT_COLUMNS)
    profile = profile_transactions(tables["card_transactions"])
    deadline_filter = has_deadline_by(profile.span.last.date(), rules)
    enrichment = Enrichment(
        tables, columns, profile=profile, of_interest=deadline_filter
    )
    return as_alerts(
        flag_document_violations(enrichment.attach_to_all(*columns), rules),
        *detail_cols,
    ).distinct()


def _days_over(rule: DocumentRule) -> Column:
    return datediff(cast_to_date("trans_date"), rule.deadline).alias("days_over")


def rule_blacklisted_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag successful transactions made since any passport the client ever held was blacklisted."""
    return build_document_alerts(
        open_tables(spark, data_dir), [BLACKLIST_RULE], "listed_since"
    )


def rule_expired_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful transactions made after the first instant of the passport's expiry day."""
    tables = open_tables(spark, data_dir)
    return build_document_alerts(tables, [PASSPORT_RULE], _days_over(PASSPORT_RULE))


def rule_ineffective_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions, successful or not, made after the last day of the account agreement."""
    tables = open_tables(spark, data_dir)
    return build_document_alerts(tables, [AGREEMENT_RULE], _days_over(AGREEMENT_RULE))
