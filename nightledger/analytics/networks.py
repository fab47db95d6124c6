"""Graph analytics on client identity links and the card-terminal network."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    split,
    struct,
    zeroifnull,
)

from nightledger.functions.text import remove_spaces
from nightledger.operators.graph import (
    connected_components,
    diffuse,
    find_nearest_sources,
)
from nightledger.operators.skew import salted_join
from nightledger.rules.screening import find_blacklisted_clients
from nightledger.runtime import frees_scratch, materialize
from nightledger.sources.tables import open_tables

RISK_ITERATIONS = 10
RISK_RESTART_PROBABILITY = 0.15


def find_shared_identifiers(client_hist: DataFrame) -> DataFrame:
    """Return each client's passports and phones that also appear in another client's history.

    ``first_holder`` is the smallest ``client_id`` associated with the ``identifier``.
    """
    prefixed_ids = [
        concat(lit(f"{column}:"), remove_spaces(column))
        for column in ("passport_num", "phone")
    ]
    identifier = explode(array(*prefixed_ids)).alias("identifier")
    client_identifiers = client_hist.select("row_id", "client_id", identifier).dropna()
    shared_identifiers = (
        client_identifiers.groupBy("identifier")
        .agg(
            F.min("client_id").alias("first_holder"),
            F.max("client_id").alias("last_holder"),
        )
        .filter(col("first_holder") != col("last_holder"))
        .drop("last_holder")
    )
    return (
        salted_join(
            client_identifiers, shared_identifiers, "identifier", spread_by=["row_id"]
        )
        .drop("row_id")
        .distinct()
    )


def find_identity_rings(client_hist: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return each client's ring (connected component), its size and blacklisted member count."""
    # Linking each holder to the first one connects the group without generating all pairs.
    edges = find_shared_identifiers(client_hist).select(
        col("client_id").alias("node"), col("first_holder").alias("other")
    )
    components = connected_components(edges).withColumnRenamed("node", "client_id")
    members = materialize(
        client_hist.select("client_id")
        .dropna()
        .distinct()
        .join(components, "client_id", "left")
        .join(find_blacklisted_clients(client_hist, blacklist), "client_id", "left")
        .select(
            "client_id", coalesce("root", "client_id").alias("ring_id"), "listed_since"
        ),
        "ring-members",
    )
    rings = members.groupBy("ring_id").agg(
        count("*").alias("ring_size"), count("listed_since").alias("listed_members")
    )
    return salted_join(
        members.drop("listed_since"), rings, "ring_id", spread_by=["client_id"]
    )


def compute_distance_to_blacklisted(
    client_hist: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Compute each client's minimum hops to a blacklisted client via shared passports or phones."""
    memberships = find_shared_identifiers(client_hist).select(
        col("client_id").alias("node"), col("identifier").alias("group")
    )
    blacklisted = find_blacklisted_clients(client_hist, blacklist).select(
        col("client_id").alias("node")
    )
    return find_nearest_sources(memberships, blacklisted).select(
        col("node").alias("client_id"), "hops", col("source").alias("nearest_listed")
    )


def propagate_risk(
    transactions: DataFrame, iterations: int = RISK_ITERATIONS
) -> DataFrame:
    """Propagate risk from cards with confirmed fraud through the card-terminal graph."""
    card_transactions = transactions.filter(col("card_num").isNotNull())
    card_terminals = (
        card_transactions.filter(col("terminal").isNotNull())
        .select("card_num", "terminal")
        .distinct()
    )
    fraud_cards = (
        card_transactions.filter("is_fraud")
        .select("card_num", lit(1.0).alias("base"))
        .distinct()
    )
    pairs = salted_join(
        materialize(card_terminals, "card-terminals"),
        fraud_cards,
        "card_num",
        "left",
        spread_by=["terminal"],
    )
    card = concat(lit("card:"), "card_num")
    terminal = concat(lit("terminal:"), "terminal")

    def build_edge(src: Column, dst: Column, base_risk: Column) -> Column:
        return struct(src.alias("node"), dst.alias("other"), base_risk.alias("base"))

    bidirectional_edges = array(
        build_edge(card, terminal, zeroifnull("base")),
        build_edge(terminal, card, lit(0.0)),
    )
    node_parts = split("node", ":", 2)
    return diffuse(
        pairs.select(inline(bidirectional_edges)), iterations, RISK_RESTART_PROBABILITY
    ).select(
        node_parts[0].alias("node_type"),
        node_parts[1].alias("node_id"),
        col("value").alias("risk"),
    )


def client_identity_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients linked directly or transitively by shared passports or phones."""
    tables = open_tables(spark, data_dir)
    return find_identity_rings(tables["client_hist"], tables["passport_blacklist"])


def blacklist_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hop count from each linked client to the nearest blacklisted client."""
    tables = open_tables(spark, data_dir)
    return compute_distance_to_blacklisted(
        tables["client_hist"], tables["passport_blacklist"]
    )


@frees_scratch
def card_terminal_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score card and terminal risk from 0 to 1 to identify those compromised or exposed."""
    return propagate_risk(open_tables(spark, data_dir)["card_transactions"])
