"""Client entity resolution and link analysis over shared identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.text import normalise_name
from swipewatch.operators.distances import find_nearest_sources
from swipewatch.operators.graph import connected_components_from_groups
from swipewatch.operators.joins import get_latest_delivery, lookup, union_all
from swipewatch.operators.similarity import find_one_edit_pairs
from swipewatch.session import run_concurrently, materialize

# Sentinel value for clients who provided no phone number.
PLACEHOLDER_PHONE = "+999 000 000-00-00"


def near_duplicates(clients: DataFrame) -> DataFrame:
    """Find client pairs with equal birth date and first name, and last names within one edit.

    Names are matched first and ids joined afterwards, which avoids generating client pairs that
    are not part of the result.
    """
    blocking_keys = ["date_of_birth", "first_name"]
    # Each client also gets a row with the match key "name", so a single equi-join on the match key
    # finds every pair, and matches it a second time if the passports are also equal.
    match_keys = F.array_compact(
        F.array(F.lit("name"), F.concat(F.lit("passport "), "passport_num"))
    )
    normalised = materialize(
        clients.dropna(subset=["client_id", "last_name", *blocking_keys])
        .withColumns(
            {name: normalise_name(F.col(name)) for name in ("first_name", "last_name")}
        )
        .select(
            *blocking_keys,
            "last_name",
            "client_id",
            F.explode(match_keys).alias("proof"),
        )
        .distinct(),
        "people",
    )
    similar_names = find_one_edit_pairs(
        normalised, blocking_keys, "last_name"
    ).withColumn("distance", F.lit(1))
    left = normalised.withColumnsRenamed({"last_name": "lesser", "client_id": "one"})
    right = normalised.withColumnsRenamed(
        {"last_name": "greater", "client_id": "other"}
    )
    candidates = union_all(
        [
            lookup(left, similar_names, [*blocking_keys, "lesser"]),
            left.withColumns({"greater": F.col("lesser"), "distance": F.lit(0)}),
        ]
    )
    left_id, right_id = F.col("one"), F.col("other")
    return (
        candidates.join(right, [*blocking_keys, "greater", "proof"])
        .filter(
            (left_id < right_id) | ((left_id > right_id) & (F.col("distance") == 1))
        )
        .groupBy(
            F.least(left_id, right_id).alias("client_a"),
            F.greatest(left_id, right_id).alias("client_b"),
        )
        .agg(
            F.min("distance").alias("distance"),
            F.some(F.col("proof") != "name").alias("same_passport"),
        )
    )


def find_shared_identifiers(clients: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per client (``node``) and shared passport, phone or account (``group``)."""
    account_holders = accounts.withColumnRenamed("client", "client_id")
    client_ids = clients.select("client_id").distinct()
    identifier_sources = {
        "passport_num": clients,
        "phone": clients.filter(F.col("phone") != PLACEHOLDER_PHONE),
        "account": lookup(account_holders, client_ids, "client_id", "left_semi"),
    }
    client_identifiers = union_all(
        df.filter(F.col(name) != "").select(
            F.col("client_id").alias("node"),
            F.concat(F.lit(f"{name} "), name).alias("group"),
        )
        for name, df in identifier_sources.items()
    )
    memberships = client_identifiers.dropna().distinct()
    shared_identifiers = (
        memberships.groupBy("group").count().filter(F.col("count") > 1).select("group")
    )
    return materialize(
        lookup(memberships, shared_identifiers, "group", "left_semi"), "identifiers"
    )


def _get_blacklisted_clients(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    passports = blacklist.select(F.col("passport").alias("passport_num")).distinct()
    blacklisted = lookup(clients, passports, "passport_num", "left_semi")
    return blacklisted.select(F.col("client_id").alias("node")).dropna().distinct()


def find_client_rings(
    clients: DataFrame, accounts: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Find connected components of clients sharing identifiers; count members ever blacklisted."""
    members = connected_components_from_groups(
        find_shared_identifiers(clients, accounts)
    )
    blacklisted = _get_blacklisted_clients(clients, blacklist).withColumn(
        "listed", F.lit(True)
    )
    ring_stats = (
        members.join(blacklisted, "node", "left")
        .groupBy("component")
        .agg(F.count("*").alias("ring_size"), F.count("listed").alias("n_blacklisted"))
    )
    return lookup(members, ring_stats, "component").select(
        F.col("node").alias("client_id"),
        F.col("component").alias("ring_id"),
        "ring_size",
        "n_blacklisted",
    )


def compute_blacklist_distance(
    clients: DataFrame, accounts: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Count shared-identifier hops from each client to the nearest one on the latest blacklist."""
    blacklisted = _get_blacklisted_clients(clients, get_latest_delivery(blacklist))
    memberships, sources = run_concurrently(
        clients.sparkSession,
        [
            lambda: find_shared_identifiers(clients, accounts),
            lambda: materialize(blacklisted, "sources"),
        ],
    )
    distances = find_nearest_sources(memberships, sources)
    return distances.withColumnsRenamed(
        {"node": "client_id", "source": "nearest_source"}
    )
