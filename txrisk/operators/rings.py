"""Detect fraud rings: cards whose flagged transactions are linked through shared devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from txrisk.operators.skew import salted_join
from txrisk.session import materialize, release


def find_card_rings(archive: DataFrame) -> DataFrame:
    """Return one row per card in a ring of two or more cards. ``ring_id`` is the ring's minimum card id."""
    flagged = archive.filter(col("is_fraud") & (col("device_id") != ""))
    card_devices = materialize(flagged.select("card_id", "device_id").distinct())
    # Link each device's cards to its minimum card id, which connects them without generating every pair.
    devices = card_devices.groupBy("device_id").agg(F.min("card_id").alias("low"))
    links = (
        salted_join(card_devices, devices, ["device_id"])
        .select(col("card_id").alias("high"), "low")
        .filter("high != low")
    )

    members = find_connected_components(links).toDF("card_id", "ring_id")
    device_counts = devices.groupBy(col("low").alias("card_id")).count()
    rings = (
        members.join(device_counts, "card_id", "left")
        .groupBy("ring_id")
        .agg(count("*").alias("ring_cards"), F.sum("count").alias("ring_devices"))
    )
    return salted_join(members, rings, ["ring_id"])


def find_connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node id in its ``component``. Every link must have ``high > low``.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Neither increases the link count, and even a long chain converges in a logarithmic number of steps.
    """
    links = materialize(links.distinct())
    while not _is_star_forest(links):
        for step in (_large_star, _small_star):
            previous = links
            links = materialize(step(links).distinct())
            release(previous)
    roots = links.select("low", "low").distinct()
    return links.select("high", "low").union(roots).toDF("node", "component")


def _find_min_neighbours(links: DataFrame, node_column: str) -> DataFrame:
    return links.groupBy(col("high").alias(node_column)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's ``low`` endpoint with that node's minimum neighbour, if it has a smaller one."""
    joined = salted_join(
        links,
        _find_min_neighbours(links, "node").toDF("low", "lowest"),
        ["low"],
        "left",
    )
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to its minimum neighbour."""
    joined = salted_join(links, _find_min_neighbours(links, "high"), ["high"])
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = links.select(
        posexplode(array("low", "high")).alias("downwards", "node")
    )
    node_checks = endpoints.groupBy("node").agg(
        ((F.max("downwards") == 1) & (count("*") > 1)).alias("tangled")
    )
    return node_checks.filter("tangled").isEmpty()
