"""Resolve each installation's chain of inverter replacements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotally.functions.numbers import null_to_zero
from heliotally.operators.records import deduplicate_stored_days
from heliotally.sources.scratch import materialize


def _init_paths(devices: DataFrame, stored: DataFrame) -> DataFrame:
    """Create a single-node path for each device, with its registered predecessor as ``next``."""
    outputs = (
        deduplicate_stored_days(stored)
        .groupBy("topic")
        .agg(F.sum("op_kwh").alias("own_kwh"))
    )
    registered = devices.select(F.col("topic").alias("next"))
    return (
        devices.join(outputs, "topic", "left")
        .join(registered, F.col("replaces_topic") == F.col("next"), "left")
        .select(
            "topic",
            F.col("topic").alias("origin_topic"),
            F.lit(0).cast("long").alias("swaps"),
            null_to_zero("own_kwh").alias("own_kwh"),
            null_to_zero("own_kwh").alias("chain_kwh"),
            "next",
        )
    )


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path by appending the full path of its ``next`` device."""
    next_paths = paths.select(
        F.col("topic").alias("next"), F.struct("*").alias("onward")
    )
    extended = paths.join(next_paths, "next").select(
        "topic",
        "onward.origin_topic",
        (F.col("swaps") + 1 + F.col("onward.swaps")).alias("swaps"),
        "own_kwh",
        (F.col("chain_kwh") + F.col("onward.chain_kwh")).alias("chain_kwh"),
        "onward.next",
    )
    return paths.filter(F.isnull("next")).unionByName(extended)


def replacement_chain_totals(devices: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each device's own output and its cumulative output including all predecessors.

    Uses pointer jumping: path lengths double each iteration, so a chain of ``n`` replacements
    takes about log2(n) iterations. Each iteration resolves at least one path while any is still
    resolvable, so once an iteration resolves none, all remaining paths lead into a cycle.
    """
    is_unresolved = F.isnotnull("next")
    paths = materialize(_init_paths(devices, stored))
    prev_unresolved_count = None
    while (unresolved_count := paths.filter(is_unresolved).count()) not in (
        0,
        prev_unresolved_count,
    ):
        paths = materialize(_extend_paths(paths))
        prev_unresolved_count = unresolved_count
    return paths.select(
        "topic",
        F.when(~is_unresolved, F.col("origin_topic")).alias("origin_topic"),
        F.when(~is_unresolved, F.col("swaps").cast("int")).alias("swaps"),
        is_unresolved.alias("looped"),
        F.round("own_kwh", 3).alias("own_kwh"),
        F.when(~is_unresolved, F.round("chain_kwh", 3)).alias("chain_kwh"),
    )
