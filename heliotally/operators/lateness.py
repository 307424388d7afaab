"""Detect late-arriving readings that a schedule with one fleet-wide checkpoint never reads.

A reading's *slot* is the first scheduled run at or after its arrival. That run's checkpoint is
the maximum event time of all earlier slots, so any reading in the slot older than that is late.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliotally.functions.times import ceil_time
from heliotally.settings import RUN_PERIOD_S


def with_arrival_slot(readings: DataFrame, period_s: int = RUN_PERIOD_S) -> DataFrame:
    """Add the ``slot`` in which each reading arrived."""
    return readings.withColumn("slot", ceil_time("received_at", period_s))


def slot_checkpoints(readings: DataFrame) -> DataFrame:
    """Return each slot's ``oldest`` and ``newest`` event time and its ``checkpoint``, if any.

    Slots are based on ingestion time, so there are 144 per day regardless of fleet size.
    That bound makes the unpartitioned window safe.
    """
    slots = readings.groupBy("slot").agg(
        F.min("created_at").alias("oldest"), F.max("created_at").alias("newest")
    )
    preceding_slots = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return slots.withColumn("checkpoint", F.max("newest").over(preceding_slots))


def with_checkpoint(readings: DataFrame, slots: DataFrame) -> DataFrame:
    """Add the ``checkpoint`` of each reading's slot from the output of :func:`slot_checkpoints`."""
    return readings.join(slots.select("slot", "checkpoint"), "slot")


def is_late() -> Column:
    """Return whether a reading is older than the ``checkpoint`` of its slot."""
    return (F.col("created_at") < F.col("checkpoint")).eqNullSafe(True)
