"""Fleet-wide running aggregates and time-range joins that avoid a single-partition sort."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliotally.functions.times import HOUR_S, ceil_time
from heliotally.sources.scratch import materialize

RunningAggregate = tuple[Callable[[str], Column], Column]


def with_running_aggregates(
    df: DataFrame, order_col: str, block: Column, **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates over all preceding rows, or null if there are none.

    Each keyword maps an output column to ``F.sum``, ``F.min`` or ``F.max`` and its input.
    ``block`` must be non-decreasing in ``order_col``, as a date is in its timestamp. Blocks are
    processed in parallel, and only one summary row per block passes through a single task.
    """
    input_exprs = {name: value for name, (_, value) in aggregates.items()}
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}
    tagged_df = df.withColumns({**input_exprs, "block": block, "is_row": F.lit(True)})

    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_blocks = Window.orderBy("block").rowsBetween(*preceding_frame)
    preceding_rows = (
        Window.partitionBy("block")
        .orderBy("is_row", order_col)
        .rowsBetween(*preceding_frame)
    )

    block_summaries = tagged_df.groupBy("block").agg(
        *(agg.alias(name) for name, agg in agg_exprs.items())
    )
    seed_rows = block_summaries.withColumns(
        {name: agg.over(preceding_blocks) for name, agg in agg_exprs.items()}
    ).withColumn("is_row", F.lit(False))
    return (
        tagged_df.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {name: agg.over(preceding_rows) for name, agg in agg_exprs.items()}
        )
        .filter("is_row")
        .drop("block", "is_row")
    )


def hourly_boundaries(readings: DataFrame) -> DataFrame:
    """Return the end of every hour that contains a reading, as ``mark``."""
    return readings.select(ceil_time("created_at", HOUR_S).alias("mark")).distinct()


def join_next_boundary(readings: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Join each reading to the row with the earliest ``mark`` at or after its event time.

    Boundaries must be distinct and include the readings' :func:`hourly_boundaries`. That turns
    the range join into an equi-join on the hour, with exactly one match for each reading.
    """
    hour = ceil_time("mark", HOUR_S)
    previous_boundary = F.lag("mark").over(Window.partitionBy(hour).orderBy("mark"))
    intervals = materialize(
        boundaries.withColumns({"hour": hour, "since": previous_boundary})
    )
    created_at = F.col("created_at")
    join_conditions = [
        ceil_time(created_at, HOUR_S) == F.col("hour"),
        created_at <= F.col("mark"),
        F.isnull("since") | (created_at > F.col("since")),
    ]
    return readings.join(intervals, join_conditions).drop("hour", "since")
