"""Skew-tolerant window operations over each device's readings in time order.

A window partitioned by topic would sort all readings of a skewed device in one task. Instead, such
a device's series is split into consecutive *segments* of similar size, each prefixed with an
*overlap* copied from the readings just before it. Split points are ``(created_at, reading_id)``
values, so a burst of resends with one timestamp can also be split. Other devices are not split.

A task sorts all the segments assigned to it, so the task count scales with the number of
readings. This keeps per-task memory independent of fleet size as well.

Split points only affect load balancing. Every reading is processed, and the result matches that
of a single window per device, using one scan and one shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from heliotally.functions.numbers import null_to_zero
from heliotally.sources.scratch import cached

ORDER = ("created_at", "reading_id")
SEGMENT = "segment"

# Session config: approximate minimum number of readings per segment.
MIN_SEGMENT_ROWS_CONF = "spark.heliotally.minSegmentRows"
_DEFAULT_MIN_SEGMENT_ROWS = 32_000

# Session config: approximate maximum number of readings sorted per task.
TASK_ROWS_CONF = "spark.heliotally.taskRows"
_DEFAULT_TASK_ROWS = 500_000

_SEGMENTS_PER_PARTITION = 4
_MAX_SPLIT_POINTS = 16_384
_SAMPLES_PER_SEGMENT = 64
# Allowing this many samples with the same sort key inflates a segment by at most the same factor.
_MAX_SAMPLES_PER_POSITION = 2


@dataclass(frozen=True)
class SplitPoints:
    """Split points for the series of the skewed ``topics``; falsy if there are none.

    ``table`` has one row per split point: the sort key at which a segment begins (``start``), and
    the earlier one at which its overlap begins (``lead_in``). ``tasks`` is the number of tasks
    needed to sort all readings, whether or not any series is split. ``storms`` lists the skewed
    topics with so many duplicate sort keys that they cannot be split evenly.
    """

    topics: Sequence[str] = ()
    table: DataFrame | None = None
    count: int = 0
    tasks: int = 1
    storms: Sequence[str] = ()

    def __bool__(self) -> bool:
        return self.count > 0


def _sort_key() -> Column:
    return F.struct("topic", *ORDER)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_skewed_devices(
    samples: DataFrame, samples_per_segment: int, num_tasks: int
) -> tuple[list[str], float]:
    """Return the topics that fill at least two segments, and the fraction of their samples to use.

    Segments grow beyond the minimum size once there would be more than a few per shuffle
    partition. A device outside the ``max_segments`` largest is no larger than their mean, which
    fits in one segment, so it does not need splitting.
    """
    num_partitions = max(_get_shuffle_partitions(samples), num_tasks)
    max_segments = min(num_partitions * _SEGMENTS_PER_PARTITION, _MAX_SPLIT_POINTS)
    candidates = (
        samples.groupBy("topic")
        .count()
        .filter(F.col("count") >= 2 * samples_per_segment)
    )
    sample_counts = dict(
        candidates.orderBy(F.desc("count")).limit(max_segments).collect()
    )
    segment_size = max(samples_per_segment, sum(sample_counts.values()) / max_segments)
    skewed_topics = [
        topic for topic, count in sample_counts.items() if count >= 2 * segment_size
    ]
    return skewed_topics, samples_per_segment / segment_size


def _compute_sampling_params(readings: DataFrame, depth: int) -> tuple[int, float]:
    """Return the number of samples per segment and the fraction of readings to sample."""
    min_rows = int(
        readings.sparkSession.conf.get(
            MIN_SEGMENT_ROWS_CONF, str(_DEFAULT_MIN_SEGMENT_ROWS)
        )
    )
    samples_per_segment = max(min(_SAMPLES_PER_SEGMENT, min_rows), depth + 1)
    return samples_per_segment, min(samples_per_segment / min_rows, 1.0)


def with_sample_id(readings: DataFrame, depth: int) -> DataFrame:
    """Add ``probe``: a unique ID on rows sampled for :func:`find_split_points`, otherwise null."""
    _, fraction = _compute_sampling_params(readings, depth)
    sample_id = F.when(F.rand(seed=0) < fraction, F.monotonically_increasing_id())
    return readings.withColumn("probe", sample_id)


def find_split_points(
    readings: DataFrame, depth: int, probed: bool = False
) -> SplitPoints:
    """Choose split points whose overlaps contain at least ``depth`` readings.

    One column-pruned scan samples the readings, and every nth sample of a skewed device becomes
    a split point. The sample size also gives an estimate of the task count. There are only a few
    split points per task, and their total is capped.

    A caller that already scans the readings can sample in that pass with :func:`with_sample_id`
    and set ``probed``. In that case ``readings`` only needs to contain the sampled rows.
    """
    spark = readings.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_CONF, str(_DEFAULT_TASK_ROWS)))
    samples_per_segment, fraction = _compute_sampling_params(readings, depth)
    if probed:
        samples = readings.filter(F.isnotnull("probe")).select("topic", *ORDER)
    else:
        samples = readings.select("topic", *ORDER).sample(fraction=fraction, seed=0)
    with cached(samples):
        num_tasks = math.ceil(samples.count() / fraction / rows_per_task)
        skewed_topics, subsample_fraction = _find_skewed_devices(
            samples, samples_per_segment, num_tasks
        )
        if not skewed_topics:
            return SplitPoints(tasks=num_tasks)
        device_window = Window.partitionBy("topic").orderBy("start")
        full_window = device_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        start = F.col("start")
        splits = (
            samples.filter(F.col("topic").isin(skewed_topics))
            .sample(fraction=subsample_fraction, seed=1)
            .withColumn("start", _sort_key())
            .withColumn("is_repeat", start.eqNullSafe(F.lag(start).over(device_window)))
            .withColumn(
                "is_crowded",
                start == F.lead(start, _MAX_SAMPLES_PER_POSITION).over(device_window),
            )
            .filter(~F.col("is_repeat"))
            .withColumn("lead_in", F.lag("start", depth).over(device_window))
            .withColumn("probe", F.row_number().over(device_window))
            .withColumn("is_even", F.count_if("is_crowded").over(full_window) == 0)
            .filter(F.col("probe") % samples_per_segment == 0)
            .select("lead_in", "start", "topic", "is_even")
            .toArrow()
        )
    balanced_topics = set(splits["topic"].filter(splits["is_even"]).to_pylist())
    unbalanced_topics = [
        topic for topic in skewed_topics if topic not in balanced_topics
    ]
    splits_df = spark.createDataFrame(splits.select(["lead_in", "start"]))
    return SplitPoints(
        skewed_topics, splits_df, splits.num_rows, num_tasks, unbalanced_topics
    )


def find_split_points_for_dedup(
    readings: DataFrame, depth: int, probed: bool = False
) -> SplitPoints:
    """Choose split points that remain valid after deduplicating by device and timestamp."""
    return find_split_points(
        readings.withColumn("reading_id", F.lit(None).cast("long")), depth, probed
    )


def _with_boundary_rank(
    readings: DataFrame, output_col: str, cuts: SplitPoints, *boundary_cols: str
) -> DataFrame:
    """Add the number of ``boundary_cols`` values at or before each reading, using binary search.

    Devices that are not split skip the search and get 0.
    """
    ranked_df = readings.withColumn(output_col, F.lit(0))
    if not cuts:
        return ranked_df
    boundaries_agg = F.sort_array(F.flatten(F.collect_list(F.array(*boundary_cols))))
    boundaries = cuts.table.coalesce(1).agg(boundaries_agg).scalar()
    sort_key, rank = _sort_key(), F.col(output_col)
    ranked_df = ranked_df.withColumn("is_cut", F.col("topic").isin(*cuts.topics))
    for bit in reversed(range((cuts.count * len(boundary_cols)).bit_length())):
        candidate_rank = rank + 2**bit
        should_advance = F.col("is_cut") & (
            F.get(boundaries, candidate_rank - 1) <= sort_key
        )
        ranked_df = ranked_df.withColumn(
            output_col, F.when(should_advance, candidate_rank).otherwise(rank)
        )
    return ranked_df.drop("is_cut")


def _repartition_segments(segmented_df: DataFrame, cuts: SplitPoints) -> DataFrame:
    """Repartition by segment into as many partitions as the data volume requires.

    By default, Spark uses at most ``spark.sql.shuffle.partitions`` tasks and may coalesce them to
    one per core. That is sufficient for small inputs, so those are returned unchanged.
    """
    num_cores = segmented_df.sparkSession.sparkContext.defaultParallelism
    if cuts.tasks <= min(num_cores, _get_shuffle_partitions(segmented_df)):
        return segmented_df
    partition_keys = ["topic", SEGMENT] if cuts else ["topic"]
    return segmented_df.repartition(
        math.ceil(cuts.tasks / num_cores) * num_cores, *partition_keys
    )


def with_segment(readings: DataFrame, cuts: SplitPoints) -> DataFrame:
    """Add ``segment``, which increases over each device's series, for :func:`segment_window`."""
    return _repartition_segments(
        _with_boundary_rank(readings, SEGMENT, cuts, "start"), cuts
    )


def explode_segments(devices: DataFrame, cuts: SplitPoints) -> DataFrame:
    """Explode each device's row into one row per ``segment`` of its series.

    Segmented readings can be joined to the result on topic and segment without another shuffle.
    """
    df = devices
    for name, bound in (("first_segment", None), ("last_segment", 2**63 - 1)):
        sentinel = F.lit(bound).cast("long")
        sentinel_df = df.withColumns(
            {"created_at": F.timestamp_micros(sentinel), "reading_id": sentinel}
        )
        df = _with_boundary_rank(sentinel_df, name, cuts, "start")
    segment = F.explode(F.sequence("first_segment", "last_segment")).alias(SEGMENT)
    return df.select(*devices.columns, segment)


def _with_segment_overlap(readings: DataFrame, cuts: SplitPoints) -> DataFrame:
    """Add ``segment``, and copy each segment's last rows into the next, flagged as ``lead_in``."""
    if not cuts:
        return readings.withColumns({SEGMENT: F.lit(0), "lead_in": F.lit(False)})
    # Overlap starts and split points alternate, so an odd rank means the row is in an overlap.
    ranked_df = _with_boundary_rank(readings, "rank", cuts, "lead_in", "start")
    own_segment = F.shiftright("rank", 1)
    last_segment = F.shiftright(F.col("rank") + 1, 1)
    exploded_df = ranked_df.withColumn(
        SEGMENT, F.explode(F.sequence(own_segment, last_segment))
    )
    return exploded_df.withColumn("lead_in", F.col(SEGMENT) > own_segment).drop("rank")


def segment_window() -> WindowSpec:
    """Return a window partitioned by topic and segment, in time order."""
    return Window.partitionBy("topic", SEGMENT).orderBy(*ORDER)


def place() -> Column:
    """Return an increasing position in a segmented series, a cheaper sort key than time and ID."""
    return F.shiftleft(F.col(SEGMENT).cast("long"), 32) + F.row_number().over(
        segment_window()
    )


def lag_column(name: str, offset: int = 1) -> Column:
    """Return the column that :func:`with_lag_columns` added for ``name`` at ``offset``."""
    return F.col(lag_column_name(name, offset))


def lag_column_name(name: str, offset: int) -> str:
    """Return the name of the lag column at ``offset``, or ``name`` itself if the offset is 0."""
    return f"{name}_back{offset}" if offset else name


def with_lag_columns(
    readings: DataFrame,
    columns: Sequence[str],
    depth: int = 1,
    cuts: SplitPoints | None = None,
    skip: Column | None = None,
) -> DataFrame:
    """Add ``segment`` and the lagged values of ``columns`` for offsets 1 to ``depth``.

    Pass ``cuts`` to reuse split points already computed for these readings and this depth.
    Readings matching ``skip`` are dropped first. The condition may use :func:`segment_window`
    without an extra shuffle or sort, but must leave ``depth`` readings in each overlap.
    """
    cuts = find_split_points(readings, depth) if cuts is None else cuts
    df = _repartition_segments(_with_segment_overlap(readings, cuts), cuts)
    if skip is not None:
        df = (
            df.withColumn("skip", skip.eqNullSafe(True))
            .filter(~F.col("skip"))
            .drop("skip")
        )
    window = segment_window()
    lag_exprs = {
        lag_column_name(name, offset): F.lag(name, offset).over(window)
        for offset in range(1, depth + 1)
        for name in columns
    }
    return df.withColumns(lag_exprs).filter(~F.col("lead_in")).drop("lead_in")


def with_reading_no(
    segmented_df: DataFrame, readings: DataFrame, cuts: SplitPoints
) -> DataFrame:
    """Add ``reading_no`` to ``segmented_df``, which must be ``readings`` split at ``cuts``."""
    numbered_df = segmented_df.withColumn(
        "reading_no", F.row_number().over(segment_window()).cast("long")
    )
    if not cuts:
        return numbered_df
    skewed_df = readings.filter(F.col("topic").isin(*cuts.topics))
    segment_sizes = (
        _with_boundary_rank(skewed_df, SEGMENT, cuts, "start")
        .groupBy("topic", SEGMENT)
        .count()
    )
    preceding_segments = (
        Window.partitionBy("topic")
        .orderBy(SEGMENT)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # At most two rows per split point, so the broadcast size is bounded regardless of data volume.
    offsets = F.broadcast(
        segment_sizes.select(
            "topic", SEGMENT, F.sum("count").over(preceding_segments).alias("skip")
        )
    )
    joined_df = numbered_df.join(offsets, ["topic", SEGMENT], "left")
    return joined_df.withColumn(
        "reading_no", F.col("reading_no") + null_to_zero("skip")
    ).drop("skip")


def order_readings(readings: DataFrame) -> DataFrame:
    """Add ``reading_no``, which numbers each device's readings from 1 in time order."""
    cuts = find_split_points(readings, depth=0)
    numbered_df = with_reading_no(with_segment(readings, cuts), readings, cuts)
    return numbered_df.select(*readings.columns, "reading_no")


def get_latest_readings(readings: DataFrame, count: int) -> DataFrame:
    """Return each device's latest ``count`` readings. Spark applies the limit before shuffling."""
    newest_first = Window.partitionBy("topic").orderBy(*map(F.desc, ORDER))
    ranked_df = readings.withColumn("age", F.row_number().over(newest_first))
    return ranked_df.filter(F.col("age") <= count).drop("age")
