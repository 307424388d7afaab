"""Test the skew-handling helpers against plain Python reference results."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from heliotally.analytics.sensors import stuck_power_runs
from heliotally.operators import sequence
from heliotally.operators.medians import exact_median
from heliotally.operators.timeline import with_running_aggregates
from heliotally.session import setting
from heliotally.sources import schemas
from tests.builders import (
    A,
    B,
    make_df,
    morning_time,
    reading,
    collect_dicts,
    telemetry,
)

VALUES_SCHEMA = schemas.schema(group=schemas.LONG, value=schemas.DOUBLE)


def group_sorted_by_topic(rows):
    series = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["created_at"], row["reading_id"])):
        series[row["topic"]].append(row)
    return series.values()


@settings(max_examples=8, deadline=None, database=None)
@given(
    points=st.lists(
        st.tuples(st.sampled_from([A, A, B, "", 'é"\\']), st.integers(-3, 12)),
        min_size=30,
        max_size=90,
    ),
    segment_rows=st.integers(1, 9),
    depth=st.integers(1, 3),
)
def test_segmenting_preserves_lag_values(spark, points, segment_rows, depth):
    readings = telemetry(
        spark, (reading(topic, morning_time(second)) for topic, second in points)
    )
    with setting(spark, sequence.MIN_SEGMENT_ROWS_CONF, segment_rows):
        rows = collect_dicts(sequence.with_lag_columns(readings, ["reading_id"], depth))
    assert len(rows) == len(points)
    for series in group_sorted_by_topic(rows):
        ids = [row["reading_id"] for row in series]
        for offset in range(1, depth + 1):
            lagged_ids = [
                row[sequence.lag_column_name("reading_id", offset)] for row in series
            ]
            assert lagged_ids == ([None] * offset + ids)[: len(ids)]


@pytest.mark.parametrize("second", ["id", "0"], ids=["over time", "at one instant"])
def test_skewed_device_is_split_into_multiple_segments(spark, second):
    readings = spark.range(90_000).select(
        F.col("id").alias("reading_id"),
        F.expr(f"if(id < 30000, '{A}', 'quiet' || id div 100)").alias("topic"),
        F.expr(f"timestamp_seconds({second})").alias("created_at"),
    )
    with setting(spark, sequence.MIN_SEGMENT_ROWS_CONF, 1_000):
        lagged_df = sequence.with_lag_columns(readings, ["reading_id"])
        numbered_df = sequence.order_readings(readings).filter(F.col("topic") == A)
    segments = lagged_df.groupBy("topic", sequence.SEGMENT).count().collect()
    assert max(segment["count"] for segment in segments) < 2_000
    assert {
        topic for topic, n in Counter(s.topic for s in segments).items() if n > 1
    } == {A}
    assert lagged_df.filter("reading_id_back1 = reading_id - 1").count() == 90_000 - 601
    assert numbered_df.filter("reading_no = reading_id + 1").count() == 30_000


@pytest.mark.parametrize("size", [12_000, 36_000])
@pytest.mark.parametrize(
    "floods", ["id % 3 = 0", "false"], ids=["with a flood", "without"]
)
def test_partition_size_stays_bounded_as_input_grows(spark, size, floods):
    readings = spark.range(size).select(
        F.col("id").alias("reading_id"),
        F.expr(f"if({floods}, '{A}', 'quiet' || id div 20)").alias("topic"),
        F.timestamp_seconds("id").alias("created_at"),
    )
    with (
        setting(spark, "spark.sql.shuffle.partitions", 1),
        setting(spark, sequence.MIN_SEGMENT_ROWS_CONF, 100),
        setting(spark, sequence.TASK_ROWS_CONF, 1_000),
    ):
        split_points = sequence.find_split_points(readings, depth=1)
        for df in (
            sequence.with_segment(readings, split_points),
            sequence.with_lag_columns(readings, ["created_at"], cuts=split_points),
        ):
            position_df = df.withColumn("place", sequence.place())
            partition_id_df = position_df.withColumn("task", F.spark_partition_id())
            partition_sizes = Counter(
                row["task"] for row in collect_dicts(partition_id_df)
            )
            assert partition_sizes.total() == size
            assert max(partition_sizes.values()) < 2_000


@pytest.mark.usefixtures("tiny_segments")
def test_stuck_power_run_is_not_split_at_partition_boundaries(spark):
    powers = [*range(1, 41), *[700] * 200, *range(1, 41)]
    rows = [
        reading(A, morning_time(60 * n), pv1_power=power)
        for n, power in enumerate(powers)
    ]
    with setting(spark, sequence.TASK_ROWS_CONF, 10):
        runs = collect_dicts(stuck_power_runs(telemetry(spark, rows)))
    assert [tuple(run.values()) for run in runs] == [
        (41, A, morning_time(60 * 40), morning_time(60 * 239), 200, 700)
    ]


@pytest.mark.usefixtures("tiny_segments")
def test_readings_with_null_ids_are_segmented(spark):
    rows = [reading(A, morning_time(n // 3), reading_id=None) for n in range(300)]
    lagged_rows = collect_dicts(
        sequence.with_lag_columns(telemetry(spark, rows), ["created_at"])
    )
    assert len({row[sequence.SEGMENT] for row in lagged_rows}) > 1
    assert sum(row["created_at_back1"] is None for row in lagged_rows) == 1


def test_median_is_exact_for_small_groups(spark):
    rng = random.Random(1)
    groups = {
        n: [rng.choice([0, 1, rng.random()]) for _ in range(n)] for n in range(1, 40)
    }
    rows = [
        {"group": size, "value": v} for size in groups for v in [*groups[size], None]
    ]
    medians = dict(
        exact_median(
            make_df(spark, VALUES_SCHEMA, rows), ["group"], "value", "m"
        ).collect()
    )
    assert medians == pytest.approx(
        {size: statistics.median(groups[size]) for size in groups}
    )


def test_median_is_exact_near_quantile_sketch_accuracy_limits(spark):
    sizes = [base + extra for base in range(4_998, 30_000, 2_500) for extra in range(4)]
    groups = spark.range(1).select(F.explode(F.lit(sizes)).alias("size"))
    values = groups.withColumn(
        "value", F.explode(F.sequence(F.lit(1), "size"))
    ).repartition(7)
    medians = dict(exact_median(values, ["size"], "value", "m").collect())
    assert medians == {size: (size + 1) / 2 for size in sizes}


@pytest.mark.parametrize("size", [400_000, 400_001])
def test_median_is_exact_for_large_group_of_distinct_values(spark, size):
    values = spark.range(size, numPartitions=7).select(
        (F.col("id") * 1.0).alias("value")
    )
    assert exact_median(values, [], "value", "m").first().m == (size - 1) / 2


def test_running_aggregates_span_blocks(spark):
    rng = random.Random(2)
    values = {
        position: rng.choice([None, rng.randint(-9, 9)])
        for position in rng.sample(range(500), 80)
    }
    df = make_df(
        spark,
        VALUES_SCHEMA,
        ({"group": position, "value": v} for position, v in values.items()),
    )
    value = F.col("value")
    block = F.floor(F.col("group") / 20)
    result = with_running_aggregates(
        df, "group", block, total=(F.sum, value), top=(F.max, value)
    ).collect()
    assert len(result) == len(values)
    for row in result:
        preceding = [
            v
            for position, v in values.items()
            if position < row.group and v is not None
        ]
        assert (row.total, row.top) == (
            (sum(preceding), max(preceding)) if preceding else (None, None)
        )
