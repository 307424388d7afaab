"""Daily totals from an out-of-order stream, corrected whenever late readings arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotally.functions.times import HOUR_S, local_date
from heliotally.jobs.totals import upsert_increments, additive_schema
from heliotally.operators.counters import LAG_DEPTH, with_counter_lags
from heliotally.operators.filters import filter_not_null, prepare_report_readings
from heliotally.operators.quality import first_per_key
from heliotally.operators.report import (
    with_energy_contributions,
    union_with_context,
    daily_rollup,
    with_energy_balance,
    energy_sum_exprs,
    wh_to_kwh,
)
from heliotally.operators.sequence import (
    SEGMENT,
    SplitPoints,
    segment_window,
    find_split_points_for_dedup,
    get_latest_readings,
    with_sample_id,
)
from heliotally.settings import FIVE_MINUTE_RULES, Rules
from heliotally.sources import schemas
from heliotally.sources.carry import StateStore
from heliotally.sources.incoming import appending
from heliotally.sources.keyed import KeyedFileTable
from heliotally.sources.layouts import BY_REPORT_DATE
from heliotally.sources.schemas import DEVICE_DAY
from heliotally.sources.scratch import ScratchDir
from heliotally.sources.tables import PartitionedTable
from heliotally.streaming.job import StreamJob

_RESULT = schemas.schema(schemas.REPORT, readings=schemas.LONG)
_UNROUNDED = {name: f"{name}_sum" for name in schemas.ENERGIES}
_SUMS = ("readings", *_UNROUNDED.values())
_TOTALS = additive_schema(
    schemas.schema(_RESULT, **dict.fromkeys(_UNROUNDED.values(), schemas.DOUBLE)), _SUMS
)


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    return first_per_key(readings, ["topic", "created_at"], "reading_id")


def _summarize_batch(batch: DataFrame) -> DataFrame:
    """Return each device-day's earliest timestamp and the sampled rows.

    This is enough to find the days to recompute and the split points.
    """
    grouped = with_sample_id(batch, LAG_DEPTH).groupBy(*DEVICE_DAY, "probe")
    return grouped.agg(F.min("created_at").alias("created_at"))


def _deduplicate_hot_keys(readings: DataFrame, cuts: SplitPoints) -> DataFrame:
    """Deduplicate hot keys before the shuffle, since rows sharing a timestamp cannot be split.

    This costs an extra scan and shuffle, so other duplicates are left to the sorted window pass.
    """
    if not cuts.storms:
        return readings
    is_hot_key = F.col("topic").isin(*cuts.storms)
    return readings.filter(~is_hot_key).unionByName(
        _deduplicate_readings(readings.filter(is_hot_key))
    )


def _is_duplicate() -> Column:
    """Check whether the previous row is a reading with the same timestamp.

    Timestamp-only context rows have a null ``report_date`` and do not count as readings.
    """
    prev_time, prev_date = (
        F.lag(name).over(segment_window()) for name in ("created_at", "report_date")
    )
    return (prev_time == F.col("created_at")) & prev_date.isNotNull()


def _build_next_context(context: DataFrame, partial_sums: DataFrame) -> DataFrame:
    """Return each device's last two readings, plus a timestamp-only row for its earliest one."""
    timestamps = context.select("topic", "created_at").union(
        partial_sums.select("topic", "oldest")
    )
    earliest = timestamps.groupBy("topic").agg(F.min("created_at").alias("created_at"))
    candidates = context.unionByName(partial_sums.select("reading.*"))
    latest = get_latest_readings(
        _deduplicate_readings(filter_not_null(candidates, "report_date")), LAG_DEPTH
    )
    return latest.unionByName(earliest, allowMissingColumns=True)


def _sum_or_replace(name: str) -> Column:
    new_sum = F.sum(F.when(F.col("is_new"), F.col(name)))
    return F.when(F.bool_or("disturbed"), new_sum).otherwise(F.sum(name))


def _with_derived_totals(merged: DataFrame) -> DataFrame:
    energies = {name: F.col(sum_column) for name, sum_column in _UNROUNDED.items()}
    return wh_to_kwh(with_energy_balance(merged.withColumns(energies)))


class LateCorrectionsStream(StreamJob):
    """Adds in-order readings incrementally and recomputes device-days affected by late data.

    A reading newer than all others from its device needs only the previous two, which are kept in
    state. A late or duplicate reading causes its device-day to be recomputed from the stored
    readings, keeping the lowest id for each timestamp.

    The overnight gap always counts as an outage, so a day depends only on whether earlier days
    exist. The only other day a late reading can affect is therefore the one that used to be its
    device's first.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = FIVE_MINUTE_RULES
    ) -> None:
        super().__init__(spark, folder)
        night_s = (24 - rules.end_hour + rules.first_hour) * HOUR_S
        if night_s <= rules.fixed_interval() * rules.gap_tolerance:
            raise ValueError("the night must be longer than a tolerated gap")
        self.rules = rules
        self.table = KeyedFileTable(
            spark, f"{folder}/totals", _TOTALS, layout=BY_REPORT_DATE, key=DEVICE_DAY
        )
        self._readings = PartitionedTable(
            spark,
            f"{folder}/readings",
            schemas.REPORT_READINGS,
            layout=BY_REPORT_DATE,
            rebalance=False,
        )
        self._context = StateStore(spark, f"{folder}/context", schemas.REPORT_READINGS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return prepare_report_readings(stream, self.rules).select(
            *schemas.REPORT_READINGS.names
        )

    def process(self, batch: DataFrame, delivery: int) -> None:
        context = self._context.before(delivery)
        join_keys = list(DEVICE_DAY)
        # Materialize the micro-batch first, since each use would otherwise read and prepare it again.
        # A retried micro-batch appends its readings again; they are dropped like any duplicate.
        with appending(self._readings, batch) as incoming, ScratchDir(
            self.spark
        ) as scratch:
            summary = scratch.table(_summarize_batch(incoming))
            affected_days = scratch.table(self._disturbed_days(context, summary))
            stored = self._readings.read_partitions(
                self._readings.partitions_of(affected_days)
            )
            reloaded = scratch.table(stored.join(affected_days, join_keys, "left_semi"))
            sampled = summary.unionByName(
                with_sample_id(reloaded, LAG_DEPTH).select(*summary.columns)
            )
            split_points = find_split_points_for_dedup(sampled, LAG_DEPTH, probed=True)
            readings = incoming.unionByName(reloaded)
            partial_sums = scratch.table(
                self._pieces(
                    self._outside(context, affected_days), readings, split_points
                )
            )
            reading_count = F.sum("readings").alias("readings")
            sums = daily_rollup(partial_sums, reading_count).withColumnsRenamed(
                _UNROUNDED
            )
            updates = sums.join(
                affected_days.withColumn("disturbed", F.lit(True)), join_keys, "left"
            )
            merge_exprs = {name: _sum_or_replace(name) for name in _SUMS}
            upsert_increments(
                self.table,
                updates,
                delivery - 1,
                delivery,
                merge_exprs,
                _with_derived_totals,
            )
            self._context.hand_on(delivery, _build_next_context(context, partial_sums))

    def result(self) -> DataFrame:
        return self.table.read_or_empty().select(*_RESULT.names)

    def _disturbed_days(self, context: DataFrame, batch: DataFrame) -> DataFrame:
        device_bounds = context.groupBy("topic").agg(
            F.min("created_at").alias("first"), F.max("created_at").alias("last")
        )
        incoming_days = batch.groupBy(*DEVICE_DAY).agg(
            F.min("created_at").alias("oldest")
        )
        oldest = F.col("oldest")
        former_first_day = F.when(
            oldest < F.col("first"), local_date("first", self.rules.zone)
        )
        affected_date = F.explode(
            F.array_compact(F.array("report_date", former_first_day))
        )
        late_days = incoming_days.join(device_bounds, "topic").filter(
            oldest <= F.col("last")
        )
        return late_days.select("topic", affected_date.alias("report_date")).distinct()

    def _outside(self, context: DataFrame, days: DataFrame) -> DataFrame:
        with_day = context.withColumn("day", local_date("created_at", self.rules.zone))
        return with_day.join(
            days.toDF("topic", "day"), ["topic", "day"], "left_anti"
        ).drop("day")

    def _pieces(
        self, context: DataFrame, readings: DataFrame, cuts: SplitPoints
    ) -> DataFrame:
        """Compute partial sums per device, segment and day with a single shuffle and sort.

        The last two readings of each segment stay in separate rows, with the full record in the
        ``reading`` struct. The next context is selected from those rows, avoiding a second pass.
        """
        combined = union_with_context(context, _deduplicate_hot_keys(readings, cuts))
        lagged = with_counter_lags(combined, cuts=cuts, skip=_is_duplicate()).filter(
            ~F.col("counted")
        )
        energies = with_energy_contributions(
            lagged, self.rules.fixed_interval(), self.rules
        )
        is_segment_tail = (
            F.lead("created_at", LAG_DEPTH).over(segment_window()).isNull()
        )
        tail_reading = F.when(F.col("at_end"), F.struct(*schemas.REPORT_READINGS.names))
        flagged = energies.withColumn("at_end", is_segment_tail).withColumn(
            "reading", tail_reading
        )
        return flagged.groupBy(*DEVICE_DAY, SEGMENT, "reading").agg(
            F.count("*").alias("readings"),
            F.min("created_at").alias("oldest"),
            *energy_sum_exprs(),
        )
