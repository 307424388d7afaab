"""Compute grid energy by comparing each counter reading with the last trusted reading.

Differencing consecutive readings loses energy around dips, nulls and midnight. Here a reading is
accepted if its delta from the *baseline*, the last trusted reading, is plausible, and it then
becomes the new baseline. Three consecutive rejections are treated as a counter reset.

The rule looks sequential, but it is a finite-state machine whose only state is the number of
rejections since the baseline, which also determines the baseline's lag offset. Any sequence of
readings can therefore be summarized as a *transition* (the ``effect`` column), which maps each
start state to an end state and the accumulated metrics. Composing transitions is associative, so
chunks of readings can be evaluated in parallel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliotally.functions.energy import capacity_ceiling, to_wh
from heliotally.functions.times import local_date, seconds_between
from heliotally.operators.filters import filter_dated_readings, filter_not_null
from heliotally.operators.sequence import SEGMENT, place, lag_column, with_lag_columns
from heliotally.settings import DEFAULT_RULES, Rules
from heliotally.sources.schemas import GRID_COUNTERS

_MAX_CONSECUTIVE_REJECTIONS = 3
_STATES = range(_MAX_CONSECUTIVE_REJECTIONS)
_CHUNK_KEYS = ("topic", SEGMENT, "local_date")
_METRIC_FIELDS = ("energy_wh", "accepted", "rejected", "resets")
_BLOCK_READINGS = 4096


def _plausible_delta(rules: Rules, end_lag: int, start_lag: int) -> Column:
    """Return the Wh delta between the readings at two lag offsets, or null if it is implausible."""
    delta = to_wh(lag_column("value", end_lag)) - to_wh(lag_column("value", start_lag))
    elapsed = seconds_between(
        lag_column("created_at", start_lag), lag_column("created_at", end_lag)
    )
    ceiling = capacity_ceiling(elapsed, rules.capacity_kw, rules.spike_factor)
    return F.when(delta.between(0, ceiling), delta)


def _compute_state_deltas(counter_values: DataFrame, rules: Rules) -> DataFrame:
    """Compute each reading's delta from its baseline in every state, as ``rise_<state>``.

    A reading with plausible deltas from both of its two predecessors always ends in state 0. If
    the next reading meets the same condition, it is always accepted and has no effect on any other
    reading. This covers nearly all readings, so they are pre-aggregated into one row per chunk
    with a null ``place``.
    """
    deltas = {
        f"rise_{state}": _plausible_delta(rules, 0, state + 1) for state in _STATES
    }
    prev_delta_sum = _plausible_delta(rules, 1, 2) + _plausible_delta(rules, 1, 3)
    is_always_accepted = (
        F.col("rise_0") + F.col("rise_1") + prev_delta_sum
    ).isNotNull()
    return (
        with_lag_columns(
            counter_values, ["created_at", "value"], _MAX_CONSECUTIVE_REJECTIONS
        )
        .withColumns(
            {"place": place(), "local_date": local_date("created_at", rules.zone)}
        )
        .withColumns({**deltas, "is_first": lag_column("value").isNull()})
        .groupBy(
            *_CHUNK_KEYS,
            F.when(~is_always_accepted, F.col("place")).alias("place"),
            "is_first",
        )
        .agg(
            F.count("*").alias("readings"),
            *(F.sum(name).alias(name) for name in deltas),
        )
    )


def _outcome_struct(
    state: int, energy_wh: Column | float = 0.0, **counts: Column | int
) -> Column:
    return F.struct(
        F.lit(state).alias("state"),
        F.lit(energy_wh).alias("energy_wh"),
        *(
            F.lit(counts.get(name, 0)).cast("long").alias(name)
            for name in _METRIC_FIELDS[1:]
        ),
    )


def _step_outcome(state: int) -> Column:
    """Return the outcome of a :func:`_compute_state_deltas` row after ``state`` rejections."""
    delta = F.col(f"rise_{state}")
    rejections = state + 1
    return (
        F.when(
            F.isnull("place"),
            _outcome_struct(state, F.col("rise_0"), accepted=F.col("readings")),
        )
        .when(F.col("is_first"), _outcome_struct(0))
        .when(delta.isNotNull(), _outcome_struct(0, delta, accepted=1))
        .otherwise(
            _outcome_struct(
                rejections % _MAX_CONSECUTIVE_REJECTIONS,
                rejected=1,
                resets=rejections // _MAX_CONSECUTIVE_REJECTIONS,
            )
        )
    )


def _compose_transitions(first: Column, second: Column) -> Column:
    """Return the transition equivalent to applying ``first`` and then ``second``."""

    def apply_second(outcome: Column) -> Column:
        next_outcome = second[outcome["state"]]
        sums = (
            (outcome[name] + next_outcome[name]).alias(name) for name in _METRIC_FIELDS
        )
        return F.struct(next_outcome["state"].alias("state"), *sums)

    return F.transform(first, apply_second)


def _reduce_transitions(
    df: DataFrame, keys: list[Column | str], order_col: str
) -> DataFrame:
    """Compose each group's transitions into one, ordered by ``order_col``."""
    sorted_transitions = F.sort_array(F.collect_list(F.struct(order_col, "effect")))[
        "effect"
    ]
    transitions = F.col("effect")
    composed = F.aggregate(
        F.slice(transitions, 2, F.size(transitions)),
        transitions[0],
        _compose_transitions,
    )
    return (
        df.groupBy(*keys)
        .agg(sorted_transitions.alias("effect"))
        .withColumn("effect", composed)
    )


def _resolve_outcomes(chunks: DataFrame) -> DataFrame:
    """Scan each device's chunks from state 0 and select each outcome by its actual start state.

    The collected array has one entry per day and per split point, regardless of the reading count.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct(SEGMENT, "local_date", "effect"))
    )
    states = F.aggregate(
        "pieces",
        F.array(F.lit(0)),
        lambda acc, chunk: F.array_append(
            acc, chunk["effect"][F.element_at(acc, -1)]["state"]
        ),
    )
    outcomes = F.zip_with(
        "pieces",
        states,
        lambda chunk, state: chunk["effect"][state].withField(
            "local_date", chunk["local_date"]
        ),
    )
    device_chunks = chunks.groupBy("topic").agg(sorted_chunks.alias("pieces"))
    return device_chunks.select("topic", F.inline(F.array_compact(outcomes)))


def _unpivot_counters(readings: DataFrame) -> DataFrame:
    """Unpivot the grid counters to one row per non-null value.

    ``topic`` is prefixed with the counter's one-digit index so each counter is a separate series.
    """
    counter_values = readings.select(
        "*", F.posexplode(F.array(*GRID_COUNTERS)).alias("counter", "value")
    )
    series_key = F.concat(F.col("counter").cast("string"), "topic").alias("topic")
    return filter_not_null(counter_values, "value").select(
        series_key, "created_at", "reading_id", "value"
    )


def repair_meter_counters(
    telemetry: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return recovered Wh and accept, reject and reset counts per device, counter and local day."""
    deltas = _compute_state_deltas(
        _unpivot_counters(filter_dated_readings(telemetry)), rules
    )
    transitions = deltas.withColumn("effect", F.array(*map(_step_outcome, _STATES)))
    block = F.floor(F.col("place") / _BLOCK_READINGS).alias("block")
    chunks = _reduce_transitions(
        _reduce_transitions(transitions, [*_CHUNK_KEYS, block], "place"),
        list(_CHUNK_KEYS),
        "block",
    )
    counter_name = F.lit(list(GRID_COUNTERS))[F.substring("topic", 1, 1).cast("int")]
    by_date = _resolve_outcomes(chunks).groupBy("topic", "local_date")
    return by_date.agg(*(F.sum(name).alias(name) for name in _METRIC_FIELDS)).select(
        F.substr("topic", F.lit(2)).alias("topic"),
        counter_name.alias("counter_name"),
        "local_date",
        *_METRIC_FIELDS,
    )
