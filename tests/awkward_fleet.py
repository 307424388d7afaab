"""Synthetic fleet data with every data quality issue the schemas allow, at inflated rates.

All topics, messages and log texts are fictional, and the malformed ones are intentional.
"""

import json
import math
import random
from collections.abc import Iterator
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from heliotally.settings import LOG_TYPE, METRICS_TYPE
from heliotally.sources import schemas
from tests.builders import make_arrow_table, make_metric, reading, utc

HOT_TOPIC = "EZMCOGX500"
NORMAL_TOPICS = [f"EZMCOGX{number:03}" for number in range(1, 13)]
EDGE_CASE_TOPICS = [
    "",
    "ezmcogx001",
    "EZMCOGX001 ",
    "EZMCOGX1\n",
    "EZMCOGXé",
    "EZMCOGX_2020-01-01",
    "Q7",
]
INVALID_VALUES = [None, math.nan, math.inf, -math.inf]

# Timestamps on rule boundaries: solar hours, local midnight, run times and batch cutoffs.
BOUNDARY_TIMES = [
    utc(text)
    for text in (
        "2024-02-26 13:30",
        "2024-02-26 18:30",
        "2024-02-26 23:30",
        "2024-02-27 06:30",
        "2024-02-29 18:30",
        "2024-03-01 09:00",
        "2024-03-02 06:00",
        "2024-03-02 18:29:59",
        "2024-03-03 06:00",
        "2024-03-03 18:29:59",
    )
]
OUTLIER_TIMES = [
    None,
    utc("1969-12-31 05:00:00.5"),
    utc("1970-01-01 00:00"),
    utc("2143-01-01 06:00"),
]

MALFORMED_BODIES = [
    None,
    "",
    "restart",
    "[{}]",
    "null",
    "7",
    '{"Topic":',
    "{} {}",
    "{'PAC': 1}",
]
IRREGULAR_BODIES = [
    "{}",
    ' {"Topic": "", "createdAt": "2024-03-04 05:00:00"} ',
    '{"Topic": 5, "createdAt": 1709528400, "PAC": "12", "CT_POWER": true, "PV1_POWER": [1]}',
    '{"topic": "EZMCOGX001", "link": {"Topic": "modem", "a": 1, "a": 2}, "endtime": null}',
    '{"Topic": "first", "Topic": "EZMCOGX\\u00e9", "PAC": 1, "PAC": null, "rundate": "2024-03-04"}',
    '{"\\u0054opic": "EZMCOGX002", "createdAt": "2024-02-30T05:00:00Z", "PAC": -1.5e2}',
]


def _maybe_edge_case(
    rng: random.Random, probability: float, edge_cases: list, default: object
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_series(
    rng: random.Random, topic: str | None, rows_per_boundary: int, gap_choices: list
) -> Iterator[dict]:
    counters = dict.fromkeys(schemas.COUNTERS, 50.0)
    pv_power = 1000.0
    for boundary in BOUNDARY_TIMES:
        gaps = [rng.choice(gap_choices) for _ in range(rows_per_boundary)]
        time = boundary - timedelta(seconds=sum(gaps[: rows_per_boundary // 2]))
        is_frozen = rng.random() < 0.3
        for gap in gaps:
            time += timedelta(seconds=gap)
            pv_power = (
                pv_power
                if is_frozen
                else _maybe_edge_case(rng, 0.05, [0, -3, 65535], rng.uniform(1, 4000))
            )
            values = {
                "pac": pv_power * rng.uniform(0, 1.05) - 20,
                "ct_power": rng.uniform(-900, 900),
            }
            for name in counters:
                counters[name] += rng.choices(
                    [0, 0.01, 0.25, 40, -5], [30, 30, 30, 3, 3]
                )[0]
                values[name] = _maybe_edge_case(rng, 0.08, [0, 9000], counters[name])
            values["pv1_power"] = pv_power
            values = {
                name: _maybe_edge_case(rng, 0.04, INVALID_VALUES, value)
                for name, value in values.items()
            }
            delay = _maybe_edge_case(rng, 0.15, [-5, 700, 9000], rng.choice([0, 2]))
            received_at = time + timedelta(seconds=delay)
            created_at = _maybe_edge_case(rng, 0.01, OUTLIER_TIMES, time)
            yield reading(
                topic,
                created_at,
                received_at=received_at,
                **_maybe_edge_case(rng, 0.01, [{}], values),
            )


def _generate_telemetry(rng: random.Random) -> list[dict]:
    rows = list(_generate_series(rng, HOT_TOPIC, 120, [0, 0, 0.000001, 1.5, 20, 90]))
    rows += [{**rows[700], "pac": float(i)} for i in range(400)]
    for topic in NORMAL_TOPICS:
        rows += _generate_series(
            rng, topic, 20, [300] * 8 + [0, 299.5, 390, 391, 601, 1800, 1801, 5400]
        )
    for topic in (None, *EDGE_CASE_TOPICS):
        rows += _generate_series(rng, topic, 2, [60, 5401])
    rows += rng.sample(rows, 80)
    ids = rng.sample(range(-100, 10 * len(rows)), len(rows))
    return [
        {**row, "reading_id": reading_id}
        for row, reading_id in zip(rows, ids, strict=True)
    ]


def _format_random_timestamp(
    rng: random.Random, time: datetime, naive_tz: timezone
) -> str | None:
    valid_strings = [
        time.isoformat().replace("+00:00", "Z"),
        time.astimezone(timezone(timedelta(hours=-4))).isoformat(),
        time.astimezone(naive_tz).replace(tzinfo=None).isoformat(" "),
    ]
    invalid_strings = [
        None,
        "",
        "2024-03-04",
        "2024-03-04 25:00:00",
        " 2024-03-04 05:00:00",
    ]
    return _maybe_edge_case(rng, 0.08, invalid_strings, rng.choice(valid_strings))


def _generate_messages(rng: random.Random, readings: list[dict]) -> list[dict]:
    bodies = MALFORMED_BODIES + IRREGULAR_BODIES
    for row in rng.sample([row for row in readings if row["created_at"]], 600):
        time = row["created_at"] + timedelta(days=rng.choice([0, 1]))
        drift = timedelta(
            seconds=rng.randint(-9, 9) + 19_800 * (row["topic"] == NORMAL_TOPICS[0])
        )
        document = {
            "Topic": row["topic"],
            "createdAt": _format_random_timestamp(rng, time, timezone.utc),
            "deviceTime": _format_random_timestamp(rng, time + drift, timezone.utc),
        }
        for name in schemas.MEASURES:
            if math.isfinite(row.get(name) or 0):
                document[name.upper()] = row.get(name)
        bodies.append(json.dumps(document))
    rows = [
        {
            "message_id": message_id,
            "received_at": rng.choice(BOUNDARY_TIMES),
            "body": body,
        }
        for message_id, body in enumerate(bodies + rng.sample(bodies, 30))
    ]
    return rows + rng.sample(rows, 60) + [rows[50]] * 200


def _generate_totals(
    rng: random.Random, topic: str, day: date, output_factor: float
) -> dict:
    output = _maybe_edge_case(
        rng, 0.03, [-1.0, 300.0], round(output_factor * rng.uniform(10, 15), 3)
    )
    output = 0.0 if (day.toordinal() + len(topic)) % 29 < 3 else output
    imported = round(rng.uniform(0, 5), 3)
    exported = round(rng.uniform(0, 5), 3)
    totals = (
        output * 2,
        output,
        imported,
        exported,
        output - exported,
        output - exported + imported,
    )
    values = [
        _maybe_edge_case(rng, 0.03, [*INVALID_VALUES, 7.0], value) for value in totals
    ]
    row = make_metric(topic, day, **dict(zip(schemas.TOTALS, values, strict=True)))
    edge_case_keys = [
        f"{topic}_{day}_solar",
        "no date",
        f"{topic}_2024-03-02_solar_inv",
    ]
    return {
        **row,
        "record_key": _maybe_edge_case(rng, 0.02, edge_case_keys, row["record_key"]),
        "record_type": _maybe_edge_case(rng, 0.08, ["Other_summary"], METRICS_TYPE),
        "solar_flag": _maybe_edge_case(rng, 0.2, [None], "solar"),
        "insert_datetime": _maybe_edge_case(
            rng, 0.3, [None], rng.choice(BOUNDARY_TIMES) + timedelta(microseconds=7)
        ),
    }


def _output_factor(topic: str, day: date) -> float:
    """Return the output multiplier: one device underperforms, and one alone is down on Sundays."""
    if topic == NORMAL_TOPICS[5] and day.isoweekday() == 7:
        return 0.0
    return 0.4 if topic == NORMAL_TOPICS[3] else 1.0


def _generate_daily_metrics(rng: random.Random) -> list[dict]:
    days = [
        date(2024, 3, 3) - timedelta(days=days_ago)
        for days_ago in [*range(30), *range(60, 67)]
    ]
    rows = [
        _generate_totals(rng, topic, day, _output_factor(topic, day))
        for topic in (HOT_TOPIC, *NORMAL_TOPICS, *EDGE_CASE_TOPICS)
        for day in days
        for _ in range(rng.choices([0, 1, 2], [1, 12, 1])[0])
    ]
    rng.shuffle(rows)
    return [{**row, "metric_id": metric_id} for metric_id, row in enumerate(rows)]


def _generate_metric_batches(rng: random.Random) -> list[dict]:
    rows_by_key = {}
    for batch_id in range(12):
        for topic in rng.sample(NORMAL_TOPICS + EDGE_CASE_TOPICS, 10):
            row = _generate_totals(rng, topic, date(2024, 3, rng.randint(2, 4)), 0.1)
            note = rng.choice([None, None, "", "sent again"])
            rows_by_key[batch_id, row["record_key"]] = {
                **row,
                "batch_id": batch_id,
                "note": note,
            }
    return [*rows_by_key.values(), *rng.choices(list(rows_by_key.values()), k=80)]


def _generate_run_log(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(90):
        start = rng.choice(BOUNDARY_TIMES[:6]) + timedelta(
            minutes=10 * rng.randint(-3, 3)
        )
        end = start + timedelta(minutes=rng.choice([-10, 0, 10, 10, 200]))
        status = rng.choices(["success", "failure", "skipped"], [10, 10, 1])[0]
        rows.append(
            {
                "log_id": i * 3_001,
                "starttime": _maybe_edge_case(rng, 0.1, OUTLIER_TIMES[:3], start),
                "endtime": _maybe_edge_case(
                    rng, 0.1, [None], end + timedelta(hours=i - 90)
                ),
                "shape": rng.choice(
                    ["(3, 12)", "(0, 12)", "(3,12)", "(1234567890, 1)", None]
                ),
                "record_type": _maybe_edge_case(rng, 0.1, ["Other_log"], LOG_TYPE),
                "status": "failure" if i in (0, 89) else status,
                "error_text": rng.choice([None, "", "made-up\nfailure"]),
                "run_time": _maybe_edge_case(
                    rng, 0.2, INVALID_VALUES, rng.uniform(0, 14)
                ),
                "insert_datetime": end,
            }
        )
    return rows


def _generate_pending_logs(rng: random.Random, run_log: list[dict]) -> list[dict]:
    local_tz = timezone(timedelta(hours=5, minutes=30))
    rows = [
        {
            **row,
            "entry_id": row["log_id"],
            **{
                name: _format_random_timestamp(
                    rng, rng.choice(BOUNDARY_TIMES), local_tz
                )
                for name in ("starttime", "endtime", "insert_datetime")
            },
        }
        for row in run_log[:40]
    ]
    return rows + rows[:5]


def _generate_devices(rng: random.Random) -> list[dict]:
    stock_topics = [f"STOCK{i}" for i in range(6)]
    chain = dict(
        zip(NORMAL_TOPICS[:9], [*NORMAL_TOPICS[1:9], stock_topics[0]], strict=True)
    )
    cycles = {
        stock_topics[1]: stock_topics[1],
        stock_topics[2]: stock_topics[3],
        stock_topics[3]: stock_topics[2],
        "Q7": stock_topics[2],
    }
    predecessors = {
        **chain,
        **cycles,
        "": NORMAL_TOPICS[4],
        stock_topics[4]: "never registered",
    }
    return [
        {
            "topic": topic,
            "model_name": rng.choice(["M1", "M1", "all", "unknown", None]),
            "district": (
                "North"
                if topic in NORMAL_TOPICS
                else rng.choice(["North ", "all", None])
            ),
            "capacity_kw": rng.choice(
                [3.3, 3.0, 0.1] if topic in NORMAL_TOPICS else [*INVALID_VALUES, 0, -1]
            ),
            "replaces_topic": predecessors.get(topic),
        }
        for topic in (
            HOT_TOPIC,
            *NORMAL_TOPICS[:-1],
            *stock_topics,
            "",
            "Q7",
            "EZMCOGXé",
        )
    ]


def _generate_inspections(rng: random.Random) -> list[dict]:
    return [
        {
            "inspection_id": inspection_id,
            "topic": rng.choice(NORMAL_TOPICS + EDGE_CASE_TOPICS),
            "local_date": rng.choice(BOUNDARY_TIMES).date(),
            "finding": rng.choice(["none", "none", "low_yield", "frozen_sensor", None]),
        }
        for inspection_id in range(120)
    ]


def _generate_run_writes(
    rng: random.Random, run_log: list[dict], daily_metrics: list[dict]
) -> list[dict]:
    keys = [None, "never stored", *(row["record_key"] for row in daily_metrics[:30])]
    return [
        {
            "write_id": write_id,
            "log_id": _maybe_edge_case(
                rng, 0.1, [None, -1], rng.choice(run_log)["log_id"]
            ),
            "record_keys": _maybe_edge_case(
                rng, 0.1, [None, []], rng.choices(keys, k=12)
            ),
        }
        for write_id in range(150)
    ]


def write_tables(output_dir: Path, seed: int = 0) -> None:
    """Generate all of the fleet's tables and write them to ``output_dir`` as Parquet files."""
    rng = random.Random(seed)
    readings = _generate_telemetry(rng)
    run_log = _generate_run_log(rng)
    tables = {
        "telemetry": readings,
        "telemetry_docs": _generate_messages(rng, readings),
        "daily_metrics": _generate_daily_metrics(rng),
        "metric_batches": _generate_metric_batches(rng),
        "run_log": run_log,
        "pending_logs": _generate_pending_logs(rng, run_log),
        "devices": _generate_devices(rng),
    }
    tables["inspections"] = _generate_inspections(rng)
    tables["run_writes"] = _generate_run_writes(rng, run_log, tables["daily_metrics"])
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(schemas.SCHEMAS_BY_TABLE[name], rows),
            output_dir / f"{name}.parquet",
        )
