"""Tests for ingesting raw messages, readings and run log entries."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from heliotally import daily_energy_report
from heliotally.jobs import ingest, publish, run_log
from heliotally.operators.documents import classify_messages, profile_fields
from heliotally.session import setting
from heliotally.sources import schemas
from heliotally.sources.csv_files import WHOLE_FILE_BYTES
from heliotally.sources.tables import Table, load
from tests.builders import (
    DAY,
    MORNING_READINGS,
    A,
    make_df,
    collect_dicts,
    telemetry,
    utc,
)
from tests.compare import assert_same_rows

VALID_BODY = f'{{"Topic": "{A}", "createdAt": "2025-10-06T10:00:00+05:30", "PAC": 5}}'

# Synthetic message bodies, most of them deliberately invalid, and their expected outcomes.
EXPECTED_OUTCOMES = {
    VALID_BODY: "loaded",
    f"\n {VALID_BODY}\t": "loaded",
    f"{VALID_BODY} trailing": "malformed",
    f"{VALID_BODY},{VALID_BODY}": "malformed",
    f"{VALID_BODY},1]": "malformed",
    f"[{VALID_BODY}]": "malformed",
    VALID_BODY[:-1]: "malformed",
    VALID_BODY.replace("5}", "NaN}"): "malformed",
    VALID_BODY.replace("5}", "5,}"): "malformed",
    VALID_BODY.replace('"', "'"): "malformed",
    VALID_BODY.replace("Topic", "topic"): "no_topic",
    VALID_BODY.replace("}", ', "Topic": null}'): "no_topic",
    VALID_BODY.replace("10-06", "13-06"): "no_time",
    None: "malformed",
}


def messages(spark, *bodies):
    rows = (
        {"message_id": i, "received_at": utc("05:00"), "body": body}
        for i, body in enumerate(bodies)
    )
    return make_df(spark, schemas.TELEMETRY_DOCS, rows)


def test_loads_only_single_json_objects_with_topic_and_timestamp(spark):
    rows = collect_dicts(
        classify_messages(messages(spark, *EXPECTED_OUTCOMES)), "message_id"
    )
    assert (
        dict(zip(EXPECTED_OUTCOMES, (row["outcome"] for row in rows), strict=True))
        == EXPECTED_OUTCOMES
    )
    for row, body in zip(rows, EXPECTED_OUTCOMES, strict=True):
        assert row["body"] == (None if row["outcome"] == "loaded" else body)
    assert (rows[0]["topic"], rows[0]["created_at"], rows[0]["pac"]) == (
        A,
        utc("04:30"),
        5.0,
    )


def test_parses_numbers_at_full_double_precision(spark):
    numbers = [
        "142.30000212043524",
        "0.20000000298023224",
        "1e-7",
        "9007199254740993",
        "1" * 45,
    ]
    bodies = [f'{{"PAC": {number}}}' for number in numbers]
    rows = collect_dicts(classify_messages(messages(spark, *bodies)), "message_id")
    assert [row["pac"] for row in rows] == [*map(float, numbers)]


def test_field_profile_handles_wide_nested_documents_and_unusual_keys(spark):
    wide_fields = {
        f"{letter}{number}": number for letter in "aé😀\uff25" for number in range(20)
    }
    edge_case_fields = {
        "": 1e-320,
        "a.b['c']": [1, "x", None, 10**37, 0.123456789, {}],
        "deep": [[[[[]]]]],
    }
    body = (
        json.dumps({**wide_fields, **edge_case_fields, "Topic": "first"})[:-1]
        + ', "PAC": 7, "Topic": "last"}'
    )
    profile = profile_fields(messages(spark, body, "{}")).collect()
    assert {row.field_name: row.value_kind for row in profile} == {
        **dict.fromkeys([*wide_fields, "", "PAC"], "number"),
        **dict.fromkeys(["a.b['c']", "deep"], "array"),
        "Topic": "string",
    }
    assert {(row.documents, row.document_share) for row in profile} == {(1, 0.5)}
    parsed_row = classify_messages(messages(spark, body)).first()
    assert (parsed_row.topic, parsed_row.pac) == ("last", 7.0)


def test_reingesting_same_documents_writes_nothing(spark, tmp_path):
    archive = ingest.archive_table(spark, str(tmp_path))
    ingest.archive_telemetry(telemetry(spark, MORNING_READINGS), archive)
    new_body = VALID_BODY.replace("10:00:00", "10:00:01")
    batch_df = messages(spark, VALID_BODY, new_body, new_body.replace("5}", "6}"))
    assert ingest.append_new_readings(batch_df, archive) == 1
    files = set(tmp_path.rglob("part-*"))
    assert ingest.append_new_readings(batch_df, archive) == 0
    assert set(tmp_path.rglob("part-*")) == files
    assert [
        row.pac for row in archive.read().filter("message_id IS NOT NULL").collect()
    ] == [5.0]


def test_archiving_is_idempotent_and_lossless(spark, tmp_path, awkward_dir):
    readings = load(spark, awkward_dir, "telemetry")
    archive = ingest.archive_table(spark, str(tmp_path))
    for _ in range(2):
        ingest.archive_telemetry(readings, archive)
    assert_same_rows(archive.read().select(*readings.columns), readings, tolerance=0)


def test_union_of_clean_and_quarantined_readings_equals_input(
    spark, tmp_path, awkward_dir
):
    readings = load(spark, awkward_dir, "telemetry")
    clean = Table(spark, str(tmp_path / "clean"), schemas.TELEMETRY)
    quarantine = Table(
        spark, str(tmp_path / "quarantine"), schemas.QUARANTINED_READINGS
    )
    ingest.validate_readings(readings, clean, quarantine)
    assert_same_rows(
        clean.read().union(quarantine.read().drop("reasons")), readings, tolerance=0
    )
    assert quarantine.read().filter("size(reasons) = 0").isEmpty()


def test_documents_report_partitions_by_date_and_quarantines_invalid_messages(
    spark, tmp_path
):
    report = publish.report_table(spark, str(tmp_path / "report"))
    quarantine = Table(
        spark, str(tmp_path / "quarantine"), schemas.QUARANTINED_MESSAGES
    )
    ingest.documents_daily_report(
        messages(spark, VALID_BODY, "{}", "{"), report, quarantine
    )
    assert Path(report.path, f"report_date={DAY}").is_dir()
    quarantined = [
        (row["body"], row["outcome"])
        for row in collect_dicts(quarantine.read(), "message_id")
    ]
    assert quarantined == [("{}", "no_topic"), ("{", "malformed")]


def test_reads_collection_with_raw_device_field_names(spark, tmp_path):
    (tmp_path / "export.json").write_text(
        f'{{"_id": "x", "Topic": "{A}", "createdAt": "2025-10-06 04:30:00", "ENERGY_EXP_IN": 1}}\n'
        f'{{"Topic": "{A}", "createdAt": "2025-10-06T04:35:00Z", "ENERGY_EXP_IN": 1.25}}\n'
    )
    (row,) = daily_energy_report(
        ingest.read_collection(spark, str(tmp_path), "json")
    ).collect()
    assert (row.topic, row.report_date, row.grid_to_load_kwh, row.pv_kwh) == (
        A,
        DAY,
        0.25,
        0.0,
    )


@pytest.mark.parametrize("attempts", [1, 2])
def test_log_entries_are_appended_or_rejected_exactly_once(spark, tmp_path, attempts):
    entries = [
        {"entry_id": 1, "endtime": "2025-10-06 10:00:00"},
        {
            "entry_id": 2,
            "starttime": "unknown",
            "insert_datetime": "2025-02-31 10:00:00",
        },
    ]
    log = Table(spark, str(tmp_path / "log"), run_log.SHARED_LOG_SCHEMA)
    rejected = Table(spark, str(tmp_path / "rejected"), run_log.REJECTED_ENTRIES_SCHEMA)
    for _ in range(attempts):
        run_log.append_run_log(
            make_df(spark, schemas.PENDING_LOGS, entries * 2), log, rejected
        )
    assert [(row["entry_id"], row["endtime"]) for row in collect_dicts(log.read())] == [
        (1, utc("04:30"))
    ]
    invalid_fields = [(row.entry_id, row.faults) for row in rejected.read().collect()]
    assert invalid_fields == [(2, ["starttime", "insert_datetime"])]


def test_large_csv_is_split_across_tasks_unless_multiline(spark, tmp_path):
    # Synthetic files, each given as (raw CSV topic, expected parsed topic, row count).
    files = {
        "plain": ('" a,""b"" é"', ' a,"b" é', 3_000),
        "broken up": ('"c\n7,d\n"', "c\n7,d\n", 400),
        "stray": ('e"f', 'e"f', 400),
        "small": ('"g\nh"', "g\nh", 3),
    }
    export = ingest.csv_export(spark, str(tmp_path / "csv"))
    Path(export.path).mkdir()
    expected = []
    for name, (raw_topic, topic, count) in files.items():
        ids = range(len(expected), len(expected) + count)
        records = (f"{n},{raw_topic},2025-10-06T04:30:00Z,,,,,,{n}" for n in ids)
        text = "\r\n".join([",".join(export.schema.names), *records])
        Path(export.path, f"{name}.csv").write_bytes(text.encode())
        expected += [(n, topic, n) for n in ids]

    target = Table(spark, str(tmp_path / "typed"), ingest.IMPORTED_READINGS_SCHEMA)
    with (
        setting(spark, WHOLE_FILE_BYTES, 1_000),
        setting(spark, "spark.sql.files.maxPartitionBytes", 8_000),
    ):
        assert ingest.import_csv_readings(export.path, target) == 0
    loaded_df = target.read().select("reading_id", "topic", "energy_today_ac")
    assert sorted(map(tuple, loaded_df.collect())) == expected
    rows_per_task = target.read().groupBy(F.input_file_name()).count()
    assert rows_per_task.agg(F.max("count")).first()[0] == 400


def test_csv_export_limits_records_per_file(spark, tmp_path):
    export = ingest.csv_export(spark, str(tmp_path / "csv"))
    export.create(spark.range(260_000, numPartitions=1).toDF("reading_id"))
    rows_per_file = export.read().groupBy(F.input_file_name()).count()
    assert sorted(row["count"] for row in rows_per_file.collect()) == [10_000, 250_000]


# Synthetic records: a valid one, a duplicated unparseable timestamp, empty fields, an invalid date.
EDGE_CASE_RECORDS = [
    "1,a,2025-10-06",
    "2,a,unknown",
    "2,a,unknown",
    ",,",
    "3,,2025-02-31",
]


@pytest.mark.parametrize(
    ("records", "unreadable"), [(EDGE_CASE_RECORDS, 4), ([], 0), (None, 0)]
)
def test_counts_unparseable_timestamps_without_rereading_table(
    spark, tmp_path, records, unreadable
):
    class WriteOnly(Table):
        def read(self):
            raise AssertionError("the table was read back")

    export = ingest.csv_export(spark, str(tmp_path / "csv"))
    Path(export.path).mkdir()
    if records is not None:
        lines = [
            ",".join(export.schema.names),
            *(f"{record},,,,,," for record in records),
        ]
        Path(export.path, "odd.csv").write_text("\n".join(lines))
    target = WriteOnly(spark, str(tmp_path / "typed"), ingest.IMPORTED_READINGS_SCHEMA)
    assert ingest.import_csv_readings(export.path, target, ["yyyy-MM-dd"]) == unreadable
    assert spark.read.parquet(target.path).count() == len(records or ())
