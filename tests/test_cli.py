"""End-to-end CLI tests, from argument parsing to output tables."""

import pytest

from heliotally.cli import main
from heliotally.jobs.totals import totals_table
from heliotally.plans.catalog import discover_queries
from heliotally.streaming.daily_energy import DailyEnergyStream
from tests.builders import (
    DAY,
    MORNING_READINGS,
    MORNING_TOTALS,
    A,
    daily_metrics,
    make_metric,
    collect_dicts,
    telemetry,
    totals_by_topic,
    utc,
)


@pytest.fixture
def heliotally(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to a directory containing one morning's telemetry."""
    telemetry(spark, MORNING_READINGS).write.parquet(
        str(tmp_path / "telemetry.parquet")
    )
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


def test_report(spark, tmp_path, heliotally):
    heliotally("report --source @/telemetry.parquet --output @/report --capacity-kw 10")
    assert totals_by_topic(spark.read.parquet(str(tmp_path / "report")))[A][2] == 10.3


def test_import_archive_run_and_export(spark, tmp_path, heliotally, capsys):
    daily_metrics(spark, [make_metric(A, DAY, op_kwh=1.0)]).write.parquet(
        str(tmp_path / "old")
    )
    heliotally("import-totals --source @/old --totals @/totals")
    heliotally("archive --source @/telemetry.parquet --archive @/archive")
    heliotally(
        f"run --source @/archive --totals @/totals --log @/log --clock {DAY}T23:00+05:30"
    )
    assert "run 1: success, 2 keys" in capsys.readouterr().out
    heliotally("export --source @/totals --output @/documents")
    assert totals_by_topic(spark.read.json(str(tmp_path / "documents")))[A][:2] == (
        0.65,
        1.3,
    )


def test_backfill(spark, tmp_path, heliotally):
    heliotally(
        f"backfill --source @/telemetry.parquet --totals @/t --first {DAY} --last {DAY}"
    )
    assert (
        totals_by_topic(totals_table(spark, str(tmp_path / "t")).read())
        == MORNING_TOTALS
    )


def test_seamless_run_is_idempotent(spark, tmp_path, heliotally, capsys):
    for _ in range(2):
        heliotally(
            f"seamless-run --source @/telemetry.parquet --folder @/job --until {DAY}T18:00Z"
        )
    assert "added already" in capsys.readouterr().out
    assert (
        totals_by_topic(spark.read.parquet(str(tmp_path / "job/totals")))
        == MORNING_TOTALS
    )


@pytest.mark.parametrize(
    ("command", "table", "targets"),
    [
        ("upsert", "metric_batches", "--totals @/first --format orc"),
        (
            "repair-totals",
            "daily_metrics",
            "--output @/first --originals @/second --format orc",
        ),
        (
            "append-log",
            "pending_logs",
            "--log @/first --rejected @/second --format orc",
        ),
        ("load-documents", "telemetry_docs", "--archive @/first --format orc"),
        (
            "validate",
            "telemetry",
            "--output @/first --quarantine @/second --format orc",
        ),
    ],
)
def test_loading_commands(
    spark, tmp_path, awkward_dir, heliotally, command, table, targets
):
    heliotally(f"{command} --source {awkward_dir}/{table}.parquet {targets}")
    assert not spark.read.orc(str(tmp_path / "first")).isEmpty()


def test_stream_until_done(spark, tmp_path, heliotally):
    heliotally(
        "stream daily-energy --source @/telemetry.parquet --folder @/job --until-done"
    )
    job = DailyEnergyStream(spark, str(tmp_path / "job"))
    assert totals_by_topic(job.result()) == MORNING_TOTALS


def test_named_queries_are_listed_and_run(spark, tmp_path, heliotally, capsys):
    heliotally("queries")
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    heliotally("query daily_energy_report --data @ --output @/result --format json")
    assert totals_by_topic(spark.read.json(str(tmp_path / "result"))) == MORNING_TOTALS


def test_query_requires_date_parameters(spark, tmp_path, heliotally):
    with pytest.raises(
        SystemExit, match="--set run_date=<date> --set clock=<datetime>"
    ):
        heliotally("query cold_start_run --data @")
    date_args = f"--set run_date={DAY} --set clock={DAY}T18:00Z"
    heliotally(f"query cold_start_run --data @ --output @/result {date_args}")
    assert (
        totals_by_topic(spark.read.parquet(str(tmp_path / "result"))) == MORNING_TOTALS
    )


def test_csv_import_with_multiple_timestamp_formats(
    spark, tmp_path, heliotally, capsys
):
    # Synthetic export with an invalid date and a non-numeric measurement.
    lines = [
        "reading_id,Topic,createdAt,PAC,CT_POWER,PV1_POWER,"
        "ENERGY_EXP_OUT,ENERGY_EXP_IN,ENERGY_TODAY_AC",
        '1," a,""b"" ",06 Oct 2025 10:00 +05:30,5,,,,,',
        "2,,10/06/2025,NaN,,,,,",
        "3,c,02/30/2025,n/a,,,,,",
    ]
    (tmp_path / "export.csv").write_text("\r\n".join(lines))
    format_args = ["--spelling", "MM/dd/yyyy", "--spelling", "dd MMM yyyy HH:mm XXX"]
    main(
        [
            *f"import-csv --source {tmp_path}/export.csv --output {tmp_path}/t".split(),
            *format_args,
        ]
    )
    assert "1 times were unreadable" in capsys.readouterr().out
    loaded_df = spark.read.parquet(f"{tmp_path}/t").select(
        "topic", "created_at", "spelling", "pac"
    )
    assert [tuple(row.values()) for row in collect_dicts(loaded_df)] == [
        (' a,"b" ', utc("04:30"), 1, 5),
        (None, utc("00:00"), 0, None),
        ("c", None, None, None),
    ]


def test_clock_option_requires_timezone(heliotally, capsys):
    with pytest.raises(SystemExit):
        heliotally(f"run --source @ --totals @/totals --log @/log --clock {DAY}T23:00")
    assert "needs a zone" in capsys.readouterr().err
