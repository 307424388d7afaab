"""Run one corpus job on a folder of tables and write its whole result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from heliotally.llm import queries
from heliotally.session import build_session
from heliotally.sources.files import Location

_JOBS = (
    queries.archived_pages,
    queries.url_verdicts,
    queries.page_texts,
    queries.document_languages,
    queries.document_quality,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.stored_tokens,
    queries.training_batches,
)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="heliotally.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, metavar="PATH", help="the folder of tables"
        )
        subparser.add_argument(
            "--output", required=True, metavar="PATH", help="a new folder"
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, failing fast if the output path already exists."""
    args = _build_parser().parse_args(argv)
    spark = build_session(args.master)
    if Location(spark, args.output).exists():
        raise SystemExit(f"{args.output} exists already")
    args.job(spark, args.data).write.parquet(args.output)
