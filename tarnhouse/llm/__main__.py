"""Run a built-in corpus job: ``python -m tarnhouse.llm JOB TABLES TARGET``."""

import argparse
from collections.abc import Sequence

from tarnhouse.llm import queries
from tarnhouse.runtime.session import build_session
from tarnhouse.sources.tables import Table

JOBS = (
    queries.url_verdicts,
    queries.rule_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.embedding_neighbours,
    queries.source_mix,
    queries.packed_sequences,
    queries.stored_tokens,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tarnhouse.llm", description="Prepare text for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument(
            "tables", help="the folder of documents.parquet and the other tables"
        )
        subparser.add_argument(
            "target", help="the Parquet table that the result replaces"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session()
    Table(spark, args.target).replace(args.job(spark, args.tables))


if __name__ == "__main__":
    main()
