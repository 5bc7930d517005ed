"""CLI for the text jobs: ``python -m tallyway.llm JOB DATA_DIR``."""

import argparse
from collections.abc import Sequence

from tallyway.llm import queries
from tallyway.session import start_session

JOBS = (
    queries.page_texts,
    queries.languages,
    queries.toxicity_scores,
    queries.license_findings,
    queries.exact_copies,
    queries.near_duplicates,
    queries.benchmark_overlap,
    queries.source_mix,
    queries.shard_assignments,
    queries.formatted_chats,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tallyway.llm", description="Run one text job on a folder of input tables."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%"), description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    arguments = parser.parse_args(argv)
    result = arguments.job(start_session(arguments.master), arguments.data_dir)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(truncate=80)


if __name__ == "__main__":
    main()
