"""Command-line interface for the corpus jobs: ``python -m tickloom.llm JOB --data FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickloom.llm import jobs
from tickloom.session import session_builder

JOBS = (
    jobs.archived_pages,
    jobs.url_verdicts,
    jobs.main_texts,
    jobs.quality_verdicts,
    jobs.quality_scores,
    jobs.near_duplicate_components,
    jobs.repeated_passages,
    jobs.benchmark_contamination,
    jobs.personal_data_spans,
    jobs.token_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    job = args.pop("job")
    result_path = args.pop("result")
    result_df = job(
        SparkSession.getActiveSession() or session_builder(job.__name__).getOrCreate(),
        **args
    )
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickloom.llm", description="Run one corpus job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        summary = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        subparser = subparsers.add_parser(
            job.__name__, help=summary.replace("%", "%%"), description=summary
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", dest="data_dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--result",
            help="new folder for the result as Parquet, instead of printing it",
        )
        if "out_dir" in parameters:
            subparser.add_argument(
                "--out", dest="out_dir", help="folder for the archive"
            )
        if "tokenizer_file" in parameters:
            subparser.add_argument(
                "--tokenizer",
                dest="tokenizer_file",
                help="JSON file of a byte-level BPE tokenizer",
            )
    return parser


if __name__ == "__main__":
    main()
