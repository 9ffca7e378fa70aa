"""Command-line interface to run reports, jobs and streams, ingest files, and inspect stored tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from topicmood.plans import (
    analysis,
    augmentation,
    borrowing,
    classifiers,
    evaluation,
    experiments,
    ingestion,
    models,
    preparation,
    scoring,
    tuning,
    vocabularies,
)
from topicmood.session import build_session
from topicmood.sources.delimited import LAYOUTS
from topicmood.sources.model_store import ModelStore
from topicmood.sources.store import load, save
from topicmood.sources.tables import SCHEMAS
from topicmood.streaming.base import read_stream
from topicmood.streaming.standard import SOURCE_TABLES_BY_JOB

_PLANS = (
    preparation,
    ingestion,
    augmentation,
    borrowing,
    vocabularies,
    models,
    evaluation,
    experiments,
    analysis,
    tuning,
    classifiers,
    scoring,
)
_EXPERIMENTS = {"binary": experiments.TWO_POINT, "ordinal": experiments.FIVE_POINT}
_SCORERS = {
    "binary": scoring.score_deliveries,
    "ordinal": scoring.rate_deliveries,
    "forest": scoring.rate_by_forests,
    "best": scoring.rate_by_best_models,
}
_STREAMS = {job.__name__: job for job in SOURCE_TABLES_BY_JOB}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, plan in get_plans().items():
            print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")
        return
    spark = SparkSession.getActiveSession() or build_session()
    args.action(spark, args).show(args.rows, truncate=40)


def get_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public reports and jobs that require only `spark` and `data_dir`, keyed by name."""
    return {
        name: plan
        for module in _PLANS
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__
        and not name.startswith("_")
        and _get_required_params(plan) == ["spark", "data_dir"]
    }


def _get_required_params(plan: Callable[..., DataFrame]) -> list[str]:
    parameters = inspect.signature(plan).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    plan = get_plans()[args.name]
    if "output_dir" in inspect.signature(plan).parameters:
        return plan(spark, args.data, output_dir=args.output)
    return save(plan(spark, args.data), f"{args.output}/{args.name}")


def _experiment_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    input_paths = (args.train, args.pool, args.stop_words)
    return (
        _EXPERIMENTS[args.scale].run_on_files(spark, *input_paths, args.output).overall
    )


def _resume(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    experiment = _EXPERIMENTS[args.scale]
    return experiment.resume(
        experiment.read_tables(spark, args.data), args.output, args.max_topics
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    ingestion_table = ingestion.IngestedFiles(spark, args.output, LAYOUTS[args.layout])
    return ingestion_table.load_folder(args.files).rows()


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    feed_df = spark.read.schema(SCHEMAS["message_feed"]).parquet(args.feed)
    scored_df = _SCORERS[args.kind](feed_df, ModelStore(spark, args.models))
    return scoring.upsert_deliveries(scored_df, args.output)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job_factory = _STREAMS[args.job]
    job = job_factory(spark, args.data, args.output)
    stream_df = read_stream(
        spark, args.arrivals, SOURCE_TABLES_BY_JOB[job_factory], args.files_per_batch
    )
    job.start(stream_df, args.every).awaitTermination()
    return job.read()


def _show(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return load(spark, args.table)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="topicmood", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the reports and jobs that `run` knows")

    def add_command(
        name: str, action: Callable, help_text: str, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many result rows to print"
        )
        subparser.set_defaults(action=action)
        return subparser

    run_parser = add_command(
        "run", _run, "run a report or job and store its result", "data", "output"
    )
    run_parser.add_argument("name", choices=get_plans(), metavar="NAME")

    path_options = ("train", "pool", "stop-words", "output")
    files_parser = add_command(
        "experiment-files",
        _experiment_files,
        "run an experiment on files",
        *path_options,
    )
    files_parser.add_argument("scale", choices=_EXPERIMENTS)

    resume_parser = add_command(
        "resume", _resume, "evaluate the topics not yet stored", "data", "output"
    )
    resume_parser.add_argument("scale", choices=_EXPERIMENTS)
    resume_parser.add_argument(
        "--max-topics", type=int, help="stop after this many topics"
    )

    ingest_parser = add_command(
        "ingest", _ingest, "load a folder of delimited files", "files", "output"
    )
    ingest_parser.add_argument("layout", choices=LAYOUTS)

    score_parser = add_command(
        "score", _score, "classify a feed by stored models", "feed", "models", "output"
    )
    score_parser.add_argument("kind", choices=_SCORERS)

    stream_parser = add_command(
        "stream", _stream, "run a streaming job", "arrivals", "data", "output"
    )
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument(
        "--every", help="keep running, with a batch at this interval: '1 minute'"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="the most new files in one batch"
    )

    add_command("show", _show, "print rows of a stored table").add_argument(
        "table", metavar="PATH"
    )
    return parser
