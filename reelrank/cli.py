"""Command-line interface: `python -m reelrank <command>`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from reelrank.errors import (
    EmptyDataError,
    ExportError,
    MissingInputError,
    UnknownMetricError,
)
from reelrank.operators.cleaning import clean_ratings
from reelrank.operators.run_history import latest_metric
from reelrank.operators.serving import DEFAULT_LIMIT, get_user_recommendations
from reelrank.plans import (
    candidates,
    content,
    evaluation,
    ingestion,
    models,
    preparation,
    profiles,
    ranking,
    reports,
    serving,
    training,
    updates,
)
from reelrank.plans.inputs import rated_pairs
from reelrank.session import build_session
from reelrank.settings import PRESETS, ActivityMinimums, Settings
from reelrank.sources import csv_files, database, files
from reelrank.sources.run_log import read_json_lines
from reelrank.sources.tables import SCHEMAS, read_parquet, read_table, write_table

PASSWORD_ENV_VAR = "REELRANK_DB_PASSWORD"

_JOB_MODULES = (
    training,
    ingestion,
    preparation,
    profiles,
    models,
    content,
    candidates,
    ranking,
    evaluation,
    reports,
    serving,
    updates,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `reelrank.plans` whose first parameters are `(spark, data_dir)`, by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code. Invalid or missing input is reported as a one-line error."""
    options = _build_parser().parse_args(argv)
    if options.command is _list_jobs:
        _list_jobs()
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelrank").setLevel(logging.INFO)
    try:
        options.command(
            spark or build_session(options.master, dict(options.conf)), options
        )
    except (ExportError, MissingInputError, UnknownMetricError, ValueError) as error:
        print(f"reelrank: {error}", file=sys.stderr)
        return 1
    return 0


def _build_settings(options: argparse.Namespace) -> Settings:
    return replace(
        PRESETS[options.preset],
        top_k=options.top_k,
        minimums=ActivityMinimums(options.min_user_ratings, options.min_movie_ratings),
        use_tags=bool(options.tags) and not options.no_tags,
    )


def _load_inputs(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    def load(dataset: str) -> DataFrame:
        return csv_files.read_input(
            spark, getattr(options, dataset), dataset, options.copies
        )

    return (
        load("ratings"),
        load("movies"),
        load("tags") if _build_settings(options).use_tags else None,
    )


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    target_db = _build_database(options) if options.export or options.jdbc_url else None
    train_args = (
        options.output,
        _build_settings(options),
        target_db,
        options.run_id,
        options.db_mode,
    )
    print(
        json.dumps(training.train(*_load_inputs(spark, options), *train_args), indent=2)
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    target_db = _build_database(options) if options.export or options.jdbc_url else None
    ratings, movies, tags = _load_inputs(spark, options)
    ratings = reduce(
        DataFrame.union,
        (csv_files.read_input(spark, path, "ratings") for path in options.later),
        ratings,
    )
    settings = _build_settings(options)
    cleaned_ratings = clean_ratings(ratings, settings.minimums)
    training.refresh(
        cleaned_ratings, movies, tags, options.run, settings, target_db, options.db_mode
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    target_db = _build_database(options)
    tables = {
        options.recommendations_table: read_parquet(
            spark, options.recommendations, SCHEMAS["published_recs"]
        ),
        options.metrics_table: read_parquet(spark, options.metrics, SCHEMAS["metrics"]),
        options.seen_table: read_parquet(spark, options.seen, SCHEMAS["seen_pairs"]),
    }
    target_db.write_tables(spark, tables, options.db_mode)


def _recommend(spark: SparkSession, options: argparse.Namespace) -> None:
    recs = read_table(spark, options.data, "published_recs")
    seen = rated_pairs(spark, options.data)
    rows = get_user_recommendations(recs, seen, options.user_id, options.k).collect()
    if not rows:
        raise EmptyDataError(f"no recommendations for user {options.user_id}")
    print(json.dumps([row.asDict() for row in rows], indent=2, ensure_ascii=False))


def _metric(spark: SparkSession, options: argparse.Namespace) -> None:
    print(latest_metric(read_table(spark, options.data, "run_history"), options.name))


def _import_history(spark: SparkSession, options: argparse.Namespace) -> None:
    write_table(
        read_json_lines(spark, options.file), options.data, "run_history", mode="error"
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    result = jobs()[options.job](
        spark,
        options.data,
        **{name: _parse_literal(text) for name, text in options.set},
    )
    if options.save:
        files.write_parquet(result, options.save)
    else:
        result.show(options.rows, truncate=60)


def _list_jobs() -> None:
    for name, job in jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _build_database(options: argparse.Namespace) -> database.Database:
    password = os.environ.get(PASSWORD_ENV_VAR, "")
    return database.Database(
        options.jdbc_url, options.db_user, password, jdbc_class=options.jdbc_class
    )


def _parse_literal(text: str) -> object:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser = argparse.ArgumentParser(
        prog="reelrank", description="A hybrid movie recommender on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default the one that Spark is configured with",
    )
    parser.add_argument(
        "--conf",
        **key_value_kwargs,
        help="a Spark setting, such as spark.sql.shuffle.partitions=16",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable,
        description: str,
        *parents: argparse.ArgumentParser,
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=description, description=description, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser.add_argument

    db_parser = argparse.ArgumentParser(add_help=False)
    db_parser.add_argument(
        "--jdbc-url", default="", help="such as jdbc:postgresql://host:5432/name"
    )
    db_parser.add_argument(
        "--db-user", default="", help=f"the password is read from ${PASSWORD_ENV_VAR}"
    )
    db_parser.add_argument(
        "--jdbc-class",
        help="such as org.postgresql.Driver, if the URL alone does not find it",
    )
    db_parser.add_argument(
        "--db-mode",
        choices=database.WRITE_MODES,
        default="overwrite",
        help="if a table exists",
    )
    data_parser = argparse.ArgumentParser(add_help=False)
    data_parser.add_argument(
        "--data",
        required=True,
        help="a folder of tables, such as the output of `train`",
    )

    input_parser = argparse.ArgumentParser(add_help=False)
    add_arg = input_parser.add_argument
    add_arg(
        "--ratings",
        required=True,
        help="CSV file or folder, or a table whose name ends in .parquet",
    )
    add_arg("--movies", required=True, help="likewise")
    add_arg("--tags", help="likewise; without it the run uses no tags")
    add_arg("--no-tags", action="store_true", help="ignore the tags")
    add_arg(
        "--copies",
        help="folder for Parquet copies of CSV inputs, which later runs read in their place",
    )
    add_arg("--preset", choices=PRESETS, default="fast")
    add_arg("--top-k", type=int, default=Settings.top_k, help="list length")
    add_arg("--min-user-ratings", type=int, default=ActivityMinimums.per_user)
    add_arg("--min-movie-ratings", type=int, default=ActivityMinimums.per_movie)
    add_arg(
        "--export", action="store_true", help="also write the lists to the database"
    )

    add_arg = add_command(
        "train",
        _train,
        "train the models, publish lists and record their quality",
        input_parser,
        db_parser,
    )
    add_arg(
        "--output",
        required=True,
        help="folder for lists, profiles, models, metrics and history",
    )
    add_arg(
        "--run-id",
        help="the history gets one line per id, however often the run is repeated",
    )

    add_arg = add_command(
        "refresh",
        _refresh,
        "publish fresh lists from a finished run's models",
        input_parser,
        db_parser,
    )
    add_arg(
        "--run",
        required=True,
        help="the output folder of `train`; its lists, profiles and seen pairs are replaced",
    )
    add_arg(
        "--later",
        action="append",
        default=[],
        help="ratings received since the run; may be given several times",
    )

    add_arg = add_command(
        "export",
        _export,
        "replace the three database tables that dashboards read",
        db_parser,
    )
    add_arg("--recommendations", required=True, help="path of the published lists")
    add_arg("--metrics", required=True, help="path of the metrics table")
    add_arg("--seen", required=True, help="path of the seen pairs")
    add_arg("--recommendations-table", default=database.RECOMMENDATIONS_TABLE)
    add_arg("--metrics-table", default=database.METRICS_TABLE)
    add_arg("--seen-table", default=database.SEEN_TABLE)

    add_arg = add_command(
        "recommend", _recommend, "print one user's published list", data_parser
    )
    add_arg("user_id", type=int)
    add_arg("-k", type=int, default=DEFAULT_LIMIT, help="list length")

    add_command("metric", _metric, "print one metric of the latest run", data_parser)(
        "name"
    )
    add_command(
        "import-history",
        _import_history,
        "start a run history from a file of JSON lines",
        data_parser,
    )("file")

    add_arg = add_command(
        "run", _run_job, "run any one job on a folder of tables", data_parser
    )
    add_arg("job", choices=jobs(), metavar="job", help="see `jobs`")
    add_arg(
        "--set",
        **key_value_kwargs,
        help="an argument of the job, such as k=20 or output_dir=/tables/live",
    )
    add_arg("--save", help="write the whole result here as Parquet")
    add_arg(
        "--rows", type=int, default=20, help="without --save, how many rows to print"
    )

    add_command("jobs", _list_jobs, "list the jobs that `run` accepts")
    return parser
