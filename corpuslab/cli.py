"""Run a job, or manage the models in a registry."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from corpuslab.jobs import discover_jobs
from corpuslab.operators import registry
from corpuslab.operators.sampling import CannotSplit
from corpuslab.session import build_session
from corpuslab.sources.outputs import Outputs
from corpuslab.sources.tables import create_local_dataframe
from corpuslab.tracking.registry import RegistryError
from corpuslab.tracking.store import MODEL_FOLDER, TrackingStore


def _store(spark: SparkSession, location: str) -> TrackingStore:
    return TrackingStore(Outputs(spark, location))


def show_models(spark: SparkSession, store: str) -> DataFrame:
    """Show the models in a tracking store's registry."""
    return registry.model_summaries(_store(spark, store).registry.versions())


def show_versions(spark: SparkSession, store: str, model_name: str) -> DataFrame:
    """Show the versions of one model."""
    versions_df = _store(spark, store).registry.versions()
    return registry.rank_model_versions(versions_df, model_name).orderBy("place")


def move_version(
    spark: SparkSession, store: str, model_name: str, version: int, stage: str
) -> DataFrame:
    """Transition a model version to a stage: None, Staging, Production or Archived."""
    _store(spark, store).registry.transition(model_name, version, stage)
    return show_versions(spark, store, model_name)


def delete_version(
    spark: SparkSession, store: str, model_name: str, version: int
) -> DataFrame:
    """Delete a model version from the registry."""
    _store(spark, store).registry.delete(model_name, version)
    return show_versions(spark, store, model_name)


def locate_model(
    spark: SparkSession, store: str, model_name: str, stage: str = registry.PRODUCTION
) -> DataFrame:
    """Show the model version for a stage and its artifact path."""
    tracking_store = _store(spark, store)
    version, run_id = tracking_store.registry.resolve(model_name, stage)
    row = (version, run_id, tracking_store.artifacts(run_id).path(MODEL_FOLDER))
    return create_local_dataframe(
        spark, [row], "version bigint, run_id bigint, location string"
    )


def _not_blank(text: str) -> str:
    if not text.strip():
        raise argparse.ArgumentTypeError("must not be empty")
    return text


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add a CLI option for each command parameter after the SparkSession."""
    _, *parameters = inspect.signature(command, eval_str=True).parameters.values()
    for parameter in parameters:
        has_default = parameter.default not in (parameter.empty, None)
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            type=(
                parameter.annotation
                if parameter.annotation in (int, float)
                else _not_blank
            ),
            nargs="*" if parameter.annotation == list[str] | None else None,
            # Always require --output: an auto-generated directory is not useful from the CLI.
            required=parameter.default is parameter.empty or parameter.name == "output",
            default=argparse.SUPPRESS,
            help=f"default: {parameter.default}" if has_default else None,
        )


def build_parser(commands: Sequence[Callable] = ()) -> argparse.ArgumentParser:
    """Build a parser for the given commands, defaulting to all jobs and registry commands."""
    parser = argparse.ArgumentParser(prog="corpuslab", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    registry_commands = (
        show_models,
        show_versions,
        move_version,
        delete_version,
        locate_model,
    )
    for command in commands or (*discover_jobs().values(), *registry_commands):
        text = inspect.getdoc(command).replace("``", "")
        summary = text.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=text
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None, commands: Sequence[Callable] = ()) -> int:
    options = vars(build_parser(commands).parse_args(argv))
    command = options.pop("command")
    n_rows = options.pop("show")
    spark_conf = dict(setting.partition("=")[::2] for setting in options.pop("conf"))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("corpuslab").setLevel(logging.INFO)
    spark = build_session(options.pop("master"), spark_conf)
    try:
        command(spark, **options).show(n_rows, truncate=120)
    except (CannotSplit, RegistryError) as error:
        print(f"corpuslab: {error}", file=sys.stderr)
        return 1
    return 0
