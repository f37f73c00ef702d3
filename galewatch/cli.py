"""Run galewatch jobs from the command line."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Iterator, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from galewatch import plans
from galewatch.plans.batch_run import run_batch
from galewatch.plans.inference import score_folder
from galewatch.plans.results import Job
from galewatch.session import build_session
from galewatch.storage.model_store import ModelStore

_FOLDER_HELP = {
    "data_dir": "folder of the input tables",
    "input_folder": "folder of CSV files",
    "header_aliases": "Parquet table that maps a vendor_header to its standard_header",
    "output": "folder for the tables, models and run log (default: a new one under spark.checkpoint.dir)",
    "model_store": "folder of the model store (default: the registry tables among the input)",
}


def promote_model(
    spark: SparkSession, model_store: str, model_name: str, version: int
) -> DataFrame:
    """Promote a stored model version to Production."""
    store = ModelStore(spark, model_store)
    store.promote(model_name, version)
    return (
        store.registry()
        .versions_of(model_name)
        .select("model_version", "stage", "run_id")
        .orderBy("model_version")
    )


def get_commands() -> dict[str, Job]:
    """Return the CLI commands by name: the batch runs, model promotion and every job in ``galewatch.plans``."""
    jobs: dict[str, Job] = {
        "run_batch": run_batch,
        "score_folder": score_folder,
        "promote_model": promote_model,
    }
    for module in pkgutil.iter_modules(plans.__path__):
        if module.name.endswith("_sql"):
            continue
        members = vars(importlib.import_module(f"{plans.__name__}.{module.name}"))
        jobs |= {
            name: member
            for name, member in members.items()
            if hasattr(member, "result_schema")
        }
    return jobs


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its parameters and settings fields as options."""
    parser = argparse.ArgumentParser(prog="galewatch", description=__doc__)
    subcommands = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in get_commands().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        command = subcommands.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        for parameter in _parameters(job):
            _add_options(command, parameter)
        command.add_argument(
            "--result",
            metavar="FOLDER",
            help="write the result as Parquet instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    options = vars(build_parser().parse_args(argv))
    job = options["job"]
    arguments = {
        param.name: _resolve_option(options, param.name, param.default)
        for param in _parameters(job)
    }
    result = job(SparkSession.getActiveSession() or build_session(), **arguments)
    if options["result"]:
        result.write.parquet(options["result"])
    else:
        result.show(truncate=40)


def _parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_options(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name = parameter.name
    if parameter.default is parameter.empty:
        command.add_argument(
            name,
            type=int if parameter.annotation == "int" else str,
            help=_FOLDER_HELP.get(name),
        )
    elif name in _FOLDER_HELP:
        command.add_argument(
            _to_cli_flag(name), metavar="FOLDER", help=_FOLDER_HELP[name]
        )
    for path, default in _flatten_defaults(name, parameter.default):
        add = partial(
            command.add_argument,
            _to_cli_flag(path),
            dest=path,
            default=default,
            help="default: %(default)s",
        )
        if isinstance(default, tuple):
            add(type=type(default[0]), nargs="+", metavar="VALUE")
        else:
            add(
                type=_instant if isinstance(default, datetime) else type(default),
                metavar="VALUE",
            )


def _flatten_defaults(path: str, default: object) -> Iterator[tuple[str, object]]:
    if is_dataclass(default):
        for field in fields(default):
            yield from _flatten_defaults(
                f"{path}.{field.name}", getattr(default, field.name)
            )
    elif isinstance(default, (int, float, datetime, tuple)) and not isinstance(
        default, bool
    ):
        yield path, default


def _resolve_option(options: dict[str, object], path: str, default: object) -> object:
    if not is_dataclass(default):
        value = options.get(path, default)
        return tuple(value) if isinstance(value, list) else value
    names = (field.name for field in fields(default))
    return replace(
        default,
        **{
            name: _resolve_option(options, f"{path}.{name}", getattr(default, name))
            for name in names
        },
    )


def _to_cli_flag(path: str) -> str:
    """``forest_settings.n_trees`` becomes ``--forest-n-trees``."""
    return "--" + path.replace("settings.", "").replace(".", "-").replace("_", "-")


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
