"""Build, append to or reload a star schema, export it to a database, or run any other job."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starwright.errors import CheckFailed
from starwright.loads.growth import append_extracts
from starwright.plans.build import StarSchemaBuilder
from starwright.plans.incremental import incremental_load
from starwright.plans.inspection import measure_tables
from starwright.plans.model import Sources, StarModel
from starwright.session import start_session
from starwright.sinks.jdbc import JdbcDatabase
from starwright.sources.parquet import read_table
from starwright.storage.scratch import Scratch
from starwright.storage.warehouse import Warehouse
from starwright.wholesale.extracts import Extracts
from starwright.wholesale.files import read_source_files
from starwright.wholesale.model import WHOLESALE

JOB_PACKAGES = ("loads", "quality", "reports", "streaming", "learning")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. On a validation error, print a one-line message and return 1."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starwright").setLevel(logging.INFO)
    try:
        options.command(options)
    except CheckFailed as error:
        print(f"refused: {error}", file=sys.stderr)
        return 1
    return 0


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions requiring only (spark, source_dir), keyed by `<package>.<function>`."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"starwright.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for function_name, function in inspect.getmembers(
                module, inspect.isfunction
            ):
                if function.__module__ == module_info.name and _is_job_function(
                    function
                ):
                    jobs[f"{package_name}.{function_name}"] = function
    return jobs


def _is_job_function(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        p.name
        for p in parameters
        if p.default is p.empty and p.kind is not p.VAR_KEYWORD
    ]
    return required == ["spark", "source_dir"] and not function.__name__.startswith("_")


def _build(options: argparse.Namespace) -> None:
    spark = start_session()
    model = _load_model(options)
    warehouse = Warehouse(spark, options.target)
    with Scratch(spark) as scratch:
        sources = _sources(spark, options, scratch)
        builder = StarSchemaBuilder(
            model, sources, warehouse, options.load_time, options.strict, options.only
        )
        if options.build_id:
            builder.run_resumably(options.build_id)
        else:
            builder.run()
    _show_table_stats(model, warehouse)


def _append(options: argparse.Namespace) -> None:
    spark = start_session()
    model = _load_model(options)
    warehouse = Warehouse(spark, options.target)
    with Scratch(spark) as scratch:
        sources = _sources(spark, options, scratch)
        append_extracts(
            sources, warehouse, options.load_time, model=model, strict=options.strict
        )
    _show_table_stats(model, warehouse)


def _reload(options: argparse.Namespace) -> None:
    spark = start_session()
    model = _load_model(options)
    warehouse = Warehouse(spark, options.target)
    with (
        Scratch(spark) as scratch,
        incremental_load(
            model, warehouse, options.load_time, strict=options.strict
        ) as load,
    ):
        load.drop(options.tables)
        load.load_absent(_sources(spark, options, scratch))
    _show_table_stats(model, warehouse)


def _show_table_stats(model: StarModel, warehouse: Warehouse) -> None:
    stats = measure_tables(model, warehouse.snapshot())
    stats.select("table_name", "stored_rows", "links_unresolved").show(
        len(model.tables), False
    )


def _deliver(options: argparse.Namespace) -> None:
    spark = start_session()
    model = _load_model(options)
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    database = JdbcDatabase(spark, options.url, properties, options.connections)
    table_names = options.only or [table.name for table in model.tables]
    if options.drop:
        database.drop(table_names)
    else:
        snapshot = Warehouse(spark, options.target).snapshot()
        write_tables = database.synchronise if options.changes else database.deliver
        write_tables(model, {name: snapshot.read(name) for name in table_names})


def _run(options: argparse.Namespace) -> None:
    job = find_jobs().get(options.job)
    if job is None:
        sys.exit(f"there is no job {options.job}; `starwright jobs` lists them")
    kwargs = {"target": options.target} if options.target else {}
    try:
        inspect.signature(job).bind_partial(**kwargs)
    except TypeError:
        sys.exit(f"{options.job} stores no table; use --output to keep its result")
    result = job(start_session(), options.source, **kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in find_jobs().items():
        print(f"{name:44} {inspect.getdoc(job).splitlines()[0]}")


def _list_obsolete(options: argparse.Namespace) -> None:
    for path in Warehouse(start_session(), options.target).snapshot().obsolete_paths():
        print(path)


def _load_model(options: argparse.Namespace) -> StarModel:
    return StarModel.from_json(options.model) if options.model else WHOLESALE


def _sources(
    spark: SparkSession, options: argparse.Namespace, scratch: Scratch
) -> Sources:
    if options.files:
        name_overrides = dict(pair.split("=", 1) for pair in options.name)
        return read_source_files(
            spark, options.source, scratch, name_overrides, options.mount
        )
    if options.model:
        return partial(read_table, spark, options.source)
    return Extracts(spark, options.source).source


def _add_load_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("source", help="folder of Parquet extracts")
    parser.add_argument("target", help="warehouse folder")
    parser.add_argument(
        "--load-time",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc),
        help="time to stamp on every row (default: now, in UTC)",
    )
    parser.add_argument(
        "--strict", action="store_true", help="stop at a conflict or rejected row"
    )
    parser.add_argument(
        "--files", action="store_true", help="read SQLite and CSV files instead"
    )
    parser.add_argument(
        "--mount", help="with --files: a shared mount to copy remote databases to"
    )
    parser.add_argument(
        "--name",
        action="append",
        default=[],
        metavar="USUAL=ACTUAL",
        help="with --files: another name for a database, feed or <database>.<table>",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        return subparser

    build = add_command("build", _build, "rebuild a star schema")
    append = add_command(
        "append", _append, "add one load of new extracts to a stored star schema"
    )
    reload = add_command(
        "reload", _reload, "drop and reload some tables, and repair the links into them"
    )
    for command in (build, append, reload):
        _add_load_arguments(command)
    build.add_argument(
        "--build-id", help="publish table by table; the same id resumes the build"
    )
    reload.add_argument(
        "tables", nargs="*", help="tables to drop; absent ones are loaded anyway"
    )

    deliver = add_command(
        "deliver", _deliver, "copy a stored star schema to a relational database"
    )
    deliver.add_argument("target", help="warehouse folder")
    deliver.add_argument("url", help="JDBC address")
    deliver.add_argument(
        "--properties", type=Path, help="JSON file of connection properties"
    )
    deliver.add_argument(
        "--connections", type=int, default=8, help="parallel connections"
    )
    mode = deliver.add_mutually_exclusive_group()
    mode.add_argument(
        "--changes", action="store_true", help="send only new rows and links"
    )
    mode.add_argument(
        "--drop", action="store_true", help="only drop the tables from the database"
    )

    for command in (build, append, reload, deliver):
        command.add_argument(
            "--model", type=Path, help="JSON model (default: the wholesale star)"
        )
    for command in (build, deliver):
        command.add_argument(
            "--only", nargs="+", default=[], help="tables to take (default: all)"
        )

    run = add_command("run", _run, "run one load, audit, report, stream or model")
    run.add_argument("job", help="a name from `starwright jobs`")
    run.add_argument("source", help="folder of Parquet extracts")
    run.add_argument("--target", help="warehouse folder, for jobs that store tables")
    run.add_argument(
        "--output", help="new folder for the result (default: print its first rows)"
    )

    add_command("jobs", _list_jobs, "list the jobs that `run` accepts")

    obsolete = add_command(
        "obsolete", _list_obsolete, "list paths that no current table uses any more"
    )
    obsolete.add_argument("target", help="warehouse folder")
    return parser
