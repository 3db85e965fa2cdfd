"""Run any query from the command line: ``python -m newsloom <query> --data <folder> [--output <folder>]``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterator, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from newsloom.queries import (
    classification,
    clustering,
    corpus,
    embedding,
    evaluation,
    features,
    ingest,
    streams,
    text,
    workflows,
)
from newsloom.session import build_session
from newsloom.sources.store import Store

_MODULES = (
    ingest,
    corpus,
    text,
    embedding,
    features,
    classification,
    clustering,
    evaluation,
    streams,
    workflows,
)
_SCALARS = {
    annotation: scalar_type
    for scalar_type in (int, float, str)
    for annotation in (scalar_type, scalar_type | None)
}


def discover_queries(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _get_query_options(query: Callable) -> Iterator[inspect.Parameter]:
    """Yield a query's optional parameters, excluding ``output_dir``."""
    for parameter in inspect.signature(query).parameters.values():
        if parameter.default is not parameter.empty and parameter.name != "output_dir":
            yield parameter


def _imported(name: str) -> object:
    """Import the object referenced by ``module:name``. Classes are instantiated with no arguments."""
    try:
        obj = pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return obj() if inspect.isclass(obj) else obj


def _build_parser(queries: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="newsloom", description="Run a query on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="query")
    for name, query in queries.items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("--data", required=True, help="folder of input tables")
        subparser.add_argument(
            "--output",
            help="store that receives the result and whatever else the query publishes",
        )
        for option in _get_query_options(query):
            flag = "--" + option.name.replace("_", "-")
            if option.annotation in _SCALARS:
                subparser.add_argument(
                    flag, type=_SCALARS[option.annotation], default=option.default
                )
            else:
                subparser.add_argument(
                    flag, type=_imported, default=option.default, metavar="MODULE:NAME"
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run a query, publish the result if ``--output`` is set, and show the first rows."""
    queries = discover_queries(modules)
    args = _build_parser(queries).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("newsloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()

    query = queries[args.name]
    options = {
        option.name: getattr(args, option.name) for option in _get_query_options(query)
    }
    if "output_dir" in inspect.signature(query).parameters:
        options["output_dir"] = args.output
    result_df = query(spark, args.data, **options)
    if args.output:
        result_df = (
            Store(spark, args.output)
            .publish(f"results/{args.name}", {"rows": result_df})
            .table("rows")
        )
    result_df.show(truncate=80)


if __name__ == "__main__":
    main()
