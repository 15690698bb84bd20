"""Command-line interface for running any query or job by name.

    python -m shelfwise daily_build /data/chain --year 2026 --output-dir /data/published

Subcommands and their options are generated from the function signatures in the `queries` modules.
"""

import argparse
import importlib
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from shelfwise.inventory.worklist import StaleSlice
from shelfwise.session import get_or_create_session
from shelfwise.slicing.builder import Request
from shelfwise.slicing.filters import Slice
from shelfwise.thresholds import Thresholds

Queries = dict[str, Callable[..., DataFrame]]

QUERY_PACKAGES = (
    "plans",
    "ingest",
    "sales",
    "products",
    "inventory",
    "baskets",
    "suppliers",
    "audit",
    "slicing",
    "streaming",
    "models",
)

OPTION_HELP = {
    "year": "the report year (default: %(default)s)",
    "output_dir": "where marts and reports are kept; without it they are discarded at the end of the run",
    "reuse_marts": "take the marts that an earlier run finished in the output folder",
    "live_dir": "where readers find the reports; the new set goes there only if it passes its checks",
    "selection": f"filters that must all hold, out of: {', '.join(field.name for field in fields(Slice))}",
    "files_per_batch": "the most input files to take in at a time",
}

# argparse settings for each parameter type.
OPTION_TYPES = {
    bool: {"action": "store_true"},
    int: {"type": int},
    str: {},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
}
# Deserializers for the parameter types that are passed as JSON objects.
JSON_TYPES = {
    Thresholds: lambda values: Thresholds(**values),
    Slice: lambda filters: Slice(**filters),
    Mapping[str, Slice]: lambda slices: {
        name: Slice(**filters) for name, filters in slices.items()
    },
    Mapping[str, StaleSlice]: lambda slices: {
        name: StaleSlice(**filters) for name, filters in slices.items()
    },
    Mapping[str, Request]: lambda requests: {
        name: Request(**spec | {"selection": Slice(**spec.get("selection", {}))})
        for name, spec in requests.items()
    },
    Mapping[str, str]: dict,
    Mapping[object, str]: dict,
}


def discover_queries() -> Queries:
    """Return the functions defined in every `queries` module, keyed by name."""
    queries = {}
    for package in QUERY_PACKAGES:
        module = importlib.import_module(f"shelfwise.{package}.queries")
        functions = inspect.getmembers(module, inspect.isfunction)
        queries |= {
            name: query
            for name, query in functions
            if query.__module__ == module.__name__
        }
    return queries


def main(argv: Sequence[str] | None = None, queries: Queries | None = None) -> None:
    """Run the query named in `argv` and print or save its result. `queries` defaults to `discover_queries()`."""
    options = vars(_build_parser(queries or discover_queries()).parse_args(argv))
    query = options.pop("query")
    save_path = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfwise").setLevel(logging.INFO)
    result = query(get_or_create_session(), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=60)


def _build_parser(queries: Queries) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfwise", description="Assortment analytics for a retail chain."
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for name, query in queries.items():
        description = inspect.getdoc(query)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", help="folder of the source tables")
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to a new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print without --save",
        )
        for parameter in list(inspect.signature(query).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    type_args = typing.get_args(parameter.annotation)
    base_type = type_args[0] if type(None) in type_args else parameter.annotation
    if base_type in JSON_TYPES:
        kwargs = {"type": partial(_from_json, JSON_TYPES[base_type]), "metavar": "JSON"}
    else:
        kwargs = OPTION_TYPES[base_type]
    help_text = OPTION_HELP.get(
        parameter.name, "default: %(default)s" if parameter.default else None
    )
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        default=parameter.default,
        help=help_text,
        **kwargs,
    )


def _from_json(make: Callable[[dict], object], text: str) -> object:
    try:
        return make(dict(json.loads(text)))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
