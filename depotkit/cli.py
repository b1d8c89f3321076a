"""CLI that exposes each entry point as a subcommand, with its keyword arguments as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass
from datetime import date, datetime, timedelta
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_json

from depotkit.catalog import ENTRY_POINTS
from depotkit.session import build_session
from depotkit.sources.delimited import write_csv

PARSERS = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: lambda minutes: timedelta(minutes=float(minutes)),
}

EntryPoints = Mapping[str, Callable[..., DataFrame]]


def build_parser(entry_points: EntryPoints = ENTRY_POINTS) -> argparse.ArgumentParser:
    """Build the argument parser, deriving each subcommand from its entry point's signature."""
    parser = argparse.ArgumentParser(
        prog="depotkit", description="Run a report, job or stream."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, entry_point in entry_points.items():
        description = inspect.getdoc(entry_point)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, source, *options = inspect.signature(entry_point).parameters.values()
        subparser.add_argument(
            "source", metavar=source.name.upper(), help="where the input lies"
        )
        for option in _flatten_settings_parameters(options):
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}", **_build_option_kwargs(option)
            )
        subparser.add_argument(
            "--save", metavar="NEW_FOLDER", help="write the returned rows there"
        )
        subparser.add_argument(
            "--format", choices=["parquet", "csv"], default="parquet"
        )
    return parser


def _flatten_settings_parameters(
    parameters: list[inspect.Parameter],
) -> list[inspect.Parameter]:
    """Return the parameters with each settings dataclass expanded into its fields."""
    return [
        option
        for parameter in parameters
        for option in (
            inspect.signature(parameter.annotation).parameters.values()
            if is_dataclass(parameter.annotation)
            else [parameter]
        )
    ]


def _build_settings_from_options(
    func: Callable[..., DataFrame], options: dict
) -> dict[str, Any]:
    for name, param_type in inspect.get_annotations(func).items():
        if is_dataclass(param_type):
            options[name] = param_type(
                **{f.name: options.pop(f.name) for f in fields(param_type)}
            )
    return options


def _build_option_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    """Build the `add_argument` keyword arguments for a parameter.

    Dates, timestamps and the output directory are required so that scheduled jobs never fall back
    to defaults for them.
    """
    param_type = parameter.annotation
    if get_origin(param_type) is UnionType:
        param_type = get_args(param_type)[0]
    if param_type in (date, datetime):
        return {
            "type": PARSERS[param_type],
            "required": True,
            "help": f"an ISO {param_type.__name__}",
        }
    if parameter.name == "output":
        return {"required": True, "help": "the store to publish to"}
    if parameter.default is parameter.empty:
        return {"type": PARSERS[param_type], "required": True}
    kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if param_type is timedelta:
        kwargs["metavar"] = "MINUTES"
    if param_type is bool:
        return {"action": argparse.BooleanOptionalAction, **kwargs}
    if get_origin(param_type):
        return {"type": PARSERS[get_args(param_type)[0]], "nargs": "+", **kwargs}
    return {"type": PARSERS[param_type], **kwargs}


def _write_result(df: DataFrame, path: str | None, file_format: str) -> None:
    if path is None:
        df.show(truncate=40)
    elif file_format == "csv":
        array_cols = [
            name for name, data_type in df.dtypes if data_type.startswith("array")
        ]
        write_csv(df.withColumns({name: to_json(name) for name in array_cols}), path)
    else:
        df.write.parquet(path)


def main(
    argv: Sequence[str] | None = None, entry_points: EntryPoints = ENTRY_POINTS
) -> None:
    """Run an entry point, then show the first rows or save the full result."""
    options = vars(build_parser(entry_points).parse_args(argv))
    command, source, path, file_format = map(
        options.pop, ("command", "source", "save", "format")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("depotkit").setLevel(logging.INFO)
    func = entry_points[command]
    result_df = func(
        build_session(), source, **_build_settings_from_options(func, options)
    )
    _write_result(result_df, path, file_format)
