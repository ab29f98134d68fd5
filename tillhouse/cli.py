"""Run any job from the command line: ``python -m tillhouse <job> <source folder> [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime, timezone
from decimal import Decimal
from functools import partial
from importlib import import_module
from types import ModuleType, NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from tillhouse import plans
from tillhouse.session import build_session
from tillhouse.sources.formats import FORMATS

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return the jobs defined in the ``jobs`` module of each domain package and the streaming package."""
    domains = [
        f"plans.{module_info.name}"
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.ispkg
    ]
    return discover_jobs(
        *[
            import_module(f"tillhouse.{domain}.jobs")
            for domain in [*domains, "streaming"]
        ]
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions in ``modules`` whose first two parameters are ``spark`` and ``source_dir``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source_dir"]
    }


def _convert(kind: Any, value: Any) -> Any:
    """Convert a CLI option to its annotated type ``kind``. Lists, mappings and booleans are parsed as JSON."""
    if get_origin(kind) is UnionType:
        (kind,) = set(get_args(kind)) - {NoneType}
        if value in (None, ""):
            return None
    if (get_origin(kind) in (Sequence, Mapping) or kind is bool) and isinstance(
        value, str
    ):
        value = json.loads(value)
    if get_origin(kind) is Sequence:
        return [_convert(get_args(kind)[0], element) for element in value]
    if get_origin(kind) is Mapping:
        return dict(value)
    if is_dataclass(kind):
        return kind(
            **{
                name: _convert(get_type_hints(kind)[name], field_value)
                for name, field_value in value.items()
            }
        )
    if kind is datetime and value == "now":
        return datetime.now(timezone.utc)
    if kind in (date, datetime):
        return kind.fromisoformat(value)
    return Decimal(str(value)) if kind is Decimal else kind(value)


def _build_parser(offered: Mapping[str, Job], program: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run a job and print the start of its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in offered.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source_dir", help="the folder of the raw tables")
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the whole result to this new folder"
        )
        subparser.add_argument(
            "--save-as",
            choices=FORMATS,
            default="parquet",
            help="the format for --save",
        )
        type_hints = get_type_hints(job)
        for param in list(inspect.signature(job).parameters.values())[2:]:
            is_required = param.default is param.empty
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=partial(_convert, type_hints[param.name]),
                required=is_required,
                default=argparse.SUPPRESS,
                help=(
                    None
                    if is_required
                    else f"default: {param.default}".replace("%", "%%")
                ),
            )
    return parser


def main(
    argv: Sequence[str] | None = None,
    offered: Mapping[str, Job] | None = None,
    program: str = "tillhouse",
) -> None:
    options = vars(_build_parser(offered or jobs(), program).parse_args(argv))
    job = options.pop("job")
    save_dir = options.pop("save")
    file_format = FORMATS[options.pop("save_as")]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if save_dir:
        file_format.write(result_df, save_dir)
    else:
        result_df.show(truncate=40)
