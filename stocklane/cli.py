"""Command-line interface: ``python -m stocklane <command> --help``.

Every public function in the plan modules is exposed as a subcommand, with its parameters as options.
Exit codes: 0 for success, 1 for a failed audit, 2 for invalid input or arguments.
"""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stocklane.errors import InputError
from stocklane.operators.audit.findings import has_passed
from stocklane.operators.marts.scorecard import COUNT_MODES
from stocklane.plans import discover_plans
from stocklane.session import build_session
from stocklane.sources.outputs import FORMATS, OutputFolder
from stocklane.sources.storage import PathLike

logger = logging.getLogger(__name__)

Plans = Mapping[str, Callable[..., DataFrame]]

# argparse settings by parameter type annotation. A dataclass expands to one option per field.
_OPTION_TYPES = {
    PathLike: {},
    PathLike | None: {},
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat},
    Sequence[date]: {"type": date.fromisoformat, "nargs": "*"},
}
_OPTION_CHOICES = {"output_format": FORMATS, "count_mode": COUNT_MODES}

# Required on the CLI: the Python API defaults these to scratch space, where a command's output would be unusable.
_OUTPUT_DIR_OPTIONS = {
    "output_dir",
    "diagnostics_dir",
    "store_dir",
    "summary_dir",
    "model_dir",
}

_AUDIT_CHECKS: dict[str, Callable[[DataFrame], bool]] = {
    "qa_report": has_passed,
    "warehouse_refresh": lambda outputs_df: outputs_df.filter(
        "NOT audit_passed"
    ).isEmpty(),
}


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    plans: Plans | None = None,
) -> int:
    """Run one command and return its exit code."""
    options = vars(build_parser(plans).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stocklane").setLevel(logging.INFO)

    plan = options["plan"]
    spark = spark or build_session()
    try:
        result_df = plan(spark, **_build_arguments(plan, options))
        if options.get("save_to"):
            result_df = OutputFolder(
                spark, options["save_to"], options["save_as"]
            ).write(plan.__name__, result_df)
    except InputError as error:
        logger.error("%s", error)
        return 2
    result_df.show(truncate=40)
    return (
        1
        if plan.__name__ in _AUDIT_CHECKS
        and not _AUDIT_CHECKS[plan.__name__](result_df)
        else 0
    )


def build_parser(plans: Plans | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per plan, defaulting to the warehouse jobs and queries."""
    parser = argparse.ArgumentParser(
        "stocklane", description="Stock, purchasing and distribution analytics."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for name, plan in (plans or discover_plans()).items():
        description = inspect.getdoc(plan).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(plan=plan)
        _add_options(subparser, plan)
    return parser


def _add_options(
    subparser: argparse.ArgumentParser, plan: Callable[..., DataFrame]
) -> None:
    parameters = {}
    for name, parameter in _get_parameters(plan).items():
        is_dataclass = dataclasses.is_dataclass(parameter.annotation)
        parameters |= (
            _get_parameters(parameter.annotation) if is_dataclass else {name: parameter}
        )

    # Only the full refresh writes to its marts directory; for other commands it is an input.
    output_options = _OUTPUT_DIR_OPTIONS | (
        {"marts_dir"} if "diagnostics_dir" in parameters else set()
    )
    for name, parameter in parameters.items():
        settings = dict(_OPTION_TYPES[parameter.annotation])
        if name in _OPTION_CHOICES:
            settings["choices"] = _OPTION_CHOICES[name]
        if parameter.default is parameter.empty or name in output_options:
            settings["required"] = True
        elif parameter.default is not None:
            settings |= {"default": parameter.default, "help": "default: %(default)s"}
        subparser.add_argument("--" + name.replace("_", "-"), **settings)

    if not parameters.keys() & {"output_dir", "output_format"}:
        subparser.add_argument(
            "--output-dir",
            dest="save_to",
            metavar="OUTPUT_DIR",
            help="save the result here",
        )
        subparser.add_argument(
            "--output-format", dest="save_as", choices=FORMATS, default=FORMATS[0]
        )


def _build_arguments(
    func: Callable, options: Mapping[str, object]
) -> dict[str, object]:
    kwargs = {}
    for name, parameter in _get_parameters(func).items():
        type_ = parameter.annotation
        kwargs[name] = (
            type_(**_build_arguments(type_, options))
            if dataclasses.is_dataclass(type_)
            else options[name]
        )
    return kwargs


def _get_parameters(func: Callable) -> dict[str, inspect.Parameter]:
    return {
        name: param
        for name, param in inspect.signature(func).parameters.items()
        if name != "spark"
    }
