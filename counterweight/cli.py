"""Command-line interface: ``python -m counterweight <job> --data <folder> --output <folder>``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from counterweight.catalog import discover_commands
from counterweight.model import AS_OF, FLOATING_INDEX, FORWARD_FORMULAS, Model
from counterweight.operators.holiday_rules import build_standard_holidays
from counterweight.plans.run import RunSettings
from counterweight.session import build_session
from counterweight.sources import text_lines
from counterweight.sources.inputs import Inputs
from counterweight.sources.outputs import Outputs
from counterweight.sources.schemas import SCHEMAS
from counterweight.sources.versions import ConcurrentWriteError

# Job-specific options, keyed by the name of the job function's parameter.
_JOB_OPTIONS = {
    "as_of": (date.fromisoformat, "valuation date"),
    "batch_key": (str, "name of the batch in the record store"),
    "counterparty": (int, "counterparty to fetch"),
    "quantile": (float, "quantile of the exposure"),
    "count": (int, "rows to keep per group"),
    "waves": (int, "groups of counterparties that are completed one after another"),
    "deliveries": (int, "parts in which the log is merged"),
    "mirror": (
        json.loads,
        "JSON object with the format and options of a data source to append records to",
    ),
    "outside": (
        json.loads,
        "JSON object with the format, path and options of an outside table of records",
    ),
    "day": (date.fromisoformat, "day on which the wanted cells were written"),
    "scenario_table": (
        str,
        "Parquet table of short rates and spot per counterparty, path and step",
    ),
    "tolerance": (float, "allowed error per unit of gross notional"),
}
_MODEL_OPTIONS = {
    "as_of": (date.fromisoformat, "valuation date"),
    "mean_reversion": (float, "mean reversion of the short rates"),
    "rate_vol": (float, "volatility of the short rates"),
    "fx_spot": (float, "today's USD per EUR"),
    "fx_vol": (float, "volatility of the spot"),
    "forward_formula": (str, " or ".join(FORWARD_FORMULAS)),
}
_RUN_OPTIONS = {
    "n_paths": (int, "number of paths"),
    "seed": (int, "seed of the draws, if none are supplied"),
    "fixings_quoted_per": (float, "100 for fixings in percent, 1 for decimals"),
}
_RAW_INPUTS = {
    "instruments": "trade files",
    "legacy_instruments": "trade files without a counterparty field",
    "usd_curve": "date,factor file of the USD curve",
    "eur_curve": "date,factor file of the EUR curve",
    "gas_curve": "date,price file of the gas curve",
    "fixings": f"date,rate files of the {FLOATING_INDEX} index",
    "cubes": "text cubes, in a folder per counterparty",
    "grids": "their time grids, likewise",
    "draws": "Parquet table of path draws",
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options derived from the job's signature."""
    parser = argparse.ArgumentParser(
        "counterweight", description="Counterparty credit exposure on Spark."
    )
    subcommands = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in sorted(discover_commands().items()):
        summary = inspect.getdoc(job).replace("%", "%%")
        _add_options(
            subcommands.add_parser(
                name, help=summary.splitlines()[0], description=inspect.getdoc(job)
            ),
            job,
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job. If it has no ``output`` parameter, publish its result under the job's name."""
    job, provided = discover_commands()[args.job], {
        name: value for name, value in vars(args).items() if value is not None
    }
    parameters = inspect.signature(job).parameters
    job_kwargs = {name: provided[name] for name in parameters if name in provided}
    if "settings" in parameters:
        model = Model(
            **{name: provided[name] for name in _MODEL_OPTIONS if name in provided}
        )
        job_kwargs["settings"] = RunSettings(
            model, **{name: provided[name] for name in _RUN_OPTIONS if name in provided}
        )
    if "data" in parameters:
        job_kwargs["data"] = _load_inputs(spark, args, provided.get("as_of", AS_OF))
    result = job(spark, **job_kwargs)
    return (
        result
        if "output" in parameters
        else Outputs(spark, args.output).publish(args.job, result)
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the job and show the first rows of its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = build_session()
    try:
        run(spark, args).show(args.show, truncate=60)
    except (ValueError, FileNotFoundError, ConcurrentWriteError) as error:
        parser.exit(2, f"{args.job}: {error}\n")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.exit(2, f"{args.job}: {error.getMessage()}\n")
    finally:
        spark.stop()


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parameters = inspect.signature(job).parameters
    parser.add_argument("--output", required=True, help="folder of the output tables")
    parser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )
    options = {
        name: option for name, option in _JOB_OPTIONS.items() if name in parameters
    }
    if "settings" in parameters:
        options |= _MODEL_OPTIONS | _RUN_OPTIONS
    for name, (arg_type, help_text) in options.items():
        is_required = (
            name in parameters and parameters[name].default is inspect.Parameter.empty
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=arg_type,
            help=help_text,
            required=is_required,
        )
    if "data" in parameters:
        input_group = parser.add_argument_group(
            "inputs", "A location given here replaces the matching table of --data."
        )
        input_group.add_argument("--data", help="folder of the input tables")
        for name, help_text in _RAW_INPUTS.items():
            input_group.add_argument(f"--{name.replace('_', '-')}", help=help_text)


def _load_inputs(spark: SparkSession, args: argparse.Namespace, as_of: date) -> Inputs:
    dfs_by_table: dict[str, list[DataFrame]] = {name: [] for name in SCHEMAS}
    for path, layout in (
        (args.instruments, "current"),
        (args.legacy_instruments, "legacy"),
    ):
        if path:
            dfs_by_table["instrument_lines"].append(
                text_lines.instrument_lines(spark, path, layout)
            )
    for name, path in (
        ("USD", args.usd_curve),
        ("EUR", args.eur_curve),
        ("GAS", args.gas_curve),
    ):
        if path:
            curve_kind = "gas" if name == "GAS" else "discount"
            dfs_by_table["curve_lines"].append(
                text_lines.curve_lines(spark, {name: path}, as_of, curve_kind)
            )
    if args.fixings:
        dfs_by_table["fixing_lines"].append(
            text_lines.fixing_lines(spark, args.fixings, FLOATING_INDEX)
        )
    if bool(args.cubes) != bool(args.grids):
        raise ValueError("--cubes and --grids must be given together")
    if args.cubes:
        dfs_by_table["cube_lines"].append(
            text_lines.cube_lines(spark, args.cubes, args.grids, run_name="run")
        )
    if args.draws:
        dfs_by_table["path_draws"].append(
            spark.read.schema(SCHEMAS["path_draws"]).parquet(args.draws)
        )
    tables = {
        name: reduce(DataFrame.unionByName, dfs)
        for name, dfs in dfs_by_table.items()
        if dfs
    }
    inputs = Inputs(spark, args.data, tables)
    return (
        inputs
        if "holidays" in inputs
        else inputs.with_tables(holidays=build_standard_holidays(spark))
    )
