"""Forecast the hourly yield of wind farms."""

import argparse
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from galeframe.conventions import FORECAST_HORIZON, MATCH_TOLERANCE
from galeframe.functions.times import PARITIES
from galeframe.models.settings import BoostSettings
from galeframe.plans.channels import run_file_forecast
from galeframe.plans.forecast import RESULT_NAME, load_fleet, run_fleet_forecast
from galeframe.plans.plant_jobs import PlantJob, parse_manifest, run_plant_forecasts
from galeframe.plans.resume import ResumableForecast
from galeframe.queries.labels import plant_input_check
from galeframe.runtime.reporting import report_problems
from galeframe.runtime.session import build_session
from galeframe.runtime.workspace import materialize


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a check finds problems, 2 for invalid input."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    horizon_start, horizon_end = getattr(options, "horizon", FORECAST_HORIZON)
    if horizon_end < horizon_start:
        parser.error("the horizon ends before it starts")
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        return options.run(build_session(), options)
    except (ValueError, AnalysisException) as error:
        print(f"{parser.prog}: error: {error}", file=sys.stderr)
        return 2


def _run_check(spark: SparkSession, options: argparse.Namespace) -> int:
    problems_df = materialize(
        plant_input_check(spark, options.data_dir).filter(F.col("status") != "ok")
    )
    report_problems("Cannot be forecast", problems_df, options.report_dir)
    return 0 if problems_df.isEmpty() else 1


def _run_fleet(spark: SparkSession, options: argparse.Namespace) -> int:
    load_kwargs = {
        "report_dir": options.report_dir,
        "cutoff": options.cutoff,
        "tolerance": options.tolerance,
    }
    if options.resumable:
        fleet = load_fleet(spark, options.data_dir, **load_kwargs)
        job = ResumableForecast(spark, options.output_dir)
        job.run(fleet, options.horizon, plants_per_batch=options.plants_per_batch)
    else:
        run_fleet_forecast(
            spark, options.data_dir, options.output_dir, options.horizon, **load_kwargs
        )
    print(f"{options.output_dir}/{RESULT_NAME}")
    return 0


def _run_files(spark: SparkSession, options: argparse.Namespace) -> int:
    dirs = options.data_dir, options.output_dir
    run_file_forecast(
        spark, *dirs, options.horizon, options.report_dir, options.tolerance
    )
    print(f"{options.output_dir}/{RESULT_NAME}")
    return 0


def _plants(spark: SparkSession, options: argparse.Namespace) -> int:
    print(
        run_plant_forecasts(
            spark,
            options.manifest,
            options.output_dir,
            options.horizon,
            options.tolerance,
        )
    )
    return 0


def _run_plant(spark: SparkSession, options: argparse.Namespace) -> int:
    job_params = vars(options) | {"settings": BoostSettings.from_row(vars(options))}
    job = PlantJob(**{field.name: job_params[field.name] for field in fields(PlantJob)})
    print(
        run_plant_forecasts(
            spark, [job], options.output_dir, options.horizon, options.tolerance
        )
    )
    return 0


def _load_manifest(path: str) -> list[PlantJob]:
    try:
        return parse_manifest(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_local_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    if parsed.tzinfo is not None:
        raise argparse.ArgumentTypeError(
            f"give {text} as local wall-clock time, without a zone"
        )
    return parsed


def _parse_minutes(text: str) -> timedelta | None:
    return None if text == "none" else timedelta(minutes=float(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="galeframe", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    check = subparsers.add_parser(
        "check", help="list the plants that cannot be forecast; exit with 1 if any"
    )
    fleet = subparsers.add_parser(
        "fleet", help="forecast every plant of an input folder"
    )
    files = subparsers.add_parser(
        "files", help="forecast every plant of an input folder from its logger files"
    )
    plants = subparsers.add_parser(
        "plants", help="forecast the plants of a manifest from their own files"
    )
    plant = subparsers.add_parser("plant", help="forecast one plant from its own files")
    for command, handler in (
        (check, _run_check),
        (fleet, _run_fleet),
        (files, _run_files),
        (plants, _plants),
        (plant, _run_plant),
    ):
        command.set_defaults(run=handler)

    plants.add_argument(
        "manifest",
        type=_load_manifest,
        help="a TOML file with one [[plant]] table per plant",
    )
    plant.add_argument("name", help="the plant's name")
    for command in (check, fleet, files):
        command.add_argument("data_dir", help="the folder of input tables")
        command.add_argument(
            "--report-dir",
            help="a new folder in which to keep what was skipped, and why",
        )
    for command in (fleet, files, plants, plant):
        command.add_argument("output_dir", help=f"the folder for {RESULT_NAME}")
        command.add_argument(
            "--horizon",
            nargs=2,
            type=_parse_local_datetime,
            default=FORECAST_HORIZON,
            metavar=("FIRST", "LAST"),
        )
        command.add_argument(
            "--tolerance",
            type=_parse_minutes,
            default=MATCH_TOLERANCE,
            help="a reading's greatest age in minutes, or none",
        )

    fleet.add_argument(
        "--cutoff",
        type=_parse_local_datetime,
        help="use only readings and labels from before this time",
    )
    fleet.add_argument(
        "--resumable",
        action="store_true",
        help="keep finished plants, and skip them next time",
    )
    fleet.add_argument(
        "--plants-per-batch",
        type=int,
        help="how many plants a resumable run stores at a time",
    )

    plant.add_argument(
        "--meter", required=True, help="a Parquet table of metered energy"
    )
    source_group = plant.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--sensors", help="a Parquet table of readings")
    source_group.add_argument(
        "--workbooks",
        nargs="+",
        default=(),
        help="vendor .xlsx files, or folders of them",
    )
    plant.add_argument(
        "--train-months", choices=PARITIES, default=PlantJob.train_months
    )
    plant.add_argument(
        "--forecast-months", choices=PARITIES, default=PlantJob.forecast_months
    )
    for setting in fields(BoostSettings):
        plant.add_argument(
            f"--{setting.name.replace('_', '-')}",
            type=setting.type,
            default=setting.default,
        )
    return parser
