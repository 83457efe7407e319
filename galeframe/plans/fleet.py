"""Combined fleet inputs and validation of which plants can be forecast."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeframe.conventions import MATCH_TOLERANCE, NON_FEATURE_COLS, PLANT_COL
from galeframe.functions.numbers import finite_or_null
from galeframe.functions.times import time_literal
from galeframe.operators.projection import (
    feature_names,
    require_distinct_names,
    union_all,
)
from galeframe.operators.skew import Lookup
from galeframe.plans.features import SensorHistory
from galeframe.plans.labels import (
    has_train_months,
    match_readings,
    split_labels,
    with_matched_features,
    with_sensor_features,
)
from galeframe.runtime.concurrency import locked_cached_property, run_in_parallel
from galeframe.runtime.reporting import report_problems
from galeframe.runtime.workspace import materialize, materialize_columnar

# The meter table's row key and settlement text columns, which are also excluded from the features.
METER_METADATA_COLUMNS = ("meter_row_id", "category", "hour_label")


def is_workbook_fed() -> Column:
    """Check whether a plant's history comes from workbooks instead of the readings table."""
    return F.col("sensor_source") == "workbook"


def is_training() -> Column:
    """Check whether a label belongs to the training split."""
    return F.col("split") == "train"


class Fleet:
    """Plant settings, sensor history and conformed meter rows used to fit models.

    A plant is ready if it has valid training months, a timestamped reading and a label in those months.
    Additional numeric meter columns become features.
    """

    def __init__(
        self,
        plants: DataFrame,
        history: SensorHistory,
        meter: DataFrame,
        tolerance: timedelta | None = MATCH_TOLERANCE,
    ):
        extra_cols = feature_names(meter, {*NON_FEATURE_COLS, *METER_METADATA_COLUMNS})
        require_distinct_names(
            extra_cols, history.feature_names, "the join of meter and sensor rows"
        )
        self.plants = plants
        self.history = history
        self.tolerance = tolerance
        self.meter = (
            meter.withColumns({name: finite_or_null(name) for name in extra_cols})
            if extra_cols
            else meter
        )
        self.feature_names = [*history.feature_names, *extra_cols]

    @locked_cached_property
    def statuses(self) -> DataFrame:
        """Each plant's settings and ``status``, which is ``ok`` or the reason it is skipped."""
        reading_counts = self.history.turbines.select(PLANT_COL, "rows")
        input_counts = _with_input_counts(
            self.plants, self.meter, self.labels, dated_readings=reading_counts
        )
        return materialize(
            input_counts.withColumn(
                "status", _input_status(F.col("dated_readings") > 0)
            )
        )

    @locked_cached_property
    def ready(self) -> Lookup:
        """Settings lookup for the plants with status ``ok``."""
        return Lookup(
            self.statuses.filter(F.col("status") == "ok").drop("workbook_names"),
            [PLANT_COL],
        )

    def report_skipped(self, path: str | None = None) -> None:
        """Log each skipped plant with the reason, and write the list to ``path`` if given."""
        skipped = self.statuses.filter(F.col("status") != "ok")
        report_problems(
            "Skipped plant",
            skipped.select(PLANT_COL, F.col("status").alias("reason")),
            path,
        )

    @locked_cached_property
    def labels(self) -> DataFrame:
        """Labels and their ``split`` for the plants with valid training months."""
        return split_labels(self.meter, self.plants)

    def store_labels(self) -> None:
        """Materialize ``labels`` for reuse downstream, computing the turbine table in parallel."""
        self.labels, _ = run_in_parallel(
            self.meter.sparkSession,
            lambda: materialize_columnar(self.labels),
            lambda: self.history.turbines,
        )

    def examples(self, labels: DataFrame) -> DataFrame:
        """Join ``labels`` to the features of their matching readings, keeping only ready plants."""
        examples, ready_plants = run_in_parallel(
            labels.sparkSession,
            lambda: with_sensor_features(labels, self.history, self.tolerance),
            lambda: self.ready,
        )
        return ready_plants.join(examples, "left_semi")

    def training_examples(self) -> DataFrame:
        """Return the ``examples`` for the training split."""
        return self.examples(self.labels.filter(is_training()))

    def training_examples_and_usual_wind(self) -> tuple[DataFrame, DataFrame]:
        """Compute the training examples and wind climatology in one sorted pass over the history."""
        labels = self.labels.filter(is_training())
        matched, ready_plants = run_in_parallel(
            labels.sparkSession,
            lambda: match_readings(labels, self.history, self.tolerance),
            lambda: self.ready,
        )
        features, climatology = self.history.features_and_usual_wind(matched)
        return (
            ready_plants.join(
                with_matched_features(matched, features, self.history.feature_names),
                "left_semi",
            ),
            climatology,
        )

    def only(self, plants: DataFrame) -> "Fleet":
        """Return a fleet restricted to ``plants``, which must be a subset of ``ready.rows``."""
        selected = Lookup(plants, [PLANT_COL])
        subset = Fleet(
            selected.rows, self.history.of_plants(selected), self.meter, self.tolerance
        )
        subset.statuses, subset.ready, subset.labels = (
            selected.rows,
            selected,
            selected.join(self.labels, "left_semi"),
        )
        return subset

    def before(self, cutoff: datetime) -> "Fleet":
        """Return a point-in-time view of the fleet, with only the readings and labels before ``cutoff``."""
        history = SensorHistory(
            self.history.readings.filter(F.col("dt") < time_literal(cutoff))
        )
        meter = self.meter.filter(F.col("end_datetime") < time_literal(cutoff))
        return Fleet(self.plants, history, meter, self.tolerance)


def check_inputs(
    plants: DataFrame, readings: DataFrame, meter: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the ``status`` and input counts of every plant in any input table, without opening workbooks."""
    expected_files = plants.select(
        PLANT_COL, F.explode(F.array_distinct("workbook_names")).alias("file_name")
    )
    input_counts = _with_input_counts(
        plants,
        meter,
        split_labels(meter, plants),
        dated_readings=readings.select(PLANT_COL, F.col("dt").isNotNull().cast("long")),
        workbooks_found=expected_files.join(files, "file_name", "left_semi").select(
            PLANT_COL, F.lit(1)
        ),
    )
    sensor_input_count = F.when(is_workbook_fed(), F.col("workbooks_found")).otherwise(
        F.col("dated_readings")
    )
    status = _input_status(sensor_input_count > 0)
    return input_counts.select(
        PLANT_COL,
        status.alias("status"),
        "dated_readings",
        "workbooks_found",
        "training_rows",
    )


def _with_input_counts(
    plants: DataFrame, meter: DataFrame, labels: DataFrame, **count_dfs: DataFrame
) -> DataFrame:
    """Return the settings, ``training_rows`` and ``count_dfs`` totals of every plant in any input.

    Each DataFrame in ``count_dfs`` has a plant column and a count column. All are summed in one shuffle.
    """
    count_dfs |= {
        "listings": plants.select(PLANT_COL, F.lit(1)),
        "meter_rows": meter.select(PLANT_COL, F.lit(1)),
        "training_rows": labels.select(PLANT_COL, is_training().cast("long")),
    }
    unioned = union_all(*(df.toDF(PLANT_COL, name) for name, df in count_dfs.items()))
    counts = unioned.groupBy(PLANT_COL).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_dfs)
    )
    return counts.join(plants, PLANT_COL, "left")


def _input_status(has_sensor_data: Column) -> Column:
    missing_workbook_list = is_workbook_fed() & (
        F.zeroifnull(F.array_size("workbook_names")) == 0
    )
    return (
        F.when(F.col("listings") == 0, "unlisted")
        .when(~has_train_months(), "bad_train_months")
        .when(~has_sensor_data & missing_workbook_list, "no_workbook_list")
        .when(~has_sensor_data, "no_sensor_data")
        .when(F.col("training_rows") == 0, "no_labels")
        .otherwise("ok")
    )
