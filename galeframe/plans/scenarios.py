"""Model input for forecast hours: climatology features, replicated for each turbine used as a proxy for the farm."""

from collections.abc import Sequence
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galeframe.conventions import (
    FEATURE_COLS,
    HISTORY_FEATURES,
    FORECAST_HORIZON,
    INDICATOR_PREFIX,
    MEASUREMENT_COLS,
    PLANT_COL,
    SCENARIO_PREFIX,
    WIND_SPEED_COL,
    TURBINE_COL,
    UNKNOWN_TURBINE,
)
from galeframe.functions.numbers import floor_at_zero
from galeframe.functions.times import HOUR, day_number, from_epoch_hour, month_parity
from galeframe.operators.categories import INDEX, WIDTH
from galeframe.operators.gaps import interpolate_column, with_neighbour_columns
from galeframe.operators.projection import union_all
from galeframe.operators.resample import explode_hours
from galeframe.operators.series import Series
from galeframe.operators.skew import (
    SALT,
    salt_and_copartition,
    count_rows_per_key,
    get_partition_count_for_size,
)
from galeframe.plans.features import SensorHistory, with_row_level_features
from galeframe.runtime.concurrency import locked_cached_property, run_in_parallel
from galeframe.runtime.workspace import materialize

Horizon = tuple[datetime, datetime]

# Features that are null when a month-hour bucket has no data, excluding those that only copy the wind speed.
FILLED_FEATURES = (*MEASUREMENT_COLS, "wind_dir_sin", "wind_dir_cos", "wind_x_hour_sin")


def indicator_name() -> Column:
    """Return the name of the one-hot indicator feature for each row's turbine."""
    return F.concat(F.lit(INDICATOR_PREFIX), TURBINE_COL).alias("indicator_name")


def build_turbine_vocabulary(
    turbines: DataFrame, prefix: str = SCENARIO_PREFIX
) -> DataFrame:
    """Return the turbines from ``build_turbine_table``, flagging IDs that start with ``prefix`` as scenarios.

    A plant with no matching turbine gets a placeholder scenario, which sets no indicator.
    """
    turbines = turbines.withColumnRenamed("rows", "readings")
    turbines = turbines.withColumn("is_scenario", F.col(TURBINE_COL).startswith(prefix))
    scenario_counts = turbines.groupBy(PLANT_COL, WIDTH).agg(
        F.count_if("is_scenario").alias("readings")
    )
    placeholders = scenario_counts.filter(F.col("readings") == 0).withColumns(
        {TURBINE_COL: F.lit(UNKNOWN_TURBINE), "is_scenario": F.lit(True)}
    )
    return union_all(turbines.filter(F.col(TURBINE_COL).isNotNull()), placeholders)


def forecast_hours(
    plants: DataFrame,
    horizon: Horizon = FORECAST_HORIZON,
    extra_cols: Sequence[str] = (),
    estimated_rows: int = 0,
) -> DataFrame:
    """Generate hourly ``dt`` rows per plant for the horizon's odd months if ``forecast_months`` is ``odd``, else even.

    ``estimated_rows`` is the approximate row count after scenario expansion and determines the partition count.
    """
    repartitioned = plants.select(
        PLANT_COL, *extra_cols, "forecast_months"
    ).repartition(
        get_partition_count_for_size(plants.sparkSession, estimated_rows), PLANT_COL
    )
    return _filter_forecast_months(explode_hours(repartitioned, *horizon))


def steady_wind_features() -> dict[str, Column]:
    """Return lag and rolling features assuming constant wind speed, since only the mean is known for future hours."""
    return {name: F.col(WIND_SPEED_COL) for name in HISTORY_FEATURES} | {
        "roll_std_24h": F.lit(0.0)
    }


class Scenarios:
    """Forecast scenarios for ``plants`` that have a ``history``. ``usual_wind`` is an optional precomputed climatology."""

    def __init__(
        self,
        plants: DataFrame,
        history: SensorHistory,
        horizon: Horizon = FORECAST_HORIZON,
        prefix: str = SCENARIO_PREFIX,
        usual_wind: DataFrame | None = None,
    ):
        self._plants = plants
        self._history = history
        self._horizon = horizon
        self._prefix = prefix
        self._usual_wind = usual_wind

    @locked_cached_property
    def turbines(self) -> DataFrame:
        """Each plant's scenario turbines, numbered in turbine ID order."""
        scenario_turbines = build_turbine_vocabulary(
            self._history.turbines, self._prefix
        ).filter("is_scenario")
        plant_window = Window.partitionBy(PLANT_COL)
        scenario_cols = {
            "_scenario": F.row_number().over(plant_window.orderBy(TURBINE_COL)) - 1,
            "_scenarios": F.count("*").over(plant_window),
        }
        return materialize(
            scenario_turbines.select(PLANT_COL, TURBINE_COL, INDEX, WIDTH).withColumns(
                scenario_cols
            )
        )

    @locked_cached_property
    def _climatology(self) -> DataFrame:
        """Means of the cleaned history, as one array per plant indexed by month and hour of day."""
        means = (
            self._history.usual_wind() if self._usual_wind is None else self._usual_wind
        )
        entry = F.struct(
            _month_hour_index(F.col("month"), F.col("hour")),
            F.struct(*MEASUREMENT_COLS),
        )
        means_by_plant = means.groupBy(PLANT_COL).agg(
            F.map_from_entries(F.collect_list(entry)).alias("_cells")
        )
        indices = F.sequence(F.lit(0), F.lit(_month_hour_index(12, 23)))
        return materialize(
            means_by_plant.withColumn(
                "_cells",
                F.transform(indices, lambda index: F.try_element_at("_cells", index)),
            )
        )

    def prepare(self) -> Self:
        """Eagerly materialize the climatology and scenario turbines in parallel."""
        run_in_parallel(
            self._plants.sparkSession, lambda: self._climatology, lambda: self.turbines
        )
        return self

    def sizes(self) -> DataFrame:
        """Estimate the ``rows`` per plant after expansion, assuming half the horizon's hours per scenario."""
        num_hours = (self._horizon[1] - self._horizon[0]) // (2 * HOUR) + 1
        return self.turbines.filter(F.col("_scenario") == 0).select(
            PLANT_COL, (F.col("_scenarios") * num_hours).alias("rows")
        )

    @locked_cached_property
    def _size(self) -> int:
        return self.sizes().agg(F.sum("rows")).first()[0] or 0

    def hours(self) -> DataFrame:
        """Return each plant's forecast hours, without features."""
        return forecast_hours(
            self._plants.join(self.turbines, PLANT_COL, "left_semi"), self._horizon
        )

    def base(self) -> DataFrame:
        """Build one feature row per plant and hour, with nulls where the month-hour bucket has no history.

        The climatology is joined before the hours are generated to avoid shuffling the hourly rows.
        """
        hours = forecast_hours(
            self._plants.join(self._climatology, PLANT_COL),
            self._horizon,
            ["_cells"],
            self._size,
        )
        return _build_climatology_features(hours)

    def expand(self, hours: DataFrame, turbines: DataFrame | None = None) -> DataFrame:
        """Replicate each plant's ``hours`` once per scenario. Salting spreads plants with many turbines across tasks."""
        turbines = self.turbines if turbines is None else turbines
        turbines, replicated_hours, join_keys = salt_and_copartition(
            turbines, hours, [PLANT_COL], self.sizes()
        )
        return replicated_hours.join(turbines.hint("shuffle_hash"), join_keys).drop(
            SALT
        )

    def matrix(self, turbines: DataFrame | None = None) -> DataFrame:
        """Expand ``base`` by scenario and linearly interpolate nulls per plant, ordered by hour and scenario.

        Gaps are located before the expansion, while each plant still has at most one row per hour of the horizon.
        Pass ``turbines`` to supply the scenarios with different indicator indices.
        """
        interpolated_cols = {
            name: interpolate_column(name, copy="_scenario", copies="_scenarios")
            for name in FILLED_FEATURES
        }
        expanded = self.expand(
            self.prepare()._hours_with_neighbours(), turbines
        ).withColumns(interpolated_cols)
        return expanded.withColumns(steady_wind_features()).select(
            PLANT_COL, "dt", TURBINE_COL, INDEX, WIDTH, *FEATURE_COLS
        )

    def _hours_with_neighbours(self) -> DataFrame:
        return with_neighbour_columns(
            Series.whole(self.base(), [PLANT_COL], ["dt"]), FILLED_FEATURES
        )


class SelectedScenarios(Scenarios):
    """Scenarios restricted to the (plant, ``dt``) pairs in ``chosen`` that fall in forecast months.

    Each calendar year is a separate horizon, so an hour's features do not depend on which other hours are selected.
    """

    def __init__(
        self,
        plants: DataFrame,
        history: SensorHistory,
        chosen: DataFrame,
        usual_wind: DataFrame | None = None,
    ):
        super().__init__(plants, history, usual_wind=usual_wind)
        self._chosen = materialize(chosen.select(PLANT_COL, "dt").distinct())

    def sizes(self) -> DataFrame:
        scenario_counts = self.turbines.filter(F.col("_scenario") == 0)
        hour_counts = count_rows_per_key(self._chosen, [PLANT_COL]).join(
            scenario_counts, PLANT_COL
        )
        return hour_counts.select(
            PLANT_COL, (F.col("_scenarios") * F.col("rows")).alias("rows")
        )

    def hours(self) -> DataFrame:
        return self.base().select(PLANT_COL, "dt")

    def base(self) -> DataFrame:
        return self._whole_years().join(self._chosen, [PLANT_COL, "dt"], "left_semi")

    def _hours_with_neighbours(self) -> DataFrame:
        yearly_series = Series.whole(
            self._whole_years().withColumn("_year", F.year("dt")),
            [PLANT_COL, "_year"],
            ["dt"],
        )
        return with_neighbour_columns(yearly_series, FILLED_FEATURES).join(
            self._chosen, [PLANT_COL, "dt"], "left_semi"
        )

    def _whole_years(self) -> DataFrame:
        """Build features for all forecast hours of each year in which a plant has a selected hour."""
        years = self._chosen.select(
            PLANT_COL, F.trunc(F.col("dt").cast("date"), "year").alias("_start")
        ).distinct()
        years = years.join(
            self._plants.select(PLANT_COL, "forecast_months"), PLANT_COL
        ).join(self._climatology, PLANT_COL)
        start_hour, end_hour = (
            day_number(F.add_months("_start", months)) * 24 for months in (0, 12)
        )
        repartitioned = years.repartition(
            get_partition_count_for_size(years.sparkSession, self._size),
            PLANT_COL,
            "_start",
        )
        hours = repartitioned.withColumn(
            "dt", F.explode(F.sequence(start_hour, end_hour - 1))
        ).withColumn("dt", from_epoch_hour("dt"))
        return _build_climatology_features(_filter_forecast_months(hours))


def aggregate_farm_yield(predictions: DataFrame) -> DataFrame:
    """Aggregate the scenarios' ``predicted_kwh`` into one ``yield_kwh`` per plant and timestamp.

    Each scenario estimates the whole farm, so predictions are averaged rather than summed. Clipping at 0 happens
    after averaging so that errors around zero cancel out.
    """
    grouped = predictions.groupBy(PLANT_COL, F.col("dt").alias("end_datetime"))
    return grouped.agg(floor_at_zero(F.avg("predicted_kwh")).alias("yield_kwh"))


def _filter_forecast_months(hours: DataFrame) -> DataFrame:
    parity = F.when(F.col("forecast_months") == "odd", "odd").otherwise("even")
    return hours.filter(month_parity("dt") == parity).drop("forecast_months")


def _build_climatology_features(hours: DataFrame) -> DataFrame:
    """Build each hour's features from its plant's climatology array in ``_cells``."""
    bucket_means = F.get("_cells", _month_hour_index(F.month("dt"), F.hour("dt")))
    hourly_climatology = hours.select(
        PLANT_COL, "dt", *(bucket_means[name].alias(name) for name in MEASUREMENT_COLS)
    )
    return (
        with_row_level_features(hourly_climatology)
        .withColumns(steady_wind_features())
        .select(PLANT_COL, "dt", *FEATURE_COLS)
    )


def _month_hour_index(month: Column | int, hour: Column | int) -> Column | int:
    return (month - 1) * 24 + hour
