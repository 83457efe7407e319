"""Feature engineering on sensor readings for the yield model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeframe.conventions import (
    CLIP_PERCENTILES,
    CUT_OUT_SPEED,
    WIND_DIRECTION_COL,
    FEATURE_COLS,
    HISTORY_FEATURES,
    MEASUREMENT_COLS,
    NON_FEATURE_COLS,
    PLANT_COL,
    WIND_SPEED_COL,
    TURBINE_COL,
    UNKNOWN_TURBINE,
)
from galeframe.functions.encodings import encode_bearing, calendar_parts
from galeframe.functions.names import column
from galeframe.functions.numbers import clamp, finite_or_null
from galeframe.functions.times import to_epoch_hour
from galeframe.operators.batches import batches_by_row_count
from galeframe.operators.categories import index_categories
from galeframe.operators.gaps import interpolate, interpolate_with_means
from galeframe.operators.projection import feature_names
from galeframe.operators.quantiles import (
    FREQUENCY,
    compute_clip_bounds,
    percentiles_of_tally,
    refine_value_counts,
    winsorize,
)
from galeframe.operators.series import Series
from galeframe.operators.skew import Lookup, count_rows_per_key, with_bloom_filter_flag
from galeframe.operators.windows import with_lags_and_rolling
from galeframe.runtime.concurrency import locked_cached_property, run_in_parallel
from galeframe.runtime.workspace import materialize, materialize_columnar

TURBINE_KEYS = (PLANT_COL, TURBINE_COL)
READING_ORDER = ("dt", "row_id")


def filter_timestamped_readings(readings: DataFrame) -> DataFrame:
    """Return readings with a non-null timestamp."""
    return readings.filter(F.col("dt").isNotNull())


def filter_turbine_readings(readings: DataFrame) -> DataFrame:
    """Return readings with a non-null timestamp and turbine id."""
    return filter_timestamped_readings(readings).filter(F.col(TURBINE_COL).isNotNull())


def is_operating_speed() -> Column:
    """Check whether the wind speed is non-negative and below the cut-out speed."""
    return (F.col(WIND_SPEED_COL) >= 0) & (F.col(WIND_SPEED_COL) < CUT_OUT_SPEED)


def turbine_series(readings: DataFrame, sizes: DataFrame | None = None) -> Series:
    """Split timestamped readings into one time series per turbine."""
    return Series.split(readings, TURBINE_KEYS, READING_ORDER, sizes=sizes)


def plant_series(readings: DataFrame, sizes: DataFrame | None = None) -> Series:
    """Build ``turbine_series`` chained by plant, so interpolation crosses turbine boundaries."""
    return Series.split(
        readings, TURBINE_KEYS, READING_ORDER, chain=[PLANT_COL], sizes=sizes
    )


def with_speed_history(
    series: Series, chosen: str | None = None, filled: Sequence[str] = ()
) -> Series:
    """Add wind speed lags and rolling statistics, which are null for readings without a turbine id."""
    has_turbine = F.col(TURBINE_COL).isNotNull()
    history_exprs = {
        name: F.when(has_turbine, F.col(name)) for name in HISTORY_FEATURES
    }
    return with_lags_and_rolling(
        series, WIND_SPEED_COL, chosen=chosen, filled=filled
    ).with_columns(history_exprs)


def speed_hour_interaction() -> dict[str, Column]:
    """Return the interaction term between wind speed and time of day."""
    return {"wind_x_hour_sin": F.col(WIND_SPEED_COL) * calendar_parts("dt")["hour_sin"]}


def bearing_features(has_direction: Column) -> dict[str, Column]:
    """Return the sine and cosine of the wind direction, or 0 for both if the source does not measure it."""
    return {
        name: F.when(has_direction, component).otherwise(0.0)
        for name, component in encode_bearing(WIND_DIRECTION_COL).items()
    }


def with_row_level_features(rows: DataFrame) -> DataFrame:
    """Add the features that depend only on a row's own timestamp, speed and direction."""
    return rows.withColumns(
        calendar_parts("dt")
        | encode_bearing(WIND_DIRECTION_COL)
        | speed_hour_interaction()
    )


def hourly_to_readings(hourly: DataFrame) -> DataFrame:
    """Convert a plant-level hourly series to the readings schema, using a placeholder turbine id."""
    return hourly.select(
        to_epoch_hour("dt").alias("row_id"),
        PLANT_COL,
        F.lit(UNKNOWN_TURBINE).alias(TURBINE_COL),
        "dt",
        *MEASUREMENT_COLS
    )


def build_turbine_table(readings: DataFrame) -> DataFrame:
    """Compute the timestamped row count (``rows``) and one-hot index per plant and turbine id, including null ids."""
    return materialize(
        index_categories(
            count_rows_per_key(filter_timestamped_readings(readings), TURBINE_KEYS),
            [PLANT_COL],
            TURBINE_COL,
        )
    )


class SensorHistory:
    """Conformed readings, with ``row_id`` unique per plant, and the derived tables shared by several steps.

    Any additional numeric column becomes a feature. If ``exact_bounds`` is false, speeds are clipped to
    approximate percentiles. Small intermediate tables are computed lazily and cached.
    """

    def __init__(self, readings: DataFrame, exact_bounds: bool = True):
        self.extra_features = feature_names(
            readings, {*NON_FEATURE_COLS, *FEATURE_COLS, "row_id"}
        )
        extra_cols = [finite_or_null(name).alias(name) for name in self.extra_features]
        self.readings = readings.select(
            "row_id", *TURBINE_KEYS, "dt", *MEASUREMENT_COLS, *extra_cols
        )
        self._exact_bounds = exact_bounds

    @property
    def feature_names(self) -> list[str]:
        return [*FEATURE_COLS, *self.extra_features]

    @locked_cached_property
    def turbines(self) -> DataFrame:
        """Row count and one-hot index per turbine; see ``build_turbine_table``."""
        if not self._exact_bounds:
            return build_turbine_table(self.readings)
        row_counts = self._tallies.filter(
            F.col("_is_turbine") & (F.col("rows") > 0)
        ).select(*TURBINE_KEYS, "rows")
        return materialize(index_categories(row_counts, [PLANT_COL], TURBINE_COL))

    @locked_cached_property
    def speed_bounds(self) -> Lookup:
        """Speed clipping bounds per plant, computed from all readings, including those without a timestamp."""
        if not self._exact_bounds:
            return compute_clip_bounds(
                self.readings, [PLANT_COL], WIND_SPEED_COL, exact=False
            )
        coarse_counts = self._tallies.filter(~F.col("_is_turbine")).select(
            PLANT_COL, WIND_SPEED_COL, FREQUENCY
        )
        speed_counts = refine_value_counts(
            coarse_counts,
            self.readings,
            [PLANT_COL],
            WIND_SPEED_COL,
            _round_and_clip_speed,
        )
        return Lookup(
            percentiles_of_tally(speed_counts, [PLANT_COL], WIND_SPEED_COL).select(
                PLANT_COL, *CLIP_PERCENTILES
            ),
            [PLANT_COL],
        )

    @locked_cached_property
    def _tallies(self) -> DataFrame:
        """Timestamped row counts per turbine and a histogram of rounded speeds per plant, computed in one scan."""
        rounded = self.readings.withColumn(
            WIND_SPEED_COL, _round_and_clip_speed(WIND_SPEED_COL)
        )
        groups = rounded.groupingSets(
            [TURBINE_KEYS, [PLANT_COL, WIND_SPEED_COL]], *TURBINE_KEYS, WIND_SPEED_COL
        )
        counts = F.count("dt").alias("rows"), F.count(WIND_SPEED_COL).alias(FREQUENCY)
        return materialize(
            groups.agg((F.grouping(WIND_SPEED_COL) == 1).alias("_is_turbine"), *counts)
        )

    def prepare(self) -> None:
        """Eagerly compute ``turbines`` and ``speed_bounds`` in parallel."""
        run_in_parallel(
            self.readings.sparkSession, lambda: self.turbines, lambda: self.speed_bounds
        )

    def of_plants(self, plants: Lookup) -> "SensorHistory":
        """Filter the history to ``plants`` in one scan, reusing the tables computed for all plants."""
        subset = SensorHistory(
            materialize_columnar(plants.join(self.readings, "left_semi"))
        )
        subset.turbines, subset.speed_bounds = (
            plants.join(self.turbines, "left_semi"),
            self.speed_bounds,
        )
        return subset

    def usual_wind(self) -> DataFrame:
        """Compute the mean speed and direction per plant, ``month`` and ``hour``, after clipping and interpolation."""
        filled = interpolate(
            plant_series(self._clipped().drop(*self.extra_features), self.turbines),
            MEASUREMENT_COLS,
        )
        groups = filled.withColumns(_month_and_hour()).groupBy(
            PLANT_COL, *_month_and_hour()
        )
        return groups.agg(*(F.avg(name).alias(name) for name in MEASUREMENT_COLS))

    def features(self, reading_keys: DataFrame | None = None) -> DataFrame:
        """Build one feature row per timestamped reading, optionally limited to the plant and row ids in ``reading_keys``.

        Order matters: speeds are clipped, then features are derived, then each column is interpolated
        independently. A row's feature values do not depend on ``reading_keys``.
        """
        if reading_keys is None:
            return self._finished(
                interpolate(*self._unfilled(self._clipped()), single_pass=True)
            )
        return self._wanted_features(self._marked(reading_keys))

    def features_to_join(self, reading_keys: DataFrame) -> DataFrame:
        """Build ``features`` for ``reading_keys`` plus Bloom filter false positives, avoiding a join with the full history."""
        keys = reading_keys.select("row_id", PLANT_COL).dropna()
        return self._wanted_features(
            with_bloom_filter_flag(
                self._clipped(), "_wanted", keys, keys.columns, keys.count()
            )
        )

    def features_and_usual_wind(
        self, reading_keys: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Compute ``features`` and ``usual_wind`` with a single shuffle and sort of the history."""
        series, nullable_cols = self._unfilled(self._marked(reading_keys))
        filled, means = interpolate_with_means(
            series, nullable_cols, F.col("_wanted"), MEASUREMENT_COLS, _month_and_hour()
        )
        return self._finished(filled), means

    def _clipped(self) -> DataFrame:
        self.prepare()
        return winsorize(
            filter_timestamped_readings(self.readings),
            WIND_SPEED_COL,
            self.speed_bounds,
        )

    def _marked(self, reading_keys: DataFrame) -> DataFrame:
        flags = (
            reading_keys.select(PLANT_COL, "row_id", F.lit(True).alias("_wanted"))
            .dropna()
            .distinct()
        )
        return Lookup(flags, ["row_id", PLANT_COL], unique_facts=True).join_few(
            self._clipped()
        )

    def _wanted_features(self, flagged: DataFrame) -> DataFrame:
        series, nullable_cols = self._unfilled(flagged, chosen="_wanted")
        with batches_by_row_count(flagged.sparkSession):
            return self._finished(
                interpolate(series, nullable_cols, only=F.col("_wanted"))
            )

    def _unfilled(
        self, clipped: DataFrame, chosen: str | None = None
    ) -> tuple[Series, list[str]]:
        """Return the feature series and the columns to interpolate. ``chosen`` names a flag column used to prune rows."""
        bearing = encode_bearing(WIND_DIRECTION_COL)
        interaction = speed_hour_interaction()
        series = with_speed_history(
            plant_series(clipped, self.turbines),
            chosen,
            [*MEASUREMENT_COLS, *self.extra_features],
        )
        series = series.with_derived(WIND_DIRECTION_COL, bearing).with_derived(
            WIND_SPEED_COL, interaction
        )
        return series, [
            *MEASUREMENT_COLS,
            *HISTORY_FEATURES,
            *bearing,
            *interaction,
            *self.extra_features,
        ]

    def _finished(self, filled: DataFrame) -> DataFrame:
        output_cols = [
            "row_id",
            *TURBINE_KEYS,
            "dt",
            "month",
            "hour",
            "dayofweek",
            *self.feature_names,
        ]
        return filled.withColumns(calendar_parts("dt")).select(
            *map(column, output_cols)
        )


def _round_and_clip_speed(name: str) -> Column:
    """Round the speed to the nearest integer and clip it between 0 and the cut-out speed."""
    return clamp(F.rint(name), F.lit(0.0), F.lit(CUT_OUT_SPEED))


def _month_and_hour() -> dict[str, Column]:
    return {"month": F.month("dt"), "hour": F.hour("dt")}
