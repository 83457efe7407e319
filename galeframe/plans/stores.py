"""Incrementally updated tables. Writes are idempotent: reapplying a batch with the same ID is a no-op."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from galeframe.conventions import (
    WIND_DIRECTION_COL,
    ENERGY_COL,
    HISTORY_FEATURES,
    LAG_ROWS,
    MEASUREMENT_COLS,
    PLANT_COL,
    ROLLING_ROWS,
    WIND_SPEED_COL,
    TURBINE_COL,
)
from galeframe.functions.times import day_number, year_month
from galeframe.operators.projection import require_schema, union_all
from galeframe.operators.skew import Lookup, count_rows_per_key, lookup_join
from galeframe.operators.windows import lag_columns, rolling_columns
from galeframe.plans.climatology import CLIMATOLOGY_KEYS, with_month_and_hour
from galeframe.plans.features import (
    TURBINE_KEYS,
    filter_turbine_readings,
    filter_timestamped_readings,
    turbine_series,
)
from galeframe.plans.labels import filter_valid_labels
from galeframe.runtime.workspace import materialize
from galeframe.sinks.tables import AppendTable, KeyedTable, MonthlyTable, days_of
from galeframe.sources.feed import with_parsed_values
from galeframe.sources.tables import SCHEMAS, conform_readings

READING_KEY = (*TURBINE_KEYS, "dt")
TURBINE_DAY_KEYS = (*TURBINE_KEYS, "day")


class SensorArchive:
    """Archive of all ingested readings, partitioned by month. Readings without a timestamp go to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = MonthlyTable(
            spark, f"{folder}/readings", SCHEMAS["turbine_readings"], "dt"
        )
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", SCHEMAS["turbine_readings"]
        )

    def load(self, readings: DataFrame, batch_id: str) -> None:
        """Load a batch of complete months, overwriting the matching partitions."""
        conformed = conform_readings(
            require_schema(readings, self.table.schema, "the sensor readings")
        )
        self.quarantine.append(conformed.filter(F.col("dt").isNull()), batch_id)
        self.table.replace_months(filter_timestamped_readings(conformed), batch_id)

    def summary(self) -> DataFrame:
        """Summarize the stored readings per plant and month."""
        return (
            self.table.read()
            .groupBy(PLANT_COL, year_month("dt").alias("year_month"))
            .agg(
                F.count("*").alias("readings"),
                F.count(WIND_SPEED_COL).alias("speeds"),
                F.count_distinct(TURBINE_COL).alias("turbines"),
                F.min("dt").alias("first_dt"),
                F.max("dt").alias("last_dt"),
                F.avg(WIND_SPEED_COL).alias("mean_speed"),
            )
        )


class CurrentReadings:
    """The latest reading per turbine and timestamp, built from an initial load plus upserts from the feed."""

    SCHEMA = (
        "plant_name string, turbine_id string, dt timestamp_ntz, wind_speed_mps double, "
        "wind_direction_degree double, merge_action string, message_id bigint, received_at timestamp_ltz"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, f"{folder}/readings", self.SCHEMA, READING_KEY, time="dt"
        )
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", f"{SCHEMAS['sensor_feed']}, reason string"
        )

    def start(self, readings: DataFrame) -> None:
        """Load the initial history, deduplicated to the last row received per turbine and timestamp."""
        measurements = [
            F.max_by(name, "row_id").alias(name) for name in MEASUREMENT_COLS
        ]
        latest_readings = (
            filter_turbine_readings(readings).groupBy(*READING_KEY).agg(*measurements)
        )
        self.table.upsert(
            latest_readings.withColumn("merge_action", F.lit("kept")).to(
                self.table.schema
            ),
            "history",
        )

    def merge(self, feed: DataFrame, batch_id: str) -> None:
        """Upsert feed messages, keeping the latest per key by ``received_at`` regardless of row or batch order."""
        rejection_reason = (
            F.when(F.col(PLANT_COL).isNull(), "no_plant")
            .when(F.col(TURBINE_COL).isNull(), "no_turbine")
            .when(F.col("dt").isNull(), "bad_time")
        )
        messages = with_parsed_values(feed).withColumn("reason", rejection_reason)
        rejected = (
            messages.filter(F.col("reason").isNotNull())
            .select(*self.quarantine.schema.names)
            .distinct()
        )
        self.quarantine.append(
            rejected.join(self.quarantine.read(), "message_id", "left_anti"), batch_id
        )

        version = F.struct("received_at", "message_id")
        accepted = messages.filter(F.col("reason").isNull()).groupBy(*READING_KEY)
        latest_messages = accepted.agg(
            F.max(F.struct("received_at", "message_id", *MEASUREMENT_COLS)).alias(
                "winner"
            )
        )
        incoming = Lookup(
            latest_messages.select(*READING_KEY, "winner.*"),
            READING_KEY,
            unique_facts=True,
        )
        matched = incoming.join_few(
            self.table.read(days_of(incoming.rows, "dt")), "left_semi"
        )
        existing = matched.select(
            *READING_KEY,
            F.col("merge_action").alias("_action"),
            version.alias("_stored"),
        )
        upserts = incoming.rows.join(existing, list(READING_KEY), "left").filter(
            F.col("_stored").isNull() | (version > F.col("_stored"))
        )
        action = F.when(F.col("_action").isin("kept", "updated"), "updated").otherwise(
            "inserted"
        )
        self.table.upsert(upserts.withColumn("merge_action", action), batch_id)

    def read(self) -> DataFrame:
        """Return the current readings. ``merge_action`` records whether the feed kept, updated or inserted each row."""
        return self.table.read().drop("received_at")


class CurrentLabels:
    """The latest energy value per plant and hour, with the first reported value and the version count.

    Versions are deduplicated by row ID, so a replayed row counts once, even under a different batch ID.
    """

    VERSION_SCHEMA = "plant_name string, end_datetime timestamp_ntz, meter_row_id bigint, energy_kwh double"
    SCHEMA = f"{VERSION_SCHEMA}, first_energy_kwh double, versions bigint"
    KEY = (PLANT_COL, "end_datetime")

    def __init__(self, spark: SparkSession, folder: str):
        self.versions = AppendTable(
            spark, f"{folder}/versions", self.VERSION_SCHEMA, time="end_datetime"
        )
        self.table = KeyedTable(
            spark, f"{folder}/labels", self.SCHEMA, self.KEY, time="end_datetime"
        )

    def merge(self, meter: DataFrame, batch_id: str) -> None:
        """Upsert conformed meter rows. The latest version is determined by row ID, not batch order."""
        incoming = materialize(
            filter_valid_labels(meter).select(*self.versions.schema.names).distinct()
        )
        days = days_of(incoming, "end_datetime")
        self.versions.append(
            incoming.join(
                self.versions.read(days), ["meter_row_id", PLANT_COL], "left_anti"
            ),
            batch_id,
        )
        labels = (
            self.versions.read(days)
            .groupBy(*self.KEY)
            .agg(
                F.max("meter_row_id").alias("meter_row_id"),
                F.max_by(ENERGY_COL, "meter_row_id").alias(ENERGY_COL),
                F.min_by(ENERGY_COL, "meter_row_id").alias("first_energy_kwh"),
                F.count("*").alias("versions"),
            )
        )
        self.table.upsert(
            labels.join(
                incoming.select(*self.KEY).distinct(), list(self.KEY), "left_semi"
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.table.read()


class StoredClimatology:
    """Month-hour means stored as sums and counts, so a batch can be added without rereading older readings."""

    SCHEMA = (
        "plant_name string, month int, hour int, readings bigint, speeds bigint, speed_sum double, "
        "directions bigint, direction_sum double, new_readings bigint, delivery string"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, folder, self.SCHEMA, CLIMATOLOGY_KEYS)

    def add(self, readings: DataFrame, batch_id: str) -> None:
        """Add a batch's sums and counts to the affected month-hour buckets."""
        aggregations = {
            "readings": F.count("*"),
            "speeds": F.count(WIND_SPEED_COL),
            "speed_sum": F.sum(WIND_SPEED_COL),
            "directions": F.count(WIND_DIRECTION_COL),
            "direction_sum": F.sum(WIND_DIRECTION_COL),
            "new_readings": F.count("*"),
        }
        grouped = with_month_and_hour(filter_timestamped_readings(readings)).groupBy(
            *CLIMATOLOGY_KEYS
        )
        incoming = materialize(
            grouped.agg(*(expr.alias(name) for name, expr in aggregations.items()))
        )
        existing = (
            self.table.read()
            .drop("new_readings")
            .join(incoming, list(CLIMATOLOGY_KEYS), "left_semi")
        )
        merged = (
            union_all(existing, incoming)
            .groupBy(*CLIMATOLOGY_KEYS)
            .agg(*(F.sum(name).alias(name) for name in aggregations))
        )
        self.table.upsert(merged.withColumn("delivery", F.lit(batch_id)), batch_id)

    def read(self) -> DataFrame:
        """Return the means per plant, month and hour. ``new_readings`` counts readings from the latest batch."""
        latest_commit = self.table.log().latest
        is_latest = F.col("delivery") == F.lit(latest_commit and latest_commit.batch)
        return self.table.read().select(
            *CLIMATOLOGY_KEYS,
            "readings",
            F.when(is_latest, F.col("new_readings")).otherwise(0).alias("new_readings"),
            F.try_divide("speed_sum", "speeds").alias(WIND_SPEED_COL),
            F.try_divide("direction_sum", "directions").alias(WIND_DIRECTION_COL),
        )


class StoredSpeedHistory:
    """Lag and rolling features per reading, maintained incrementally even when readings arrive out of order."""

    SCHEMA = (
        "row_id bigint, plant_name string, turbine_id string, dt timestamp_ntz, wind_speed_mps double, "
        f"is_new boolean, {', '.join(f'{name} double' for name in HISTORY_FEATURES)}"
    )
    INPUTS = ("row_id", *READING_KEY, WIND_SPEED_COL)
    REACH = max(*LAG_ROWS, ROLLING_ROWS - 1)

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, f"{folder}/rows", self.SCHEMA, ["row_id"], time="dt"
        )
        self.daily_counts = AppendTable(
            spark,
            f"{folder}/daily_counts",
            "plant_name string, turbine_id string, day int, rows bigint",
        )

    def add(self, readings: DataFrame, batch_id: str) -> DataFrame:
        """Insert readings with new row IDs and recompute existing rows whose lookback window includes any of them.

        Returns the rows written; ``is_new`` distinguishes inserted rows from recomputed ones. An interrupted batch
        must be retried before any other batch is added.
        """

        def build_window_columns(window: WindowSpec) -> dict[str, Column]:
            is_affected = F.bool_or("is_new").over(
                window.rowsBetween(-self.REACH, Window.currentRow)
            )
            return (
                lag_columns(WIND_SPEED_COL, window)
                | rolling_columns(WIND_SPEED_COL, window)
                | {"_affected": is_affected}
            )

        last_started = self.daily_counts.log().latest
        if (
            last_started
            and last_started.batch != batch_id
            and not self.table.has_batch(last_started.batch)
        ):
            raise ValueError(
                f"The delivery {last_started.batch!r} was interrupted; add it again first"
            )
        df = filter_turbine_readings(readings).select(
            *self.INPUTS, F.lit(True).alias("is_new")
        )
        batch_counts = materialize(
            count_rows_per_key(df.withColumn("day", day_number("dt")), TURBINE_DAY_KEYS)
        )
        self.daily_counts.append(batch_counts, batch_id)
        if self.table.log().latest:
            df = union_all(
                df, self._stored_around(batch_counts).withColumn("is_new", F.lit(False))
            )
        affected = (
            turbine_series(df)
            .trailing(self.REACH, build_window_columns)
            .to_frame()
            .filter("_affected")
        )
        self.table.upsert(affected, batch_id)
        return self.table.read_batch(batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("is_new")

    def _stored_around(self, batch_days: DataFrame) -> DataFrame:
        """Read the stored rows for the turbine-days in ``batch_days`` and for days within ``REACH`` rows of them.

        The daily counts identify those days regardless of gaps in the data, so all other days are pruned.
        """
        turbines = batch_days.select(*TURBINE_KEYS).distinct()
        stored_counts = lookup_join(
            self.daily_counts.read(), turbines, TURBINE_KEYS, "left_semi"
        )
        days = union_all(
            stored_counts,
            batch_days.select(*TURBINE_DAY_KEYS, F.lit(True).alias("_delivered")),
        ).groupBy(*TURBINE_DAY_KEYS)
        days = days.agg(
            F.sum("rows").alias("rows"), F.bool_or("_delivered").alias("_delivered")
        )
        for flag_col, order in {
            "_after": F.asc("day"),
            "_before": F.desc("day"),
        }.items():
            cumulative_window = Window.partitionBy(*TURBINE_KEYS).orderBy(order)
            days = days.withColumn("_through", F.sum("rows").over(cumulative_window))
            total_at_last_batch_day = F.max(
                F.when(F.col("_delivered"), F.col("_through"))
            ).over(cumulative_window)
            days = days.withColumn(
                flag_col,
                F.col("_through") - F.col("rows") - total_at_last_batch_day
                < self.REACH,
            )
        day_lookup = Lookup(
            days.filter(F.col("_after") | F.col("_before")).select(*TURBINE_DAY_KEYS),
            TURBINE_DAY_KEYS,
        )

        def filter_required_days(df: DataFrame) -> DataFrame:
            return day_lookup.join(df.withColumn("day", day_number("dt")), "left_semi")

        required_days = days_of(day_lookup.rows, F.date_from_unix_date("day"))
        return materialize(
            self.table.read(required_days, filter_required_days).select(*self.INPUTS)
        )
