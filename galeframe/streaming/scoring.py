"""Predict a plant's current energy yield from each live feed message."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeframe.conventions import (
    ENERGY_COL,
    FEATURE_COLS,
    HISTORY_FEATURES,
    PLANT_COL,
    WIND_SPEED_COL,
)
from galeframe.functions.numbers import floor_at_zero
from galeframe.models.fitting import FittedModels, fit_models
from galeframe.models.scoring import PREDICTION, predict
from galeframe.operators.quantiles import winsorize
from galeframe.operators.skew import Lookup
from galeframe.plans.features import with_row_level_features
from galeframe.plans.fleet import Fleet
from galeframe.runtime.workspace import materialize
from galeframe.sinks.tables import AppendTable
from galeframe.sources.feed import TEXT_COLUMNS
from galeframe.streaming.ingest import deduplicate_messages
from galeframe.streaming.job import TableJob

# Features computable from a single message. Excluding lags keeps scores independent of batch boundaries.
LIVE_FEATURES = tuple(name for name in FEATURE_COLS if name not in HISTORY_FEATURES)


def store_live_models(fleet: Fleet, folder: str) -> None:
    """Fit a model on ``LIVE_FEATURES`` for each ready plant and save the models with the plants' speed bounds."""
    training_df = fleet.training_examples()
    fleet.history.speed_bounds.rows.write.parquet(f"{folder}/speed_bounds")
    fit_models(
        training_df, fleet.ready.rows, [PLANT_COL], LIVE_FEATURES, ENERGY_COL
    ).save(folder)


class LiveScoring(TableJob):
    """Append a score for every distinct message with a valid timestamp and speed whose plant has a model."""

    def __init__(self, spark: SparkSession, folder: str, model_dir: str):
        super().__init__(spark, folder)
        schema = "message_id bigint, plant_name string, dt timestamp_ntz, wind_speed_mps double, predicted_kwh double"
        self.table = AppendTable(spark, f"{folder}/scores", schema)
        self._models = FittedModels.load(spark, model_dir, [PLANT_COL])
        self._bounds = Lookup(
            spark.read.parquet(f"{model_dir}/speed_bounds"), [PLANT_COL]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            deduplicate_messages(stream_df)
            .drop(*TEXT_COLUMNS)
            .dropna(subset=[PLANT_COL, "dt", WIND_SPEED_COL])
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        messages_df = materialize(batch_df).withColumn(
            "_measured", F.col(WIND_SPEED_COL)
        )
        features_df = with_row_level_features(
            winsorize(messages_df, WIND_SPEED_COL, self._bounds)
        )
        models = self._models.only(
            Lookup(messages_df.select(PLANT_COL).distinct(), [PLANT_COL])
        )
        scores_df = predict(
            models, features_df, ["message_id", "dt", "_measured"]
        ).withColumnRenamed("_measured", WIND_SPEED_COL)
        self.table.append(
            scores_df.withColumn("predicted_kwh", floor_at_zero(PREDICTION)), batch_id
        )
