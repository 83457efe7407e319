"""A pooled fleet-wide model that lets plants with little history benefit from other plants' data."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeframe.conventions import ENERGY_COL, FEATURE_COLS, PLANT_COL
from galeframe.functions.numbers import floor_at_zero
from galeframe.models.mllib import build_gbt_regressor, with_feature_vector
from galeframe.models.settings import BoostSettings
from galeframe.operators.skew import Lookup, get_partition_count
from galeframe.runtime.workspace import materialize

# Each tree takes several passes over the whole fleet's data, so use few trees and a high learning rate.
POOLED_SETTINGS = BoostSettings(
    n_estimators=12,
    learning_rate=0.4,
    max_depth=5,
    subsample=1.0,
    colsample_bytree=1.0,
    reg_lambda=0,
    reg_alpha=0,
    max_bins=64,
)


@dataclass(frozen=True)
class PooledModel:
    """Predicts energy normalized by each plant's ``peak_kwh``, so plants of different sizes are comparable.

    ``scales`` holds each plant's peak and mean training label. ``model`` is ``None`` if ``scales`` is empty.
    """

    model: GBTRegressionModel | None
    scales: Lookup

    @classmethod
    def fit(
        cls, examples: DataFrame, settings: BoostSettings = POOLED_SETTINGS
    ) -> Self:
        """Run distributed training on the examples of all plants whose maximum label is positive."""
        label_stats = examples.groupBy(PLANT_COL).agg(
            F.max(ENERGY_COL).alias("peak_kwh"), F.avg(ENERGY_COL).alias("baseline_kwh")
        )
        scales = Lookup(label_stats.filter(F.col("peak_kwh") > 0), [PLANT_COL])
        if not scales.size:
            return cls(None, scales)
        # MLlib samples bin edges per partition, so fix the partitioning and row order for reproducibility.
        repartitioned = scales.join(examples, "inner").repartition(
            get_partition_count(examples.sparkSession), "meter_row_id"
        )
        vectors = with_feature_vector(
            repartitioned.sortWithinPartitions("meter_row_id"), FEATURE_COLS
        )
        training = materialize(
            vectors.select(
                "features", (F.col(ENERGY_COL) / F.col("peak_kwh")).alias("label")
            )
        )
        return cls(build_gbt_regressor(settings).fit(training), scales)

    def save(self, folder: str) -> None:
        """Write the model and each plant's scales to a new folder."""
        if self.model is not None:
            self.model.save(f"{folder}/model")
        self.scales.rows.write.parquet(f"{folder}/scales")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        scales = Lookup(spark.read.parquet(f"{folder}/scales"), [PLANT_COL])
        return cls(
            GBTRegressionModel.load(f"{folder}/model") if scales.size else None, scales
        )

    def predict(
        self, examples: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Score examples of known plants, returning ``passthrough_cols``, the scales and a non-negative ``predicted_kwh``."""
        joined = self.scales.join(examples, "inner")
        if self.model is None:
            scored = joined.withColumn("prediction", F.lit(0.0))
        else:
            scored = self.model.transform(with_feature_vector(joined, FEATURE_COLS))
        predicted_kwh = floor_at_zero(F.col("prediction") * F.col("peak_kwh"))
        return scored.select(
            *passthrough_cols,
            "peak_kwh",
            "baseline_kwh",
            predicted_kwh.alias("predicted_kwh"),
        )
