"""MLlib gradient-boosted trees for training a single global model across all keys."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeframe.functions.names import column
from galeframe.models.settings import SEED, BoostSettings

# MLlib rejects missing values. This sentinel is below every split threshold, so missing values always go left.
MISSING_SENTINEL = -1e30


def with_feature_vector(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Assemble the numeric ``feature_cols`` into an MLlib ``features`` vector, filling nulls with a sentinel."""
    filled_cols = (
        F.coalesce(column(name), F.lit(MISSING_SENTINEL)) for name in feature_cols
    )
    return df.withColumn("features", array_to_vector(F.array(*filled_cols)))


def build_gbt_regressor(settings: BoostSettings) -> GBTRegressor:
    """Build the closest MLlib estimator. It has no leaf regularization and fits twice the residual, so halve the step size."""
    return GBTRegressor(
        maxIter=settings.n_estimators,
        stepSize=settings.learning_rate / 2,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_child_weight,
        subsamplingRate=settings.subsample,
        featureSubsetStrategy=str(float(settings.colsample_bytree)),
        maxBins=settings.max_bins,
        seed=SEED,
    )
