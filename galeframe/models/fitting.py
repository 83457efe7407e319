"""Fit one gradient-boosted model per key.

Spark aggregates training rows with identical features into weighted examples, which is lossless under squared error.
Trees are grown from histograms over each key's quantile bins (see ``splits``). Keys that fit in one task compute
their bins and histograms locally, in parallel with each other; larger keys compute both across the cluster. Both
paths produce the same trees.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from galeframe.functions.names import ColumnOrName, column
from galeframe.models.binning import bin_codes, decode_thresholds, with_bin_edges
from galeframe.models.boosting import boost_locally
from galeframe.models.distributed import boost_distributed
from galeframe.models.settings import SETTING_COLUMNS, BoostSettings
from galeframe.models.splits import MODULUS
from galeframe.models.trees import TREE_SCHEMA
from galeframe.operators.categories import INDEX
from galeframe.operators.skew import Lookup, get_partition_count, task_rows
from galeframe.runtime.workspace import materialize

VALIDATES = "is_validation"

# Doubles represent 53-bit integers exactly. Leave headroom for residuals that exceed the largest label.
EXACT_BITS = 48


@dataclass(frozen=True)
class FittedModels:
    """Fitted models. ``catalog`` has one row per key with its settings and row counts; ``trees`` has one row per tree."""

    keys: list[str]
    features: list[str]
    catalog: DataFrame
    trees: DataFrame

    def save(self, folder: str) -> None:
        """Write both tables to a new folder. The catalog is written last, so a partial save cannot be loaded."""
        self.trees.write.parquet(f"{folder}/trees")
        self.catalog.withColumn("features", F.lit(self.features)).write.parquet(
            f"{folder}/catalog"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str, keys: Sequence[str]) -> Self:
        """Load the models and feature list written by ``save``."""
        catalog = spark.read.parquet(f"{folder}/catalog")
        first_row = catalog.select("features").first()
        return cls(
            list(keys),
            first_row.features if first_row else [],
            catalog,
            spark.read.parquet(f"{folder}/trees"),
        )

    def only(self, keys: Lookup) -> Self:
        """Filter the models to the given keys."""
        return replace(
            self,
            catalog=keys.join(self.catalog, "left_semi"),
            trees=keys.join(self.trees, "left_semi"),
        )

    def summary(self) -> DataFrame:
        """Return the catalog with each model's label statistics and its RMSE before and after boosting."""
        model_stats = self.trees.groupBy(*self.keys).agg(
            F.max("tree_no").alias("trees"),
            F.min_by(F.col("value")[0], "tree_no").alias("label_mean"),
            F.min_by("fit_rmse", "tree_no").alias("label_std"),
            F.max_by("fit_rmse", "tree_no").alias("train_rmse"),
            F.min_by("validation_rmse", "tree_no").alias("baseline_rmse"),
            F.max_by("validation_rmse", "tree_no").alias("validation_rmse"),
        )
        return self.catalog.join(model_stats, self.keys)


def fit_models(
    rows: DataFrame,
    settings: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
    patience: int | None = None,
) -> FittedModels:
    """Fit a model for each key that has a row in ``settings`` and labelled ``rows``.

    Features may be null. Two columns of ``rows`` are optional: ``indicator_index`` adds one-hot features, and
    ``is_validation`` marks holdout rows. ``max_bins`` is optional in ``settings``. If ``patience`` is set, training
    stops early after that many trees without an improvement in validation error. Trailing ``keys`` may be
    absent from ``rows``: models that differ only in those keys share the same examples, which are prepared once.
    """
    keys, inputs = list(keys), [f"x{i}" for i in range(len(features))]
    row_keys = keys[:1] + [key for key in keys[1:] if key in rows.columns]
    examples = materialize(
        _build_weighted_examples(rows, row_keys, dict(zip(inputs, features)), label)
    )
    catalog = Lookup(_build_catalog(examples, settings, keys, row_keys), row_keys)
    joined = catalog.join(examples, "inner")
    jobs = _build_jobs(catalog.rows, inputs)

    is_distributed = F.col("is_distributed")
    trees = _fit_locally(
        joined.filter(~is_distributed),
        jobs.filter(~is_distributed),
        keys,
        inputs,
        patience,
    )
    if not jobs.filter(is_distributed).isEmpty():
        if row_keys != keys:
            examples = Lookup(
                jobs.filter(is_distributed).select(*keys).toDF(*keys), row_keys
            ).join(examples, "inner")
        distributed_trees = _fit_distributed(
            examples, Lookup(jobs.filter(is_distributed), keys), inputs, patience
        )
        trees = trees.unionByName(distributed_trees.select(trees.columns))
    return FittedModels(keys, list(features), catalog.rows, materialize(trees))


def _build_weighted_examples(
    rows: DataFrame, keys: list[str], inputs: dict[str, str], label: str
) -> DataFrame:
    """Aggregate rows with identical inputs into ``weight``, mean ``label`` and ``scatter`` (sum of squared deviations).

    Casting features to float32 also masks run-to-run floating-point differences in sums.
    """
    is_validation = F.col(VALIDATES) if VALIDATES in rows.columns else F.lit(False)
    indicator = F.coalesce(INDEX, F.lit(-1)) if INDEX in rows.columns else F.lit(-1)
    feature_cols = [
        column(feature).cast("float").alias(name) for name, feature in inputs.items()
    ]
    projected = rows.select(
        *keys,
        is_validation.alias(VALIDATES),
        indicator.alias(INDEX),
        *feature_cols,
        label,
    )
    return projected.groupBy(*keys, VALIDATES, INDEX, *inputs).agg(
        F.count("*").alias("weight"),
        F.avg(label).alias("label"),
        (F.var_pop(label) * F.count("*")).alias("scatter"),
        F.max(F.abs(label)).alias("largest_label"),
    )


def _build_catalog(
    examples: DataFrame, settings: DataFrame, keys: list[str], row_keys: list[str]
) -> DataFrame:
    is_train = ~F.col(VALIDATES)
    weight = F.col("weight")
    fit_rows = F.sum(F.when(is_train, weight).otherwise(0))
    key_stats = examples.groupBy(*row_keys).agg(
        fit_rows.alias("fit_rows"),
        (F.sum(weight) - fit_rows).alias("validation_rows"),
        F.count("*").alias("examples"),
        (F.count("*") > task_rows(examples.sparkSession)).alias("is_distributed"),
        (F.max(F.when(is_train, F.col(INDEX))) + 1).alias("indicators"),
        F.try_divide(F.sum(F.when(is_train, weight * F.col("label"))), fit_rows).alias(
            "mean_label"
        ),
        F.max(F.when(is_train, F.col("largest_label"))).alias("largest_label"),
    )
    if "max_bins" not in settings.columns:
        settings = settings.withColumn("max_bins", F.lit(BoostSettings.max_bins))
    return settings.select(*keys, *SETTING_COLUMNS).join(
        key_stats.filter(F.col("fit_rows") > 0), row_keys
    )


def _with_targets(
    examples: DataFrame, keys: list[str], inputs: list[str], *extra_cols: ColumnOrName
) -> DataFrame:
    """Select the columns needed for boosting, plus ``extra_cols``, from examples already joined with the catalog.

    Trees are fitted to ``target``, which is computed from float32 values so that rounding noise in a mean cannot
    break ties between splits. ``draw`` is a per-example random seed that does not depend on partitioning.
    """
    label, mean_label = (
        F.col(name).cast("float").cast("double") for name in ("label", "mean_label")
    )
    return examples.select(
        *keys,
        VALIDATES,
        "weight",
        "scatter",
        *extra_cols,
        (F.col("label") - F.col("mean_label")).alias("centred"),
        (label - mean_label).alias("target"),
        (F.pmod(F.xxhash64(INDEX, *inputs), F.lit(MODULUS - 1)) + 1).alias("draw"),
    )


def _build_jobs(catalog: DataFrame, inputs: list[str]) -> DataFrame:
    """Add ``unit`` to the catalog for split finding: the smallest power of two whose multiples sum exactly."""
    max_sum = F.col("largest_label") * F.col("fit_rows") * (len(inputs) + 1)
    return catalog.withColumn(
        "unit", F.pow(F.lit(2.0), F.zeroifnull(F.ceil(F.log2(max_sum))) - EXACT_BITS)
    )


def _fit_distributed(
    examples: DataFrame, jobs: Lookup, inputs: list[str], patience: int | None
) -> DataFrame:
    """Fit trees for the few keys that are too large for a single task."""
    keys = jobs.keys
    train_examples = jobs.join(examples, "left_semi").filter(~F.col(VALIDATES))
    jobs_with_edges = Lookup(with_bin_edges(jobs, train_examples, inputs), keys)
    binned = _with_targets(
        jobs_with_edges.join(examples, "inner"),
        keys,
        inputs,
        bin_codes(inputs).alias("codes"),
    )
    boosting_jobs = jobs_with_edges.rows.withColumn(
        "is_known", F.transform("edges", F.isnotnull)
    ).drop("edges")
    return jobs_with_edges.join(
        boost_distributed(binned, boosting_jobs, keys, patience)
    ).withColumn("threshold", decode_thresholds())


def _fit_locally(
    examples: DataFrame,
    jobs: DataFrame,
    keys: list[str],
    inputs: list[str],
    patience: int | None,
) -> DataFrame:
    """Fit each key's trees within one task. Training cost is skewed across keys, so use several small tasks per core."""
    examples = _with_targets(examples, keys, inputs, INDEX, *inputs)
    schema = StructType(
        [*examples.select(*keys).schema, *StructType.fromDDL(TREE_SCHEMA)]
    ).toNullable()
    fit_fn = partial(
        _fit_one_key, inputs=inputs, schema=to_arrow_schema(schema), patience=patience
    )
    num_partitions = get_partition_count(examples.sparkSession, per_core=4)
    # Both sides share lineage. Re-alias their columns with toDF to avoid ambiguous references.
    left, right = (
        df.toDF(*df.columns).repartition(num_partitions, *keys).groupBy(*keys)
        for df in (examples, jobs)
    )
    return left.cogroup(right).applyInArrow(fit_fn, schema)


def _fit_one_key(
    examples: pa.Table,
    jobs: pa.Table,
    *,
    inputs: list[str],
    schema: pa.Schema,
    patience: int | None,
) -> pa.Table:
    (job,) = jobs.to_pylist()
    return pa.Table.from_pylist(
        [job | tree for tree in boost_locally(examples, inputs, job, patience)], schema
    )
