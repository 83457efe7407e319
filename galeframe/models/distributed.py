"""Distributed boosting for keys too large for one task. Spark aggregates histograms for all keys, level by level.

The trees match those from ``boost_locally``: the split rule and random sampling are the same, and residuals are
rounded to multiples of the job's ``unit``, so their sums are exact in any order.
"""

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeframe.models.binning import MISSING_BIN
from galeframe.models.splits import (
    Histogram,
    sample_features,
    get_histogram_features,
    subsample_weight,
    split_leaves,
)
from galeframe.models.trees import LEAF, Tree
from galeframe.operators.skew import Lookup
from galeframe.runtime.files import escape_glob_path
from galeframe.runtime.workspace import materialize, new_scratch_path

HISTOGRAM_KEY_COLS = ("node", "line", "code")


def boost_distributed(
    examples: DataFrame, jobs: DataFrame, keys: list[str], patience: int | None
) -> DataFrame:
    """Train all ``jobs`` on their binned examples and return the trees, backed by the shared scratch directory."""
    spark = jobs.sparkSession
    trees_path = new_scratch_path(jobs.sparkSession, "trees")
    examples = materialize(examples.withColumn("boosted", F.lit(0.0)))
    jobs = jobs.withColumn(
        "best", F.lit(None).cast("struct<validation_rmse: double, tree_no: int>")
    )
    trees = jobs.withColumns(_single_leaf_tree(F.col("mean_label"), F.col("fit_rows")))
    for tree_no in count():
        if tree_no:
            new_trees, depth = _grow_trees(examples, jobs, keys, tree_no)
            prediction = F.col("boosted") + F.get("value", _leaf_index(depth))
            updated = new_trees.join(examples, "inner").withColumn(
                "boosted", prediction
            )
            trees = new_trees.rows
            examples = materialize(updated.select(examples.columns))
        evaluated_trees = materialize(
            _with_error_metrics(trees, examples, keys).withColumn(
                "tree_no", F.lit(tree_no)
            )
        )
        evaluated_trees.write.parquet(trees_path, mode="append")
        jobs = _filter_active_jobs(evaluated_trees, patience).select(jobs.columns)
        if jobs.isEmpty():
            return spark.read.parquet(escape_glob_path(trees_path))


def _grow_trees(
    examples: DataFrame, jobs: DataFrame, keys: list[str], tree_no: int
) -> tuple[Lookup, int]:
    """Grow one tree per job. Return the jobs with their new trees, and the maximum depth reached."""
    trees = Lookup(
        jobs.withColumns(
            _single_leaf_tree(F.lit(0), F.lit(0)) | {"is_growing": F.lit(True)}
        ),
        keys,
    )
    row_count = F.floor(
        subsample_weight(F.col("weight"), F.col("draw"), F.col("subsample"), tree_no)
    )
    residual = F.rint((F.col("target") - F.col("boosted")) / F.col("unit")) * F.col(
        "unit"
    )
    for depth in count(1):
        sampled = trees.join(examples, "inner").filter(
            F.col("is_growing") & ~F.col("is_validation") & (row_count > 0)
        )
        with_nodes = sampled.withColumns(
            {"node": _leaf_index(depth - 1), "rows": row_count, "each": residual}
        )
        cells = with_nodes.select(
            "*", F.posexplode("codes").alias("line", "code")
        ).groupBy(*keys, *HISTOGRAM_KEY_COLS)
        histograms = cells.agg(
            F.sum(F.col("each") * F.col("rows")).alias("residuals"),
            F.sum("rows").alias("rows"),
        )
        split_fn = partial(_split_level, tree_no=tree_no, depth=depth)
        cogrouped = (
            histograms.toDF(*histograms.columns)
            .groupBy(*keys)
            .cogroup(trees.rows.groupBy(*keys))
        )
        trees = Lookup(cogrouped.applyInArrow(split_fn, trees.rows.schema), keys)
        if trees.rows.filter("is_growing").isEmpty():
            return trees, depth


def _split_level(
    cells: pa.Table, jobs: pa.Table, *, tree_no: int, depth: int
) -> pa.Table:
    (job,), cells = jobs.to_pylist(), cells.sort_by(
        [(name, "ascending") for name in HISTOGRAM_KEY_COLS]
    )
    tree = Tree(*(np.array(job[name]) for name in Tree._fields))
    sampled_features = sample_features(job, tree_no)
    updated_tree = split_leaves(
        tree,
        _build_histogram(cells, get_histogram_features(sampled_features, job)),
        sampled_features,
        job,
    )
    is_growing = len(updated_tree.value) > len(tree.value) and depth < job["max_depth"]
    return pa.Table.from_pylist(
        [job | updated_tree._asdict() | {"is_growing": is_growing}], jobs.schema
    )


def _build_histogram(cells: pa.Table, features: np.ndarray) -> Histogram:
    """Build the histogram for the given ``features`` from one key's sorted cells."""
    cells = cells.filter(np.isin(cells["line"].to_numpy(), features))
    node, feature, code, residuals, row_counts = (
        cells[name].to_numpy() for name in (*HISTOGRAM_KEY_COLS, "residuals", "rows")
    )
    (nodes, node_indices), num_bins = (
        np.unique(node, return_inverse=True),
        int(code.max(initial=0)) + 1,
    )
    histogram_offsets = np.arange(len(nodes) * len(features) + 1) * num_bins
    cell_indices = (
        histogram_offsets[node_indices * len(features) + features.searchsorted(feature)]
        + code
    )
    return Histogram(
        nodes, features, histogram_offsets, cell_indices, residuals + 1j * row_counts
    )


def _leaf_index(depth: int) -> Column:
    """Return the index of the leaf that an example's ``codes`` reach in a tree no deeper than ``depth``."""
    return F.expr(f"""
        aggregate(array_repeat(size(codes) - 1, {depth}), 0, (node, inputs) -> case
            when feature[node] = {LEAF} then node
            when case
                when feature[node] >= inputs then codes[inputs] = feature[node] - inputs + 1
                when codes[feature[node]] = {MISSING_BIN} then not missing_left[node]
                else codes[feature[node]] > threshold[node]
            end then right_child[node]
            else left_child[node]
        end)
    """)


def _single_leaf_tree(value: Column, cover: Column) -> dict[str, Column]:
    constants = {
        "feature": LEAF,
        "threshold": 0.0,
        "missing_left": False,
        "left_child": LEAF,
        "right_child": LEAF,
    }
    fields = constants | {
        "value": value.cast("double"),
        "gain": 0.0,
        "cover": cover.cast("double"),
    }
    return {name: F.array(F.lit(field_value)) for name, field_value in fields.items()}


def _with_error_metrics(
    trees: DataFrame, examples: DataFrame, keys: list[str]
) -> DataFrame:
    is_validation = F.col("is_validation")
    error = F.col("centred") - F.col("boosted")
    squared_error = F.col("weight") * error * error + F.col("scatter")
    error_sums = examples.groupBy(*keys).agg(
        F.sum(F.when(~is_validation, squared_error)).alias("fit_rmse"),
        F.sum(F.when(is_validation, squared_error)).alias("validation_rmse"),
    )
    metrics = {
        f"{split}_rmse": F.sqrt(F.try_divide(f"{split}_rmse", f"{split}_rows"))
        for split in ("fit", "validation")
    }
    return trees.join(error_sums, keys).withColumns(metrics)


def _filter_active_jobs(trees: DataFrame, patience: int | None) -> DataFrame:
    """Return the jobs that need another tree, with ``best`` set to the lowest validation RMSE and its tree number."""
    tree_no = F.col("tree_no")
    latest = F.when(
        (tree_no > 0) & (F.col("validation_rows") > 0),
        F.struct("validation_rmse", "tree_no"),
    )
    jobs = trees.withColumn("best", F.least("best", latest)).filter(
        tree_no < F.col("n_estimators")
    )
    return (
        jobs.filter(
            F.col("best").isNull() | (tree_no - F.col("best.tree_no") < patience)
        )
        if patience
        else jobs
    )
