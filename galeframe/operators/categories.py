"""One-hot encoding of a string column, either as sparse per-key indices or as dense named columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galeframe.functions.names import column
from galeframe.operators.skew import lookup_join

INDEX = "indicator_index"
WIDTH = "indicator_count"


def index_categories(
    categories_df: DataFrame, keys: Sequence[str], category_col: str
) -> DataFrame:
    """Index each key's distinct categories from 0 in code point order, and add the key's category count.

    A null category is neither indexed nor counted: it represents the all-zero vector.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(
        column(category_col).asc_nulls_last()
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return categories_df.withColumns(
        {
            INDEX: F.when(
                column(category_col).isNotNull(),
                F.row_number().over(ordered_window) - 1,
            ),
            WIDTH: F.count(column(category_col)).over(full_window).cast("int"),
        }
    )


def with_sparse_indicators(
    df: DataFrame,
    keys: Sequence[str],
    category_col: str,
    vocabulary_df: DataFrame | None = None,
) -> DataFrame:
    """Add the size and active index of each row's one-hot vector.

    Each key has its own vocabulary, built from ``df`` unless ``vocabulary_df`` (from ``index_categories``) is given.
    """
    if vocabulary_df is None:
        vocabulary_df = index_categories(
            df.select(*keys, category_col).distinct(), keys, category_col
        )
    join_key = F.struct(*keys, category_col).alias("_member")
    lookup_df = vocabulary_df.select(join_key, INDEX, WIDTH)
    return lookup_join(df.select("*", join_key), lookup_df, ["_member"]).drop("_member")


def with_indicator_columns(
    df: DataFrame, category_col: str, prefix: str, placeholder: str
) -> DataFrame:
    """Replace ``category_col`` with one 0/1 column per value, for tools that need a dense matrix for one plant.

    If the column is absent, add a single ``placeholder`` indicator that is always 1. As with ``pivot``,
    ``spark.sql.pivotMaxValues`` limits the number of columns; ``with_sparse_indicators`` has no limit.
    """
    if category_col not in df.columns:
        return df.withColumn(prefix + placeholder, F.lit(1))
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    categories = (
        df.select(column(category_col)).dropna().distinct().take(max_values + 1)
    )
    if len(categories) > max_values:
        raise ValueError(
            f"{category_col!r} has over {max_values} values; use with_sparse_indicators"
        )
    indicators = {
        prefix + value: column(category_col).eqNullSafe(value).cast("int")
        for (value,) in sorted(categories)
    }
    return df.withColumns(indicators).drop(category_col)
