"""Skew handling and size checks that limit broadcasts and split hot keys across tasks.

Four session settings control the thresholds:

``spark.galeframe.taskRows``
    Maximum number of rows of one key that a single task processes.
``spark.galeframe.sortRows``
    Target number of rows, across any number of keys, that a single task sorts.
``spark.galeframe.broadcastRows``
    Maximum number of rows in a broadcast lookup table.
``spark.galeframe.broadcastBytes``
    Maximum size of a broadcast lookup table in bytes.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from galeframe.functions.names import column
from galeframe.runtime.workspace import materialize, materialize_and_sum

TASK_ROWS_SETTING = "spark.galeframe.taskRows"
SORT_ROWS_SETTING = "spark.galeframe.sortRows"
BROADCAST_ROWS_SETTING = "spark.galeframe.broadcastRows"
BROADCAST_BYTES_SETTING = "spark.galeframe.broadcastBytes"
SALT = "_salt"

# Hot keys are split into this many chunks per task's worth of rows, so hash partitioning distributes them evenly.
PIECES_PER_TASK = 8

# Number of hash buckets for hot key detection on high-cardinality keys; bounds the counts held per task.
SHARED_COUNTERS = 2**14

# A key sets one bit in each word of one Bloom filter row. At this load, the false positive rate is about 1%.
SCREEN_WORDS, KEYS_PER_SCREEN_ROW = 4, 24


def task_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, "1000000"))


def broadcast_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, "1000000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(64 * 2**20)))


def get_partition_count(spark: SparkSession, per_core: int = 1) -> int:
    """Return a partition count for compute-heavy work that AQE would coalesce into too few tasks."""
    return max(
        per_core * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_sort_partition_count(spark: SparkSession, size: int) -> int:
    """Return the number of partitions needed to sort ``size`` rows."""
    return math.ceil(size / int(spark.conf.get(SORT_ROWS_SETTING, "500000")))


def get_partition_count_for_size(spark: SparkSession, size: int) -> int:
    """Return the larger of ``get_partition_count`` and the partition count needed to sort ``size`` rows."""
    return max(get_partition_count(spark), get_sort_partition_count(spark, size))


def repartition_for_sort(rows: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Repartition by ``keys`` into enough partitions to sort about ``size`` rows, unless one per core suffices.

    AQE sizes partitions by compressed bytes and never adds any, so its tasks grow with the table.
    """
    spark = rows.sparkSession
    num_partitions = get_sort_partition_count(rows.sparkSession, size)
    if num_partitions <= min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    ):
        return rows
    return rows.repartition(
        get_partition_count_for_size(spark, size), *map(column, keys)
    )


def count_rows_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count per key in a ``rows`` column."""
    return rows.groupBy(*keys).agg(F.count("*").alias("rows"))


@dataclass(frozen=True)
class HotKeys:
    """The keys with more than ``limit`` rows. There are few enough of them to broadcast."""

    sizes: DataFrame
    limit: int
    largest: int


def find_hot_keys(sizes: DataFrame) -> HotKeys | None:
    """Return the keys in ``sizes`` (see ``count_rows_per_key``) that would overload or stall a task, or ``None``."""
    return measure_keys(sizes)[1]


def measure_keys(sizes: DataFrame) -> tuple[int, HotKeys | None]:
    """Return the total row count across all keys in ``sizes``, and the hot keys, if any.

    A key is hot if it exceeds a task's capacity, or an even share of the table that is large enough to split.
    A hot key must also hold over 1/``broadcastRows`` of all rows, which bounds the number of hot keys.
    """
    spark = sizes.sparkSession
    total_rows, max_key_rows = sizes.agg(F.sum("rows"), F.max("rows")).first()
    if total_rows is None:
        return 0, None
    task_capacity = task_rows(spark)
    target_rows = max(total_rows // get_partition_count(spark), task_capacity // 10)
    limit = max(min(task_capacity, target_rows), total_rows // broadcast_rows(spark), 1)
    if max_key_rows <= limit:
        return total_rows, None
    # toDF assigns new attribute IDs, avoiding self-join ambiguity when the keys are joined back to their source.
    return total_rows, HotKeys(
        materialize(sizes.filter(F.col("rows") > limit).toDF(*sizes.columns)),
        limit,
        max_key_rows,
    )


def profile_high_cardinality_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[int, HotKeys | None]:
    """Like ``measure_keys``, but avoid a count for every key when keys may be nearly unique.

    Keys are hashed into a fixed number of buckets. A hot key also pushes its bucket over the limit, so only
    the keys in hot buckets are then counted individually.
    """
    bucketed_df = rows.select(*keys).withColumn(
        "_counter", F.pmod(F.xxhash64(*keys), F.lit(SHARED_COUNTERS))
    )
    total_rows, hot_buckets = measure_keys(
        count_rows_per_key(bucketed_df, ["_counter"])
    )
    if hot_buckets is None:
        return total_rows, None
    sizes = count_rows_per_key(
        bucketed_df.join(
            F.broadcast(hot_buckets.sizes.select("_counter")), "_counter", "left_semi"
        ),
        keys,
    )
    hot_keys_df = materialize(
        sizes.filter(F.col("rows") > hot_buckets.limit).toDF(*sizes.columns)
    )
    (max_key_rows,) = hot_keys_df.agg(F.max("rows")).first()
    return total_rows, (
        None
        if max_key_rows is None
        else HotKeys(hot_keys_df, hot_buckets.limit, max_key_rows)
    )


def salt_hot_keys(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    sizes: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt any hot keys and return both DataFrames and their join keys.

    If there are hot keys, a ``SALT`` column is added to the join keys. A hot key's fact rows are distributed over as
    many salts as needed and its lookup rows are replicated to each; other keys have one salt. The salt is a row hash,
    so it is deterministic across task retries, but fact rows need a column that distinguishes them. Pass ``sizes``
    to skip counting the fact rows per key.
    """
    return _apply_salt(
        fact_df,
        lookup_df,
        list(keys),
        find_hot_keys(count_rows_per_key(fact_df, keys) if sizes is None else sizes),
    )


def salt_and_copartition(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    sizes: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Like ``salt_hot_keys``, but also co-partition both DataFrames, scaling the partition count with ``fact_df``."""
    size, hot = measure_keys(
        count_rows_per_key(fact_df, keys) if sizes is None else sizes
    )
    fact_df, lookup_df, keys = _apply_salt(fact_df, lookup_df, list(keys), hot)
    num_partitions = get_partition_count_for_size(fact_df.sparkSession, size)
    return (
        fact_df.repartition(num_partitions, *keys),
        lookup_df.repartition(num_partitions, *keys),
        keys,
    )


def _apply_salt(
    fact_df: DataFrame, lookup_df: DataFrame, keys: list[str], hot: HotKeys | None
) -> tuple[DataFrame, DataFrame, list[str]]:
    if hot is None:
        return fact_df, lookup_df, keys
    required_salts = F.ceil(F.col("rows") * PIECES_PER_TASK / hot.limit)
    salt_counts_df = F.broadcast(
        hot.sizes.select(*keys, required_salts.alias("_salts"))
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    fact_salt = F.pmod(F.xxhash64(*map(column, fact_df.columns)), num_salts)
    lookup_salt = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        fact_df.join(salt_counts_df, keys, "left")
        .withColumn(SALT, fact_salt)
        .drop("_salts"),
        lookup_df.join(salt_counts_df, keys, "left")
        .withColumn(SALT, lookup_salt)
        .drop("_salts"),
        [*keys, SALT],
    )


def salted_join(
    fact_df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join two large DataFrames, salting any keys that are hot in ``fact_df``."""
    fact_df, replicated_df, keys = _prepare_sort_merge_join(fact_df, other, keys)
    return fact_df.join(replicated_df, keys, how).drop(SALT)


def _prepare_sort_merge_join(
    fact_df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt hot keys (see ``salt_hot_keys``) for a sort-merge join with enough partitions to sort ``fact_df``.

    Only ``other`` is repartitioned, and ``fact_df`` is shuffled to match, because Spark would push a semi join
    below a repartition of ``fact_df``.
    """
    size, hot = profile_high_cardinality_keys(fact_df, keys)
    fact_df, replicated_df, keys = _apply_salt(fact_df, other, list(keys), hot)
    return fact_df, repartition_for_sort(replicated_df, keys, size), keys


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a narrow lookup table with few rows per key to a large, possibly skewed fact table.

    The lookup is materialized once and measured. It is broadcast if small, and joined on salted keys otherwise.
    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    return Lookup(lookup_df, keys).join(fact_df, how)


class Lookup:
    """The materialized lookup side of ``lookup_join``, reusable across multiple fact tables.

    Set ``unique_facts`` to skip hot key detection when the fact tables have one row per key.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], unique_facts: bool = False
    ):
        self.keys = list(keys)
        row_bytes = sum(
            _estimate_value_bytes(column(field.name), field.dataType)
            for field in rows.schema
        )
        self.rows, (self.size, self._bytes) = materialize_and_sum(
            rows, F.lit(1), row_bytes
        )
        self._unique_facts = unique_facts

    def join(self, fact_df: DataFrame, how: str = "left") -> DataFrame:
        """Use a broadcast join if the lookup is within the broadcast limits, and a sort-merge join otherwise."""
        if self._is_small(fact_df.sparkSession):
            return fact_df.join(F.broadcast(self.rows), self.keys, how)
        if self._unique_facts:
            return fact_df.join(self.rows.hint("merge"), self.keys, how)
        fact_df, replicated_df, keys = _prepare_sort_merge_join(
            fact_df, self.rows, self.keys
        )
        return fact_df.join(replicated_df.hint("merge"), keys, how).drop(SALT)

    def join_few(self, fact_df: DataFrame, how: str = "left") -> DataFrame:
        """Like ``join``, but for a fact table that has a low match rate and is cheap to scan twice.

        If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead. Only the fact rows
        that pass the filter are shuffled.
        """
        if self._is_small(fact_df.sparkSession):
            return self.join(fact_df, how)
        flagged_df = with_bloom_filter_flag(
            fact_df, "_passes", self.rows, self.keys, self.size
        )
        might_match = F.col("_passes")
        candidates_df = flagged_df.filter(might_match).drop("_passes")
        unmatched_df = flagged_df.filter(~might_match).drop("_passes")
        joined_df = self.join(candidates_df, how)
        return (
            joined_df.unionByName(unmatched_df, allowMissingColumns=True)
            if how in ("left", "left_anti")
            else joined_df
        )

    def _is_small(self, spark: SparkSession) -> bool:
        return self.size <= broadcast_rows(
            spark
        ) and self._bytes <= get_broadcast_threshold(spark)


def with_bloom_filter_flag(
    fact_df: DataFrame,
    flag_col: str,
    lookup_df: DataFrame,
    keys: Sequence[str],
    size: int,
) -> DataFrame:
    """Add ``flag_col`` without shuffling ``fact_df``: true for all matches in ``lookup_df`` and a few false positives.

    ``size`` is the lookup's row count. The Bloom filter is capped by the broadcast limits, and uses wider rows
    if it would otherwise need too many.
    """
    spark = fact_df.sparkSession
    num_words = SCREEN_WORDS * (
        2 if size > KEYS_PER_SCREEN_ROW * broadcast_rows(spark) else 1
    )
    word_cols = [f"_screen_word{i}" for i in range(num_words)]
    max_filter_rows = min(
        broadcast_rows(spark), get_broadcast_threshold(spark) // (8 * (num_words + 1))
    )
    num_filter_rows = max(min(size // KEYS_PER_SCREEN_ROW, max_filter_rows), 1)
    key_hash = F.xxhash64(
        *(column(key).try_cast(fact_df.schema[key].dataType) for key in keys)
    )
    filter_row = F.pmod(F.xxhash64(key_hash), F.lit(num_filter_rows)).alias(
        "_screen_row"
    )
    masks = {
        word: F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, 6 * i).bitwiseAND(63),
        )
        for i, word in enumerate(word_cols)
    }
    bloom_df = materialize(
        lookup_df.groupBy(filter_row).agg(
            *(F.bit_or(mask).alias(word) for word, mask in masks.items())
        )
    )
    might_match = reduce(
        and_, (F.zeroifnull(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    )
    probed_df = (
        fact_df.select("*", filter_row)
        .join(F.broadcast(bloom_df), "_screen_row", "left")
        .drop("_screen_row")
    )
    return probed_df.withColumn(flag_col, might_match).drop(*word_cols)


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in a Spark row: an 8-byte word plus any variable-length data."""
    match data_type:
        case StringType() | BinaryType():
            data_bytes = F.octet_length(value)
        case StructType():
            data_bytes = sum(
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            )
        case ArrayType(elementType=element_type):
            data_bytes = F.aggregate(
                value,
                F.lit(0),
                lambda acc, x: acc + _estimate_value_bytes(x, element_type),
            )
        case MapType(keyType=key_type, valueType=value_type):
            data_bytes = _estimate_value_bytes(
                F.map_keys(value), ArrayType(key_type)
            ) + _estimate_value_bytes(F.map_values(value), ArrayType(value_type))
        case _:
            return F.lit(8)
    return 8 + F.coalesce(data_bytes, F.lit(0))
