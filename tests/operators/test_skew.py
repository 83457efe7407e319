"""Tests for hot key detection, broadcast thresholds, salted joins and global ordering."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from galeframe.operators import skew
from galeframe.operators.ordering import priority_sort, with_global_row_number
from galeframe.operators.skew import (
    BROADCAST_BYTES_SETTING,
    Lookup,
    find_hot_keys,
    count_rows_per_key,
    lookup_join,
    salt_hot_keys,
)
from tests.support.frames import (
    create_df,
    get_physical_plan,
    session_settings,
    collect_sorted_rows,
    values,
)

SKEWED_FACT_ROWS = [
    (row_id, 0 if row_id < 400 else row_id // 20) for row_id in range(600)
] + [(600, None)]


@pytest.fixture
def facts(spark):
    return create_df(spark, "row int, key int", SKEWED_FACT_ROWS)


@pytest.fixture
def lookup(spark):
    return create_df(
        spark, "key int, name string", [(key, f"key {key}") for key in range(25)]
    )


def test_only_keys_exceeding_task_row_limit_are_hot(spark, facts, tiny_tasks):
    assert collect_sorted_rows(
        find_hot_keys(count_rows_per_key(facts, ["key"])).sizes
    ) == [(0, 400)]
    assert find_hot_keys(count_rows_per_key(facts, ["row"])) is None
    assert find_hot_keys(count_rows_per_key(facts.filter("row < 0"), ["key"])) is None


def test_small_lookup_is_broadcast(facts, lookup):
    assert "BroadcastHashJoin" in get_physical_plan(lookup_join(facts, lookup, ["key"]))


def test_lookup_size_does_not_double_count_on_task_retry(lookup):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    assert (
        Lookup(lookup.mapInArrow(fail_first_attempt, lookup.schema), ["key"]).size == 25
    )
    assert (
        Lookup(lookup.filter("key < 0").distinct(), ["key"]).size
        == Lookup(lookup.limit(0), ["key"]).size
        == 0
    )


@pytest.mark.parametrize(
    "wide",
    ["repeat(name, 40)", "struct(array(sequence(0, 30)))", "map(1, sequence(0, 30))"],
)
def test_lookup_exceeding_byte_limit_is_not_broadcast(spark, facts, lookup, wide):
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "2000"}):
        assert "BroadcastHashJoin" in get_physical_plan(
            lookup_join(facts, lookup, ["key"])
        )
        assert "Broadcast" not in get_physical_plan(
            lookup_join(facts, lookup.withColumn("name", F.expr(wide)), ["key"])
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_large_lookup_uses_salted_join_and_matches_plain_join(
    facts, lookup, tiny_tasks, how
):
    joined_df = lookup_join(facts, lookup, ["key"], how)
    assert "SortMergeJoin" in get_physical_plan(
        joined_df
    ) and "_salt" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts.join(lookup, "key", how)
    )


def test_salting_splits_and_replicates_only_hot_keys(facts, lookup, tiny_tasks):
    salted_df, replicated_df, join_keys = salt_hot_keys(facts, lookup, ["key"])
    assert max(values(count_rows_per_key(salted_df, join_keys), "rows")) <= 40
    assert replicated_df.filter("key > 0").count() == 24


def test_global_row_numbers_are_consecutive_across_partitions_with_nulls_last(
    spark, facts
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_global_row_number(
            facts.withColumn("tie", -F.col("row")), ["key", "tie"]
        )
    expected = sorted(
        SKEWED_FACT_ROWS, key=lambda fact: (fact[1] is None, fact[1], -fact[0])
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(numbered_df.select("position", "row")) == [
        (position, row_id) for position, (row_id, _) in enumerate(expected, 1)
    ]


def test_priority_sort_interleaves_equal_ranks_and_puts_unranked_keys_last(spark):
    ranks_df = create_df(
        spark, "site string, rank int", [("c", 1), ("b", 2), ("a", 2), ("d", None)]
    )
    df = create_df(
        spark,
        "site string, step int",
        [(site, step) for site in "abcde" for step in (1, 2)],
    )
    result = priority_sort(
        df, ranks_df, "site", "rank", then=["step", "site"]
    ).collect()
    assert (
        " ".join(f"{site}{step}" for site, step in result)
        == "c1 c2 a1 b1 a2 b2 d1 e1 d2 e2"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_prefiltered_join_with_large_lookup_matches_plain_join(
    facts, lookup, tiny_tasks, how
):
    long_key_df = lookup.withColumn("key", F.col("key").cast("long"))
    assert collect_sorted_rows(
        Lookup(long_key_df, ["key"]).join_few(facts, how)
    ) == collect_sorted_rows(facts.join(long_key_df, "key", how))


def test_counter_collisions_do_not_produce_false_hot_keys(
    facts, tiny_tasks, monkeypatch
):
    monkeypatch.setattr(skew, "SHARED_COUNTERS", 3)
    row_count, hot_keys = skew.profile_high_cardinality_keys(facts, ["key"])
    assert (row_count, collect_sorted_rows(hot_keys.sizes), hot_keys.largest) == (
        601,
        [(0, 400)],
        400,
    )
    assert skew.profile_high_cardinality_keys(facts, ["row"]) == (601, None)
    assert skew.profile_high_cardinality_keys(facts.filter("row < 0"), ["key"]) == (
        0,
        None,
    )


def test_salted_join_avoids_per_key_counts_for_high_cardinality_keys(
    spark, monkeypatch
):
    row_counts = []
    original_measure_keys = skew.measure_keys

    def spy_measure_keys(sizes_df):
        row_counts.append(sizes_df.count())
        return original_measure_keys(sizes_df)

    monkeypatch.setattr(skew, "measure_keys", spy_measure_keys)
    assert (
        skew.salted_join(spark.range(100_000), spark.range(10), ["id"], "inner").count()
        == 10
    )
    assert max(row_counts) < 20_000
