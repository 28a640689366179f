"""Tests that joins and rankings return correct results and avoid partition skew on hot keys."""

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import (
    append_parquet_file,
    assert_same_rows,
    create_df,
    physical_plan,
    make_sales_report,
    settings_changed,
    values,
)
from tillcast.operators import joins
from tillcast.operators.joins import join_lookup, with_stores
from tillcast.operators.ranking import (
    latest_per_key,
    top_n_per_group,
    with_running_total,
)
from tillcast.sizing import fits_broadcast, repartition_if_small, with_known_size
from tillcast.sources.inputs import DAILY_SALES, STORE_PROFILES
from tillcast.streaming.runner import AVAILABLE_NOW, build_append_writer, run_streams

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(params=["all keys", "hot keys"])
def salting(request, as_if_huge, monkeypatch):
    if request.param == "hot keys":
        monkeypatch.setattr(joins, "COPY_ALL_BYTES", 0)
        monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2000)


def largest_partition_share(df):
    partition_sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


def test_small_lookup_is_broadcast(spark):
    lookup_df = create_df(spark, "id bigint, name string", [(1, "one")])
    plan = physical_plan(
        join_lookup(spark.range(10), lookup_df, ["id"], spread_by="id")
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    ("limit", "row_count", "key_count", "broadcast"),
    [
        ("1k", 10**9, 10**4, True),
        ("1k", 10**4, 10**4, False),
        ("1k", 10**9, 15 * 10**5, False),
        ("-1", 10**9, 10**4, False),
    ],
)
def test_large_table_avoids_shuffle_when_lookup_is_relatively_small(
    spark, limit, row_count, key_count, broadcast
):
    with settings_changed(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined_df = join_lookup(
            spark.range(row_count), spark.range(key_count), ["id"], spread_by="id"
        )
        assert ("hashpartitioning" not in physical_plan(joined_df)) == broadcast


def test_large_lookup_is_not_broadcast_or_replicated(spark):
    lookup_df = spark.range(10**9).withColumn("name", F.lit("many"))
    plan = physical_plan(
        join_lookup(spark.range(10), lookup_df, ["id"], spread_by="id")
    )
    assert "Broadcast" not in plan
    assert set(re.findall(r"pmod\(hash\(.*?\), (\d+)\)", plan)) == {"1"}


@pytest.mark.usefixtures("salting")
def test_salting_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(6000).withColumn("key", F.lit(1))
    lookup_df = create_df(spark, "key int, name string", [(1, "hot")])
    with settings_changed(spark, NO_COALESCE_CONF):
        assert (
            largest_partition_share(
                join_lookup(skewed_df, lookup_df, ["key"], spread_by="id")
            )
            < 0.3
        )


@pytest.mark.usefixtures("salting")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = create_df(
        spark, "id bigint, key bigint", enumerate(([1, 3, None] + [2] * 9) * 500)
    )
    lookup_df = create_df(
        spark, "key int, name string", [(1, "a"), (2, "b"), (2, "c"), (None, "d")]
    )
    expected_df = skewed_df.join(lookup_df, "key", how).select("id", "key", "name")
    assert_same_rows(
        join_lookup(skewed_df, lookup_df, ["key"], spread_by="id", how=how), expected_df
    )


@pytest.mark.usefixtures("salting")
def test_null_safe_join_matches_hot_null_key(spark):
    skewed_df = create_df(spark, "id bigint, key int", enumerate([None] * 5000 + [1]))
    lookup_df = create_df(spark, "key int, name string", [(None, "unknown")])
    joined_df = join_lookup(
        skewed_df, lookup_df, ["key"], spread_by="id", null_safe=True
    )
    assert dict(joined_df.groupBy("name").count().collect()) == {
        "unknown": 5000,
        None: 1,
    }


@pytest.mark.usefixtures("as_if_huge")
def test_range_partitioned_running_totals_are_exact_and_avoid_skew(spark):
    rng = random.Random(3)
    keys = ["hot"] * 150 + ["cold", None] * 5
    rows = [
        (k, position, rng.randint(0, 9))
        for k, position in zip(keys, rng.sample(range(999), 160))
    ]
    skewed_df = create_df(spark, "key string, position int, weight int", rows)
    with settings_changed(spark, NO_COALESCE_CONF):
        totals_df = with_running_total(
            skewed_df, ["key"], "position", F.col("weight"), len(rows)
        )
        assert largest_partition_share(totals_df) < 0.3
        sorted_rows = totals_df.orderBy("position").collect()
    assert len(sorted_rows) == len(rows)
    for key in set(keys):
        group = [row for row in sorted_rows if row.key == key]
        assert [r.running_total for r in group] == list(
            accumulate(r.weight for r in group)
        )


def test_top_n_applies_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("key", F.col("id") % 2)
    top_df = top_n_per_group(df, ["key"], [F.desc("id")], 2, "place")
    assert "row_number(), 2, Partial" in physical_plan(top_df)
    assert sorted(values(top_df, "id")) == [996, 997, 998, 999]


def test_latest_per_key_preserves_entire_row_including_nulls(spark):
    schema = "value string, key int, time int, id int"
    df = create_df(
        spark, schema, [("old", 1, 1, 9), ("tied", 1, 2, 1), (None, 1, 2, 2)]
    )
    latest_df = latest_per_key(df, ["key"], ["time", "id"], seen=F.count("*"))
    assert [tuple(row) for row in latest_df.collect()] == [(None, 1, 2, 2, 3)]


def test_only_small_inputs_are_repartitioned(spark):
    large_df = spark.range(10**12)
    assert repartition_if_small(large_df) is large_df
    assert "RoundRobinPartitioning" in physical_plan(
        repartition_if_small(spark.range(10))
    )


def test_small_aggregate_of_large_table_is_broadcastable_once_size_is_known(spark):
    counts_df = (
        spark.range(5 * 10**6).groupBy(F.col("id") % 3).count().toDF("key", "rows")
    )
    assert not fits_broadcast(counts_df) and fits_broadcast(with_known_size(counts_df))


@pytest.mark.usefixtures("as_if_huge")
def test_stream_static_join_salts_hot_key_regardless_of_lookup_size(
    spark, data_dir, output, monkeypatch
):
    monkeypatch.setattr(joins, "COPY_ALL_BYTES", 0)
    append_parquet_file(
        data_dir, DAILY_SALES, [make_sales_report(n, "2015-01-01") for n in range(3000)]
    )
    append_parquet_file(data_dir, STORE_PROFILES, [{"store_id": 1, "store_type": "a"}])
    enriched_df = with_stores(
        DAILY_SALES.stream(spark, data_dir), STORE_PROFILES.read(spark, data_dir)
    )
    with settings_changed(spark, NO_COALESCE_CONF):
        partition_ids_df = enriched_df.select(
            "store_type", F.spark_partition_id().alias("task")
        )
        run_streams(
            {"placed": build_append_writer(partition_ids_df, f"{output}/placed")},
            output,
            AVAILABLE_NOW,
        )
    partition_sizes_df = (
        spark.read.parquet(f"{output}/placed")
        .filter("store_type = 'a'")
        .groupBy("task")
        .count()
    )
    assert (
        sum(values(partition_sizes_df, "count")) == 3000
        and max(values(partition_sizes_df, "count")) < 900
    )
