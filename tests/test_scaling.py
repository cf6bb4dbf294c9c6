import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from ledgerwatch.scaling import joins, skew
from ledgerwatch.scaling.groups import RunningAggregate
from ledgerwatch.scaling.ranks import (
    compute_distribution,
    with_global_row_number,
    percentile,
)
from ledgerwatch.scaling.skew import KeySkew, join_lookup, repeated_lookup
from tests.support import assert_same_rows, get_plan_text, settings

RNG = random.Random(1)
KEYS = ["busy"] * 150 + [None] * 60 + [f"k{i % 30}" for i in range(90)]
ROWS = [
    (key, position, RNG.choice([None, *range(40)])) for position, key in enumerate(KEYS)
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, "key string, place int, value bigint").cache()


def test_only_keys_above_row_limit_are_hot(rows, as_if_huge):
    hot_df = rows.filter(KeySkew.measure(rows, "key").is_busy)
    assert {row.key for row in hot_df.collect()} == {"busy", None}


@pytest.mark.parametrize("most_busy_keys", [0, 1, 10])
def test_running_and_total_aggregates_match_reference(
    rows, as_if_huge, monkeypatch, most_busy_keys
):
    def add_aggregates(df, groups):
        running_sum = RunningAggregate(F.sum, col("value"))
        preceding_min = RunningAggregate(F.min, col("value"), with_current_row=False)
        df = groups.running(
            df, [desc("place")], so_far=running_sum, lowest=preceding_min
        )
        return groups.totals(groups.reusable(df), size=count("*"))

    monkeypatch.setattr(skew, "MAX_BUSY_KEYS", most_busy_keys)
    expected = []
    for key, position, value in ROWS:
        preceding = [
            v for k, p, v in ROWS if k == key and p > position and v is not None
        ]
        running_sum = (
            None if value is None and not preceding else sum(preceding) + (value or 0)
        )
        expected.append(
            (
                key,
                position,
                value,
                running_sum,
                min(preceding, default=None),
                KEYS.count(key),
            )
        )
    assert_same_rows(
        KeySkew.measure(rows, "key").per_group(rows, add_aggregates), expected
    )


def test_salting_splits_only_hot_keys(rows, as_if_huge):
    salted_rows = KeySkew.measure(rows, "key").salted(rows, ["place"]).collect()
    bucket_sizes = Counter((row.key, row["_salt"]) for row in salted_rows)
    assert max(bucket_sizes.values()) < KEYS.count("busy") / 4
    assert bucket_sizes["k1", 0] == KEYS.count("k1")


def test_salt_count_scales_with_key_frequency(spark, rows):
    with settings(spark, {skew.MAX_GROUP_ROWS_SETTING: "35"}):
        replicated_df = KeySkew.measure(rows, "key").for_each_salt(
            rows.select("key").distinct()
        )
    salt_counts = Counter(row.key for row in replicated_df.collect())
    assert (salt_counts["busy"], salt_counts[None], salt_counts["k1"]) == (8, 2, 1)


def test_all_hot_keys_are_flagged_when_key_limit_is_exceeded(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BUSY_KEYS", 7)
    df = spark.range(600).select((col("id") % 100).alias("key"))
    assert df.filter(~KeySkew.measure(df, "key").is_busy).isEmpty()


def test_lookup_joins_match_standard_joins(spark, rows, either_size):
    lookup_df = spark.createDataFrame(
        [("busy", 1), ("busy", 2), ("k1", 3), (None, 4)], ["key", "tag"]
    )
    for how in ("inner", "left", "left_semi", "left_anti"):
        expected = rows.join(lookup_df, "key", how).collect()
        assert_same_rows(join_lookup(rows, lookup_df, "key", ["place"], how), expected)
    with repeated_lookup(
        rows.select("key", "place"), "key", ["place"], side_rows=4
    ) as join:
        assert_same_rows(
            join(lookup_df), rows.join(lookup_df, "key").drop("value").collect()
        )


@pytest.mark.parametrize(("most_hashes", "broadcasts"), [(3, True), (2, False)])
def test_semi_join_prefilters_by_key_hash(
    spark, rows, as_if_huge, monkeypatch, most_hashes, broadcasts
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", most_hashes)
    keys_df = spark.createDataFrame(
        [("busy", 3), (None, 150), ("k1", 0)], "key string, place int"
    )
    matched_df = joins.semi_join_on_keys(rows, keys_df, 3)
    assert ("BroadcastHashJoin" in get_plan_text(matched_df)) == broadcasts
    assert_same_rows(matched_df, [ROWS[3], ROWS[150]])


def test_rows_are_numbered_across_partitions(spark, rows):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = with_global_row_number(
            rows, [desc("place")], "number", first=2**40
        ).collect()
    assert [row.number + row.place for row in result] == [
        2**40 + len(ROWS) - 1
    ] * len(ROWS)


def test_percentiles_are_exact(rows, either_size):
    percentiles = (1, 50, 95, 100)
    distribution_df = compute_distribution(rows, ["key"], col("value"))
    expected = []
    for key in set(KEYS):
        values = sorted(value for k, _, value in ROWS if k == key and value is not None)
        expected.append(
            (key, *(values[math.ceil(len(values) * p / 100) - 1] for p in percentiles))
        )
    assert_same_rows(
        distribution_df.groupBy("key").agg(*map(percentile, percentiles)), expected
    )
