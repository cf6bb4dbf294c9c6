import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from ledgerwatch.llm.sharding import (
    DEFAULT_SLOTS,
    assign_shards,
    build_lookup_table,
    write_shards,
)
from tests.llm.support import (
    assert_clashing_columns_survive,
    make_texts_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_plan_text

ROWS = [(None, "a"), (None, None), (1, ""), (1, ""), (2, "x" * 10**6)]
ROWS += [(doc_id, "text") for doc_id in range(3, 400)]


def test_slot_counts_per_shard_differ_by_at_most_one():
    assert set(Counter(build_lookup_table(64)).values()) == {1024, 1025}


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(20)
    after = build_lookup_table(set(range(20)) - {7})
    reassigned_count = sum(old != new for old, new in zip(before, after) if old != 7)
    assert 7 not in after and reassigned_count < 0.01 * DEFAULT_SLOTS


@pytest.mark.parametrize(
    ("shards", "slots"), [(0, 7), (8, 7), (2, 9), (1, 1), (2, 2**31 - 1)]
)
def test_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_assigns_shards_by_slot_without_shuffle_or_python_udfs(spark):
    sharded_df = assign_shards(make_texts_df(spark, ROWS), 5, slots=101)
    slot_to_shard = build_lookup_table(5, 101)
    rows = sharded_df.withColumn(
        "slot", pmod(xxhash64(lit(0), "doc_id"), lit(101))
    ).collect()
    assert_same_rows([row[:2] for row in rows], ROWS)
    assert all(row.shard == slot_to_shard[row.slot] for row in rows)
    plan = get_plan_text(sharded_df)
    assert "BroadcastHashJoin" in plan and not re.search(
        "partitioning|Python|Arrow", plan
    )


def test_write_shards_round_trip(spark, tmp_path):
    sharded_df = assign_shards(make_texts_df(spark, ROWS), [3, 10, 11])
    write_shards(sharded_df, f"{tmp_path}/out")
    assert len(list(tmp_path.glob("out/shard=*/*.parquet"))) == 3
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), sharded_df.collect())


def test_other_columns_pass_through(spark):
    sharded_df = assign_shards(
        with_clashing_columns(make_texts_df(spark, ROWS), "shard"), 4
    )
    assert_clashing_columns_survive(sharded_df)
    assert {row.shard for row in sharded_df.collect()} == {0, 1, 2, 3}
