"""Data skew tests for the generic operators: exact results and balanced plans when one key has a third of the rows."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    nullifzero,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.helpers import get_final_plan, create_df, table, values
from tillhouse.operators.joins import explode_sequence, tiled_left_join, join_dimension
from tillhouse.operators.orders import order_documents, split_feed
from tillhouse.operators.ranking import first_per_key, top_per_key
from tillhouse.operators.sales import fact_order_items
from tillhouse.operators.sequences import SkewAwareWindow, number_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def skewed(spark):
    return spark.range(90_000, numPartitions=8).withColumn(
        "key", when(col("id") % 3 > 0, col("id") % 5000)
    )


def largest_task_share(df) -> float:
    partition_sizes = values(
        df.groupBy(spark_partition_id()).agg(F.count(df.columns[-1]).alias("size")),
        "size",
    )
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("tasks", [1, 8, 100])
def test_window_scan_matches_sequential_scan_per_key(configure, tasks):
    configure({"spark.sql.shuffle.partitions": str(tasks)})
    rng = random.Random(tasks)
    rows = [
        (
            rng.choice([None, 1, rng.randrange(200)]),
            step,
            rng.randrange(9) if rng.random() < 0.05 else None,
        )
        for step in range(3000)
    ]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (row[0] is None, row)), key=lambda row: row[0]
    ):
        group = list(group)
        for index, row in enumerate(group):
            preceding = [value for _, _, value in group[:index] if value is not None]
            following = [
                value for _, _, value in group[index + 1 :] if value is not None
            ]
            expected.append(
                (
                    *row,
                    sum(preceding) + (row[2] or 0),
                    (preceding or [None])[-1],
                    (following or [None])[0],
                )
            )

    input_df = create_df("key int, step int, value int", rows)
    value_col = col("value")
    result_df = SkewAwareWindow(input_df, ["key"], ["step"]).scan(
        input_df, {"total": value_col}, {"last": value_col}, {"next": value_col}
    )
    assert values(result_df) == expected


@pytest.mark.parametrize("keys", [["key"], []])
def test_number_rows_distributes_large_group_across_partitions(configure, skewed, keys):
    configure(NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": "32"})
    numbered_df = number_rows(skewed, keys, ["id"], "number")
    assert (
        largest_task_share(numbered_df.select(nullifzero("number").alias("number")))
        < 0.12
    )


def test_global_row_numbers_have_no_gaps(skewed):
    assert (
        number_rows(skewed, [], [-col("id")], "number")
        .filter("number != 90000 - id")
        .isEmpty()
    )


def test_first_per_key_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 1, Partial" in get_final_plan(
        first_per_key(skewed, ["key"], ["id"])
    )


def test_top_per_key_is_exact_for_large_limit(skewed):
    top_df = top_per_key(skewed, ["key"], ["id"], 1500).filter("key IS NULL")
    assert values(top_df, "position", "id") == [
        (index + 1, 3 * index) for index in range(1500)
    ]


def test_join_dimension_enables_aqe_skew_join_unlike_plain_join(configure, skewed):
    configure(NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF)
    dim_df = skewed.groupBy("key").count()
    assert "skew=true" not in get_final_plan(skewed.join(dim_df, "key", "left"))
    assert "skew=true" in get_final_plan(join_dimension(skewed, dim_df, "key"))


def test_tiled_left_join_matches_plain_left_join():
    left_df = create_df(
        "key int, line int",
        [(key, line % 7) for key in (None, 1, 2, 3) for line in range(9)],
    )
    row_counts = {None: 8, 1: 11, 2: 2, 4: 8}
    right_df = create_df(
        "key int, detail int",
        [
            (key, detail % 9)
            for key, count in row_counts.items()
            for detail in range(count)
        ],
    )
    assert values(tiled_left_join(left_df, right_df, "key", tile_side=2)) == values(
        left_df.join(right_df, "key", "left")
    )


def test_fact_order_items_distributes_order_with_many_payments_across_partitions(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": "32"})
    lines_df = spark.range(3001, numPartitions=1).selectExpr(
        "id AS feed_row", "id AS payment_id", "5L AS order_id"
    )
    feed_df = table("order_feed").unionByName(lines_df, allowMissingColumns=True)
    facts_df = fact_order_items(*split_feed(feed_df), table("customers_source"))
    partition_sizes = values(facts_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 3001**2
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_explode_sequence_is_complete_and_distributed_across_partitions():
    exploded_df = explode_sequence(
        create_df("last bigint", [(1,), (400_001,)]), ["last"], col("last"), "number"
    )
    totals_df = exploded_df.groupBy("last").agg(
        count_distinct("number"), F.count("*"), F.max("number")
    )
    assert values(totals_df) == [(1,) * 4, (400_001,) * 4]
    assert largest_task_share(exploded_df) < 0.3


def test_order_documents_distributes_hot_order_payments_across_partitions(
    configure, skewed
):
    configure(NO_BROADCAST_CONF | NO_COALESCE_CONF | LOW_SKEW_THRESHOLD_CONF)
    lines_df = skewed.selectExpr(
        "id AS feed_row",
        "id AS payment_id",
        "nvl(key, -1) AS order_id",
        "1L AS customer_id",
    )
    feed_df = table("order_feed").unionByName(
        lines_df.withColumn("product_id", lit(7)), allowMissingColumns=True
    )
    documents_df = order_documents(
        feed_df,
        table("customers_source", dict(customer_id=1)),
        table("product_catalog"),
    )
    assert (
        largest_task_share(
            documents_df.select(
                nullifzero(xxhash64("payment_id", "items")).alias("row")
            )
        )
        < 0.12
    )
