"""Tests for the skew handling and query plan properties that let the jobs scale on a large cluster."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from draughtline import Tables, publish_voyages
from draughtline.operators import quantiles
from draughtline.operators.joins import broadcast_if_small, lookup, overlap_join
from draughtline.operators.numbering import repeat_rows
from draughtline.operators.timeline import (
    BusyKeys,
    scan,
    total,
    with_group_totals,
    asof_join,
)
from draughtline.session import configured
from draughtline.traffic.ports import estimate_stay_quantiles
from tests.support import collect_tuples

NUM_ROWS = 90_000


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df):
    """Return the fraction of rows in the largest output partition, forcing evaluation of every column."""
    sizes_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.xxhash64(*df.columns))
    )
    counts = [count for _, count, _ in collect_tuples(sizes_df)]
    return max(counts) / sum(counts)


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a third of its rows on one hot key, with session thresholds scaled down to match."""
    conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.files.minPartitionNum": "12",
        "spark.draughtline.busyKeyRows": "1000",
    }
    with configured(spark, conf):
        yield spark.range(0, NUM_ROWS, 1, 12).selectExpr(
            "id",
            "if(id % 3 = 0, -1, id % 5000) AS key",
            "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 1 MINUTE AS time",
        )


def test_lookup_against_aggregate_on_join_key_splits_hot_key(skewed):
    min_ids_df = skewed.groupBy("key").agg(F.min("id").alias("first"))
    assert max_partition_fraction(skewed.join(min_ids_df, "key", "left")) > 1 / 3
    assert max_partition_fraction(lookup(skewed, min_ids_df, ["key"])) < 0.1


def test_scan_splits_hot_key(skewed):
    def compute_running_count(hot_keys):
        return scan(
            skewed, ["key"], ["time"], hot_keys, before={"count": total(F.lit(1))}
        )

    assert max_partition_fraction(compute_running_count(BusyKeys())) > 1 / 3
    assert (
        max_partition_fraction(compute_running_count(BusyKeys.measure(skewed, ["key"])))
        < 0.1
    )


def test_quantiles_split_hot_key_with_subsecond_value_range(skewed, monkeypatch):
    ranked = []
    monkeypatch.setattr(
        quantiles,
        "scan",
        lambda *args, **kwargs: ranked.append(scan(*args, **kwargs)) or ranked[0],
    )
    durations_df = skewed.withColumn("seconds", F.col("id") / NUM_ROWS)
    medians_df = quantiles.exact_quantiles(
        durations_df, ["key"], "seconds", BusyKeys.measure(skewed, ["key"]), median=0.5
    )
    assert max_partition_fraction(ranked[0]) < 0.1
    assert medians_df.where("key = -1").first().median == pytest.approx(
        (NUM_ROWS - 3) / 2 / NUM_ROWS
    )


def test_group_totals_split_hot_key(skewed):
    totals_df = with_group_totals(
        skewed, ["key"], BusyKeys.measure(skewed, ["key"]), ids=F.sum("id")
    )
    assert max_partition_fraction(totals_df) < 0.1


def test_asof_join_splits_hot_key_with_identical_timestamps(skewed):
    tied_df = skewed.withColumn(
        "time", F.expr("if(key = -1, TIMESTAMP_NTZ '2024-01-02', time)")
    )
    events_df = skewed.withColumn("next", F.col("time"))
    joined_df = asof_join(
        tied_df,
        events_df,
        ["key"],
        "time",
        BusyKeys.measure(skewed, ["key"]),
        later=["next"],
    )
    assert max_partition_fraction(joined_df) < 0.1


def test_overlap_join_splits_hot_key(skewed):
    left_time = F.col("time")
    right_time = F.col("other")
    intervals = (left_time, left_time + timedelta(minutes=1)), (right_time, right_time)
    joined_df = overlap_join(
        skewed,
        skewed.toDF("other_id", "key", "other"),
        ["key"],
        *intervals,
        [timedelta(hours=1)],
    )
    assert max_partition_fraction(joined_df) < 0.1


def test_repeat_rows_splits_large_repeat_count_across_partitions(skewed):
    assert (
        max_partition_fraction(
            repeat_rows(skewed.withColumn("copies", F.expr("if(id = 7, 3000000, 1)")))
        )
        < 0.1
    )


def test_joined_lookup_is_broadcast_only_when_sources_are_small(spark):
    def is_broadcast(num_rows):
        sources = spark.range(num_rows), spark.range(num_rows).withColumn(
            "value", F.col("id")
        )
        lookup_df = broadcast_if_small(
            sources[0].join(sources[1].hint("merge"), "id"), *sources
        )
        return "BroadcastExchange" in get_executed_plan(
            lookup(spark.range(10**12), lookup_df, ["id"])
        )

    assert is_broadcast(10**4)
    assert not is_broadcast(10**8)


def test_job_scans_calls_once_without_cross_join_python_udf_or_global_window(
    spark, odd_folder, tmp_path
):
    plans, original_write = [], DataFrame.write

    def write_and_capture_plan(df):
        plans.append(get_executed_plan(df))
        return original_write.fget(df)

    with pytest.MonkeyPatch.context() as patch, configured(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        patch.setattr(DataFrame, "write", property(write_and_capture_plan))
        publish_voyages(Tables(spark, odd_folder), str(tmp_path))
    assert len(plans) > 10
    assert "".join(plans).count("port_calls.parquet") == 1
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", "\n".join(plans))
    assert all("count_total" in plan for plan in plans if "SinglePartition" in plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_folder):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            estimate_stay_quantiles(Tables(spark, odd_folder).port_calls)
        )
    assert "PushedFilters: [IsNotNull(date_depart), IsNotNull(date_arrive)]" in plan
    assert (
        "ReadSchema: struct<poi:bigint,date_arrive:timestamp_ntz,date_depart:timestamp_ntz>"
        in plan
    )
