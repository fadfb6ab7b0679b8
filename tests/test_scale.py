"""Tests for the query plan properties that determine whether a job scales on a cluster."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lag,
    lit,
    posexplode,
    posexplode_outer,
    spark_partition_id,
    when,
)

from millrace import session
from millrace.operators import cleaning, enrichment, messages, routing, screening
from millrace.operators.lookup import find_hot_keys, skew_aware_join
from millrace.operators.ordered import (
    SLICE,
    compute_slice_boundaries,
    with_skew_aware_slices,
    with_previous_value,
    with_running_aggregates,
    with_slices,
)
from millrace.operators.unnest import SPLITS_PER_LARGEST_ROW, unnest
from millrace.plans.arrays import pack_json_arrays
from millrace.queries import analytics, streams
from millrace.schemas import PURCHASE_SCHEMA
from millrace.sources.tables import read_table, table_location
from millrace.sources.zone import Zone
from millrace.streaming.sessions import covering_ranges
from tests.support import (
    to_sorted_tuples,
    column,
    list_data_files,
    get_executed_plan,
    settings,
    table,
)

ROW_WISE_TRANSFORMS = {
    "pushed_batches": lambda df: routing.raw_events(routing.route_batches(df)),
    "raw_lines": lambda df: screening.filter_valid_events(screening.validate_lines(df))
    .select("event.*")
    .filter("value > 0"),
    "stream_messages": lambda df: enrichment.enrich_messages(
        df, col("arrived_at")
    ).filter("reason IS NULL"),
    "array_files": lambda df: enrichment.enrich_arrays(df).filter("reason IS NULL"),
    "nested_events": lambda df: screening.filter_valid_events(
        screening.validate_table(df)
    ),
    "csv_files": lambda df: cleaning.clean_rows(df, PURCHASE_SCHEMA),
    "lake_events": lambda df: messages.encode_messages(df, col("user_id")),
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with key 0 in a third of the rows, a null key in a sixth, and ties in `time`."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id % 500)
    return spark.range(30_000).select(
        row_id, key.alias("key"), (row_id * 7919 % 4001).alias("time")
    )


@pytest.mark.parametrize("name", ROW_WISE_TRANSFORMS)
def test_row_wise_transforms_on_large_input_parse_once_without_shuffle_or_python_udfs(
    spark, sample_tables, name
):
    num_splits = 2 * SPLITS_PER_LARGEST_ROW * spark.sparkContext.defaultParallelism
    split_size = Path(table_location(sample_tables, name)).stat().st_size // num_splits
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_size)}):
        plan = get_executed_plan(
            ROW_WISE_TRANSFORMS[name](read_table(spark, sample_tables, name))
        )
    assert not re.search("Exchange|Python|Arrow", plan)
    # Ignore calls inside lambdas: they parse parts of a row, such as array elements or deeply nested levels.
    assert len(re.findall(r"parseJson\(CASE WHEN \(Contains\((?!lambda)", plan)) <= 1


def test_array_packing_avoids_python_udfs_and_run_audit_scans_twice(
    spark, sample_tables
):
    assert not re.search(
        "Python|Arrow",
        get_executed_plan(
            pack_json_arrays(read_table(spark, sample_tables, "lake_events"), 99)
        ),
    )
    assert (
        get_executed_plan(analytics.run_audit(spark, sample_tables)).count("FileScan")
        == 2
    )


def test_skew_aware_slices_split_hot_timestamp_and_preserve_order(skewed):
    tiebreaker = when(col("id") % 99 > 0, col("id"))
    time = when(col("key") == 0, 7).otherwise(col("time"))
    df = skewed.dropna().withColumns(
        {"time": time, "key": col("key") % 2, "number": tiebreaker}
    )
    sliced_df = with_skew_aware_slices(df, df, col("time"), col("number"))
    order_by = ["time", asc_nulls_last("number")]
    assert (
        max(column(sliced_df.groupBy("key", SLICE).count(), "count")) < df.count() / 25
    )
    expected_df = df.select(
        "id", lag("id").over(Window.partitionBy("key").orderBy(*order_by, "id"))
    )
    assert to_sorted_tuples(
        with_previous_value(sliced_df, "key", [*order_by, "id"], col("id")).select(
            "id", "previous"
        )
    ) == to_sorted_tuples(expected_df)


@pytest.mark.parametrize(
    "query",
    [
        analytics.event_transitions,
        analytics.campaign_attribution,
        analytics.conversion_funnel,
    ],
)
def test_event_level_windows_are_partitioned_by_slice(spark, sample_tables, query):
    plan = get_executed_plan(query(spark, sample_tables))
    assert re.search(r"hashpartitioning\(user_id#\d+L, slice#", plan)
    assert not re.search("CartesianProduct|NestedLoop", plan)


def test_top_n_queries_apply_limit_per_task(spark, sample_tables):
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial",
        get_executed_plan(analytics.top_users(spark, sample_tables)),
    )
    assert "TakeOrderedAndProject" in get_executed_plan(
        streams.take_oldest(spark, sample_tables)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(analytics.conversion_funnel(spark, sample_tables))
    assert "In(event_type, [cart,click,purchase,view])" in plan
    assert (
        "ReadSchema: struct<timestamp:timestamp,user_id:bigint,event_type:string>"
        in plan
    )


@pytest.mark.parametrize("outer", [False, True])
def test_unnest_distributes_large_array_across_tasks(spark, outer):
    arrays_df = table(
        spark,
        "id int, numbers array<int>",
        [(1, list(range(20_001))), (2, [None]), (3, []), (4, None)],
    )
    exploded_df = unnest(arrays_df, "id", "numbers", "position", "number", outer=outer)
    assert to_sorted_tuples(exploded_df) == to_sorted_tuples(
        arrays_df.select("id", (posexplode_outer if outer else posexplode)("numbers"))
    )
    assert (
        exploded_df.filter("id = 1").select(spark_partition_id()).distinct().count() > 1
    )


def test_hot_key_is_distributed_across_slices(skewed):
    sliced_df = with_slices(
        skewed, col("time"), compute_slice_boundaries(skewed, col("time"))
    )
    assert (
        max(column(sliced_df.groupBy("key", SLICE).count(), "count"))
        < skewed.count() / 50
    )


@pytest.mark.parametrize(
    "cuts", [[], [2000.0], [float(boundary) for boundary in range(0, 4001, 37)]]
)
def test_sliced_windows_match_standard_windows_for_any_boundaries(skewed, cuts):
    df = skewed.dropna().withColumn("one", lit(1))
    key_window = Window.partitionBy("key")
    sliced_df = with_slices(df, col("time"), cuts)

    previous_df = with_previous_value(
        sliced_df, "key", [col("time"), col("id")], col("id")
    ).select("id", "previous")
    assert to_sorted_tuples(previous_df) == to_sorted_tuples(
        df.select("id", lag("id").over(key_window.orderBy("time", "id")))
    )

    running_df = with_running_aggregates(
        sliced_df, "key", "time", one=F.sum, id=F.max
    ).select("key", "time", "one", "id")
    expected_columns = [
        aggregate.over(key_window.orderBy("time"))
        for aggregate in (F.sum("one"), F.max("id"))
    ]
    assert to_sorted_tuples(running_df) == to_sorted_tuples(
        df.select("key", "time", *expected_columns)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(spark, skewed, how):
    lookup_df = spark.range(0, 500, 2).select(
        col("id").alias("key"), (col("id") + 1).alias("found")
    )
    assert 0 in find_hot_keys(skewed, "key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert to_sorted_tuples(
            skew_aware_join(skewed, lookup_df, "key", how)
        ) == to_sorted_tuples(skewed.join(lookup_df, "key", how))


def test_hot_partition_is_written_by_multiple_tasks(spark, skewed, work):
    df = skewed.select(
        "id", "time", coalesce(col("key") == 0, lit(False)).alias("is_hot")
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}):
        Zone(spark, work, df.schema, partition_by=("is_hot",)).append(df)
    assert sum(name.startswith("is_hot=true/") for name in list_data_files(work)) > 1


def test_outlier_days_get_separate_covering_ranges():
    assert covering_ranges([0, *range(19_000, 19_100, 2), 50_000], most=3) == [
        (0, 0),
        (19_000, 19_098),
        (50_000,) * 2,
    ]
    assert covering_ranges([], most=3) == []


def test_scratch_dir_uses_configured_shared_checkpoint_dir(spark):
    assert session.new_scratch_dir(spark).startswith(session.get_checkpoint_dir(spark))
    assert session.get_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()

    cluster_session = Mock(
        sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None), conf={}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert session.get_checkpoint_dir(cluster_session) == "hdfs:///shared"
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )
