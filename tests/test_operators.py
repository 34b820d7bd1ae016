"""Tests for joins, running aggregates, medians and sessionization against plain Python results."""

import random
import statistics
from datetime import datetime, timedelta
from itertools import accumulate, groupby

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, lit, spark_partition_id

from tests.support import (
    FORCE_SHUFFLE_CONF,
    configured,
    get_executed_plan,
    collect_tuples,
)
from vouchbook.operators.grouping import get_latest_per_key
from vouchbook.operators.joins import lookup
from vouchbook.operators.medians import median_by_group
from vouchbook.operators.ordered import (
    OrderedGroups,
    lead_value,
    group_max,
    group_sum,
    max_before,
    number_rows,
    lag_non_null,
    running_sum,
)
from vouchbook.operators.sessions import merge_partial_sessions, build_partial_sessions


@pytest.fixture(scope="module", autouse=True)
def scattered(spark):
    with configured(spark, FORCE_SHUFFLE_CONF):
        yield


@pytest.fixture(scope="module")
def events():
    """Return (key, position, value) tuples with one hot key and mostly null values."""
    rng = random.Random(3)
    keys = ["hot"] * 6 + ["a", "z", None, None]
    values = [None] * 20 + [1, 1, 2]
    return [(rng.choice(keys), position, rng.choice(values)) for position in range(200)]


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    return spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


def group_by_key(events):
    return [
        [row for row in events if row[0] == key] for key in {row[0] for row in events}
    ]


def create_ordered_groups(spark, events):
    df = spark.createDataFrame(events[::-1], "key string, position int, value int")
    return OrderedGroups.of(df, ["key"], ["position"])


def test_lookup_enables_skew_join_where_plain_join_does_not(rows):
    counts_df = rows.groupBy("key").count()
    plain_join_df, skew_join_df = (
        joined_df.groupBy("key").agg(F.sum(col("id") * col("count")))
        for joined_df in (
            rows.join(counts_df, "key", "left"),
            lookup(rows, counts_df, "key"),
        )
    )
    assert "skew=true" not in get_executed_plan(plain_join_df)
    assert "skew=true" in get_executed_plan(skew_join_df)
    assert sorted(collect_tuples(skew_join_df)) == sorted(collect_tuples(plain_join_df))


def test_chained_lookups_on_hot_key_each_use_skew_join(rows):
    keys_df = rows.select("key").distinct()
    joined_df = lookup(
        lookup(rows, keys_df, "key", "left_semi"),
        keys_df.withColumn("one", lit(1)),
        "key",
    )
    assert get_executed_plan(joined_df).count("skew=true") == 2


def test_hot_key_stays_split_when_lookup_table_is_empty_at_runtime(rows):
    empty_df = rows.groupBy("key").count().where("count > 20000")
    partition_sizes_df = (
        lookup(rows, empty_df, "key")
        .groupBy(spark_partition_id())
        .agg(count_distinct("id"))
    )
    assert max(size for _, size in collect_tuples(partition_sizes_df)) < 10_000


def test_lookup_null_safe_matching_is_opt_in(spark):
    df = spark.createDataFrame([(None,)], "key string")
    lookup_df = spark.createDataFrame([(None, 1), ("", 2)], "key string, value int")
    assert collect_tuples(lookup(df, lookup_df, "key")) == [(None, None)]
    assert collect_tuples(lookup(df, lookup_df, "key", nulls_match=True)) == [(None, 1)]


def test_latest_per_key_sorts_nulls_first_and_breaks_ties_by_value(spark):
    df = spark.createDataFrame(
        [("z", 1, None), ("b", 1, 5), ("c", 1, 5)], ["v", "k", "t"]
    )
    assert collect_tuples(get_latest_per_key(df, ["k"], ["t"])) == [("c", 1, 5)]


def test_hot_group_spans_multiple_partitions(spark, events):
    hot_key_df = create_ordered_groups(spark, events).blocked.where("key = 'hot'")
    assert hot_key_df.select(spark_partition_id()).distinct().count() > 3


def test_running_values_carry_across_block_boundaries(spark, events):
    position = col("position")
    value = col("value")
    result = create_ordered_groups(spark, events).with_values(
        so_far=running_sum(position),
        total=group_sum(position),
        before=lag_non_null(value),
        after=lead_value(position),
        record=max_before(value),
        top=group_max(position),
    )
    expected = set()
    for group in group_by_key(events):
        positions = [row[1] for row in group]
        for index, (row, running_total) in enumerate(zip(group, accumulate(positions))):
            prior_values = [value for _, _, value in group[:index] if value is not None]
            lag_and_lead = ([None, *prior_values][-1], [*positions, None][index + 1])
            max_values = (max(prior_values, default=None), positions[-1])
            expected.add(
                (*row, running_total, sum(positions), *lag_and_lead, *max_values)
            )
    assert set(collect_tuples(result.rows())) == expected


def test_run_starts_treats_consecutive_nulls_as_a_run(spark, events):
    starts_df = create_ordered_groups(spark, events).run_starts(col("value")).rows()
    runs = (
        run
        for group in group_by_key(events)
        for _, run in groupby(group, lambda row: row[2])
    )
    assert set(collect_tuples(starts_df)) == {next(run) for run in runs}


def test_number_rows_assigns_consecutive_numbers_in_sort_order(spark, events):
    df = spark.createDataFrame([row[1:] for row in events], "position int, value int")
    sorted_events = sorted(events, key=lambda row: (-(row[2] or 0), row[1]))
    expected = [
        (row_number, *row[1:]) for row_number, row in enumerate(sorted_events, 1)
    ]
    assert collect_tuples(number_rows(df, [desc("value")], "number")) == expected


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    strategies.lists(
        strategies.lists(strategies.none() | strategies.integers(-9, 9), min_size=1),
        min_size=8,
    )
)
def test_medians_are_exact(spark, groups):
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    histogram_df = (
        spark.createDataFrame(rows, "key int, value long")
        .groupBy("key", "value")
        .count()
    )
    medians = dict(
        collect_tuples(median_by_group(histogram_df, ["key"], "value", "count"))
    )
    for key, values in enumerate(groups):
        non_null_values = [value for value in values if value is not None]
        assert medians[key] == (
            statistics.median(non_null_values) if non_null_values else None
        )


def test_session_ends_only_when_inactivity_exceeds_gap(spark):
    gap = timedelta(minutes=30)
    start = datetime(2024, 3, 10, 1, 45)
    next_start = start + 3 * gap + timedelta(microseconds=1)
    timestamps = [start, start, start + gap, start + 2 * gap, next_start]
    events_df = spark.createDataFrame(
        [("k", ts) for ts in timestamps], "key string, time timestamp_ntz"
    )
    sessions_df = merge_partial_sessions(
        build_partial_sessions(events_df, "key", "time", gap), "key", gap
    )
    assert sorted(collect_tuples(sessions_df)) == [
        ("k", start, start + 2 * gap, 4),
        ("k", next_start, next_start, 1),
    ]
