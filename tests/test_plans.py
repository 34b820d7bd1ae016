"""Tests for physical plans on skewed data with broadcast joins disabled."""

import re
from datetime import date

import pytest

from tests.ledgers import generate_dirty_tables
from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_matches_reference,
    configured,
    get_executed_plan,
    largest_task_share,
    write_tables,
)
from vouchbook.plans.ledger.entries import decode_entries
from vouchbook.plans.ledger.lookups import enrich, expand_copies
from vouchbook.plans.ledger.orders import build_order_lifecycles
from vouchbook.plans.ledger.reconciliation import build_counted_detail
from vouchbook.plans.reports.managers import city_summary, compute_daily_kpis
from vouchbook.plans.sketches.samples import draw_audit_sample
from vouchbook.sources.tables import Tables
from vouchbook.streaming.ledger import OrderReconciliationStream

AS_OF = date(2024, 3, 15)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write dirty tables in which a third of the ledger rows belong to one order."""
    tables = generate_dirty_tables(seed=4)
    for row in tables["rewards"][::3]:
        row["order_num"] = "hot"
    return write_tables(tmp_path_factory.mktemp("hot"), **tables)


@pytest.fixture(scope="module")
def tables(spark, source):
    with configured(spark, FORCE_SHUFFLE_CONF):
        yield Tables.from_parquet(spark, source)


@pytest.fixture(scope="module")
def summary(tables):
    return city_summary(compute_daily_kpis(tables, AS_OF))


def test_city_summary_avoids_broadcasts_python_udfs_and_single_partitions(
    summary, source
):
    assert_matches_reference(summary, "city_summary", source)
    assert not re.search(
        "Broadcast|Cartesian|Python|SinglePartition", get_executed_plan(summary)
    )


def test_no_window_is_partitioned_by_order_id(summary):
    assert "windowspecdefinition(order_id" not in get_executed_plan(summary)


def test_scans_push_down_soft_delete_filters_and_prune_columns(summary, capsys):
    summary.explain("formatted")
    plan = capsys.readouterr().out
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan))
    assert not re.search("order_amount|channel_level|phone_num", read_schemas)
    ledger_filters = re.findall(r"rewards.parquet\]\nPushedFilters: (.*)", plan)
    assert ledger_filters
    assert all(
        "is_deleted,0" in filters and "status,deleted" in filters
        for filters in ledger_filters
    )


def test_enrichment_scans_ledger_once_and_reconciliation_twice(tables, capsys):
    def count_ledger_scans(df):
        df.explain("formatted")
        return capsys.readouterr().out.count("rewards.parquet]")

    assert count_ledger_scans(enrich(decode_entries(tables.rewards), tables)) == 1
    assert count_ledger_scans(build_counted_detail(tables)) == 2
    assert count_ledger_scans(city_summary(compute_daily_kpis(tables, AS_OF))) == 2


def test_micro_batch_uses_skew_joins_for_city_and_referrer(spark, tables, tmp_path):
    job = OrderReconciliationStream(tables, str(tmp_path / "output"))
    job.prepare()
    job.transform(tables.rewards).repartition(8).write.parquet(str(tmp_path / "batch"))
    plan = get_executed_plan(
        job.updated_orders(spark.read.parquet(str(tmp_path / "batch")))
    )
    assert {"reward_city_id", "referrer_id"} <= set(
        re.findall(r"\(skew=true\) \[(\w+)", plan)
    )


@pytest.mark.parametrize("order_by", [None, "key"])
def test_expand_copies_distributes_one_row_across_tasks(spark, tables, order_by):
    df = spark.range(1).selectExpr("hash(id) AS key", "1500L * 1500 AS copies")
    expanded_df = expand_copies(df, order_by)
    assert expanded_df.count() == 1500**2
    assert largest_task_share(expanded_df) < 0.3


def test_expand_copies_supports_counts_above_int32_max(spark):
    df = spark.range(1).selectExpr("id", "1500L * 1500 * 1500 AS copies")
    assert len(expand_copies(df).take(3)) == 3


def test_audit_sample_applies_group_limit_before_shuffle(tables, source):
    sample_df = draw_audit_sample(tables, AS_OF)
    assert_matches_reference(sample_df, "manager_audit_sample", source)
    assert re.search("WindowGroupLimit.*Partial", get_executed_plan(sample_df))


def test_chunked_aggregation_of_large_orders_matches_reference(tables, source):
    assert_matches_reference(
        build_order_lifecycles(tables.rewards, piece_size=7), "order_lifecycle", source
    )
