"""Tests for the jobs' shuffle volume with broadcast joins disabled."""

from datetime import date, datetime

import pytest

from tests.ledgers import build_example_tables
from tests.support import (
    make_change_record,
    configured,
    make_ledger_entry,
    create_df,
    get_write_shuffles,
    get_query_shuffles,
    write_tables,
)
from vouchbook.jobs.archive import archive_detail
from vouchbook.operators.ordered import number_rows
from vouchbook.plans.ledger.queries import reconciled_detail
from vouchbook.plans.reports.proposals import RuleProposal, compute_proposal_impact
from vouchbook.plans.trends.point_in_time import build_point_in_time_scorecards
from vouchbook.sources.tables import Tables
from vouchbook.streaming.feed import CitySummaryStream

AS_OF = date(2024, 3, 15)
IDS = range(100, 2100)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write the example tables plus many single-entry orders, each with a customer account."""
    tables = build_example_tables()
    tables["rewards"] += [
        make_ledger_entry(reward_id, "2024-01-10") for reward_id in IDS
    ]
    tables["users"] += [
        (f"customer{reward_id}", f"c{reward_id}", None) for reward_id in IDS
    ]
    tables["reward_changes"] = [
        make_change_record(
            1, "update", "2024-03-16", make_ledger_entry(100, reward=700)
        )
    ]
    tables["user_changes"] = [
        (1, "update", datetime(2024, 3, 16), "customer101", "renamed", None)
    ]
    return write_tables(tmp_path_factory.mktemp("long"), **tables)


@pytest.fixture(scope="module")
def tables(spark, source):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield Tables.from_parquet(spark, source)


def count_large_shuffles(shuffles, column=""):
    """Count the shuffles that include ``column`` and move most of the ledger or account rows."""
    assert shuffles
    return sum(
        row_count > len(IDS) / 2 and column in columns
        for row_count, columns in shuffles
    )


def test_replay_batch_count_does_not_grow_with_file_count(spark, tables, tmp_path):
    file_count = 6 * spark.sparkContext.defaultParallelism
    batch_sizes = []
    changes = [
        make_change_record(index, "update", "2024-03-16", make_ledger_entry(index))
        for index in range(file_count)
    ]
    changes_df = create_df(spark, "reward_changes", changes).coalesce(1)
    changes_df.write.option("maxRecordsPerFile", 1).parquet(
        f"{tmp_path}/reward_changes.parquet"
    )

    class RecordingStream(CitySummaryStream):
        def store(self, batch, batch_id, scratch):
            batch_sizes.append(batch.count())

    RecordingStream(tables, f"{tmp_path}/output", as_of=AS_OF).replay(
        str(tmp_path), batches=3
    )
    assert batch_sizes == [file_count // 3] * 3


def test_proposal_adds_no_ledger_shuffles(tables):
    def count_impact_shuffles(**proposals):
        return count_large_shuffles(
            get_write_shuffles(
                lambda: compute_proposal_impact(tables, AS_OF, proposals)
            )
        )

    lenient = RuleProposal(
        reversal_keywords=(), override_orders=tables.override_orders.limit(0)
    )
    assert 0 < count_impact_shuffles(lenient=lenient) == count_impact_shuffles()


def test_archive_does_not_shuffle_customers_in_manager_or_referrer_lookups(
    tables, tmp_path, monkeypatch
):
    shuffles = []

    def number_rows_spy(df, *args):
        shuffles.extend(get_query_shuffles(df))
        return number_rows(df, *args)

    monkeypatch.setattr("vouchbook.jobs.archive.number_rows", number_rows_spy)
    archive_detail(tables, str(tmp_path))
    lookup_shuffles = [
        (row_count, columns)
        for row_count, columns in shuffles
        if "order_id" not in columns
    ]
    assert (
        count_large_shuffles(lookup_shuffles, "manager_name")
        == count_large_shuffles(lookup_shuffles, "referrer_name")
        == 0
    )


def test_detail_is_not_shuffled_by_manager(spark, tables, source):
    shuffle_keys = ("order", "invitee", "referrer", "cost city", "time")
    assert count_large_shuffles(
        get_query_shuffles(reconciled_detail(spark, source)), "order_id"
    ) == len(shuffle_keys)


def test_point_in_time_scorecards_do_not_shuffle_unchanged_raw_entries_or_changes_per_date(
    spark, tables
):
    changes = [
        make_change_record(
            reward_id, "update", "2024-03-10", make_ledger_entry(reward_id)
        )
        for reward_id in IDS[:300]
    ]
    input_tables = tables.replacing(
        reward_changes=create_df(spark, "reward_changes", changes)
    )
    run_dates = [date(2024, 3, day) for day in range(16, 23)]
    shuffles = get_query_shuffles(
        build_point_in_time_scorecards(input_tables, run_dates)
    )
    assert count_large_shuffles(shuffles, "reward_id") == 0
