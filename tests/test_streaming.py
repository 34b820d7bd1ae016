"""Tests for late data, duplicate delivery and crash recovery in the streaming jobs."""

from datetime import date, datetime
from decimal import Decimal
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.ledgers import build_example_tables
from tests.support import (
    create_arrow_table,
    make_change_record,
    configured,
    make_ledger_entry,
    stopping_at_commit,
    collect_tuples,
    write_tables,
)
from vouchbook.plans.reports.managers import city_summary, compute_daily_kpis
from vouchbook.sources.tables import Tables
from vouchbook.streaming.alerts import (
    ActiveReferrerStream,
    BurstStream,
    QuickCancellationStream,
)
from vouchbook.streaming.feed import CitySummaryStream, HourlyActivityStream
from vouchbook.streaming.ledger import EnrichedLedgerStream, OrderReconciliationStream


@pytest.fixture
def deliver(spark, tmp_path):
    """Yield a helper that lands rows as one file and restarts a job, optionally crashing once."""
    tables = Tables.from_parquet(
        spark, write_tables(tmp_path / "tables", **build_example_tables())
    )
    landing_dir = tmp_path / "landing"
    file_ids = count()
    landing_dir.mkdir()

    def deliver_rows(job_class, rows, crash=None, **job_kwargs):
        def run_job():
            job = job_class(tables, str(tmp_path / "output"), **job_kwargs)
            job.follow(str(landing_dir), files_per_batch=1).awaitTermination()
            return job.result()

        pq.write_table(
            create_arrow_table(job_class.reads, rows),
            landing_dir / f"{next(file_ids)}.parquet",
        )
        if crash is not None:
            with crash, pytest.raises(StreamingQueryException, match="Stopped"):
                run_job()
        return run_job()

    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield deliver_rows


def test_inserts_are_appended_exactly_once_despite_redelivery_and_batch_retry(deliver):
    first_insert = make_change_record(
        1, "insert", "2024-03-16", make_ledger_entry(101, None)
    )
    second_batch = [
        first_insert,
        make_change_record(2, "update", "2024-03-16", make_ledger_entry(101, reward=1)),
        make_change_record(
            3, "insert", "2024-03-16", make_ledger_entry(102, is_deleted=1)
        ),
        make_change_record(
            0, "insert", "2020-01-01", make_ledger_entry(103, openid="nobody")
        ),
    ]
    deliver(
        EnrichedLedgerStream,
        [first_insert, first_insert],
        stopping_at_commit("table", after=True),
    )
    result_df = deliver(EnrichedLedgerStream, second_batch)[
        "change_id", "referrer_name", "reward_amount"
    ]
    assert sorted(collect_tuples(result_df)) == [
        (0, None, Decimal(5)),
        (1, "r1", Decimal(5)),
    ]


def test_retained_master_entry_is_retracted_when_second_entry_arrives(deliver):
    bookings = [
        make_ledger_entry(1, order_num="A"),
        make_ledger_entry(2, order_num="X"),
    ]
    assert sorted(collect_tuples(deliver(OrderReconciliationStream, bookings))) == [
        ("A", 1, False, 1, Decimal(5), 1),
        ("X", 1, True, 1, Decimal(5), 2),
    ]
    late_entries = [
        make_ledger_entry(3, None, order_num="A", record_type="作废"),
        make_ledger_entry(4, "2020-01-01", order_num="X"),
    ]
    orders_df = deliver(
        OrderReconciliationStream, late_entries, stopping_at_commit("table")
    )
    assert sorted(collect_tuples(orders_df)) == [
        ("A", 2, False, 0, Decimal(0), None),
        ("X", 2, True, 1, Decimal(5), 2),
    ]


def test_city_without_managers_is_removed_and_not_restored_by_stale_update(deliver):
    job_kwargs = {"as_of": date(2024, 3, 15)}
    deletion = make_change_record(9, "delete", "2024-03-16", {"reward_id": 18})
    stale_update = make_change_record(
        5,
        "update",
        "2024-03-17",
        make_ledger_entry(18, openid="ref4", biz_manager="mgr3"),
    )
    crash = stopping_at_commit("summary", spared=1)
    summary_df = deliver(CitySummaryStream, [deletion], crash, **job_kwargs)
    expected = [("Alder", 2, 1, 2, 1, 2, 1, 4, 7), ("Birch", 1, 1, 1, 0, 0, 0, 0, 3)]
    assert sorted(collect_tuples(summary_df)) == expected
    assert (
        sorted(collect_tuples(deliver(CitySummaryStream, [stale_update], **job_kwargs)))
        == expected
    )


def test_city_summary_refreshes_for_each_run_date_without_input_files(spark, tmp_path):
    tables = Tables.from_parquet(
        spark, write_tables(tmp_path / "tables", **build_example_tables())
    )
    (tmp_path / "landing").mkdir()
    for as_of in (date(2024, 3, 15), date(2024, 3, 16)):
        job = CitySummaryStream(tables, str(tmp_path / "output"), as_of=as_of)
        job.follow(str(tmp_path / "landing"), files_per_batch=1).awaitTermination()
        expected_df = city_summary(compute_daily_kpis(tables, as_of))
        assert sorted(collect_tuples(job.result())) == sorted(
            collect_tuples(expected_df)
        )


def test_late_change_updates_its_hourly_aggregate(deliver):
    early_change = make_change_record(
        1, "update", "2024-03-10 02:10", make_ledger_entry(1, "2024-03-10")
    )
    late_change = make_change_record(
        2, "update", "2024-03-10 02:59", make_ledger_entry(2, "2024-03-09", status=None)
    )
    deliver(
        HourlyActivityStream,
        [early_change, make_change_record(3, "delete", "2024-03-20", {"reward_id": 3})],
    )
    hourly_df = deliver(
        HourlyActivityStream, [late_change, early_change], stopping_at_commit("table")
    )
    assert sorted(collect_tuples(hourly_df)) == [
        (datetime(2024, 3, 10, 2), "update", 2, 1, 1, datetime(2024, 3, 9)),
        (datetime(2024, 3, 20), "delete", 1, 0, 0, None),
    ]


def test_alert_fires_on_fourth_customer_and_late_entries_update_its_timestamp(deliver):
    def make_acquisitions(**day_by_invitee):
        return [
            make_ledger_entry(0, datetime(2024, 3, day), invitee_openid=invitee)
            for invitee, day in day_by_invitee.items()
        ]

    group_key = (date(2024, 3, 1), "mgr1", "ref1")
    assert deliver(
        ActiveReferrerStream, make_acquisitions(a=10, b=11, c=12) * 2
    ).isEmpty()
    crash = stopping_at_commit("table", after=True)
    alerts_df = deliver(
        ActiveReferrerStream, make_acquisitions(a=20, d=13, e=14), crash
    )
    assert collect_tuples(alerts_df) == [(*group_key, datetime(2024, 3, 13), 5)]
    alerts_df = deliver(ActiveReferrerStream, make_acquisitions(e=1))
    assert collect_tuples(alerts_df) == [(*group_key, datetime(2024, 3, 12), 5)]


def test_reversals_are_matched_to_late_arriving_booking(deliver):
    timestamps = [
        "03-04 11:59:59",
        "03-04 12:00",
        "03-11 12:00",
        "03-11 12:00:00.000001",
    ]
    reversals = [
        make_ledger_entry(
            reward_id, f"2024-{ts}", order_num="A", record_type="forfeiture"
        )
        for reward_id, ts in enumerate(timestamps)
    ]
    assert deliver(QuickCancellationStream, reversals).isEmpty()
    booking = make_ledger_entry(9, "2024-03-04 12:00", order_num="A")
    pairs_df = deliver(
        QuickCancellationStream, [booking], stopping_at_commit("table", after=True)
    )
    assert sorted(collect_tuples(pairs_df["master_id", "reversal_id"])) == [
        (9, 1),
        (9, 2),
    ]


def test_late_entry_merges_two_bursts_without_leaving_stale_rows(deliver):
    ten_am = datetime(2024, 3, 1, 10)
    eleven_am = datetime(2024, 3, 1, 11)
    bookings = [make_ledger_entry(n, ten_am) for n in range(4)] + [
        make_ledger_entry(n, eleven_am) for n in range(3, 7)
    ]
    assert sorted(collect_tuples(deliver(BurstStream, bookings))) == [
        ("ref1", ten_am, ten_am, 4, 4),
        ("ref1", eleven_am, eleven_am, 4, 4),
    ]
    late_entry = make_ledger_entry(9, "2024-03-01 10:30", invitee_openid=None)
    bursts_df = deliver(BurstStream, [late_entry], stopping_at_commit("table"))
    assert collect_tuples(bursts_df) == [("ref1", ten_am, eleven_am, 9, 7)]


def test_multi_file_table_is_replayed_in_place_exactly_once(spark, tmp_path):
    table_dir = tmp_path / "rewards.parquet"
    table_dir.mkdir()
    for reward_id, record_type in enumerate(["forfeiture", "master", "unbind_rentals"]):
        rows = [make_ledger_entry(reward_id, order_num="A", record_type=record_type)]
        pq.write_table(
            create_arrow_table("rewards", rows), table_dir / f"{reward_id}.parquet"
        )
    job = QuickCancellationStream(
        Tables.from_parquet(spark, str(tmp_path)), str(tmp_path / "out")
    )
    for _ in range(2):
        pairs_df = job.replay(str(tmp_path))["master_id", "reversal_id"]
        assert sorted(collect_tuples(pairs_df)) == [(1, 0), (1, 2)]
    assert job.table.version() == 3
    assert not (tmp_path / "out" / "landing").exists()
