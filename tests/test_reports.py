"""Tests for the ledger rules and the three reports against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.ledgers import build_example_tables
from tests.support import make_ledger_entry, collect_tuples, write_tables
from vouchbook.functions.periods import Period
from vouchbook.plans.ledger.lookups import expand_copies
from vouchbook.plans.ledger.reconciliation import (
    build_counted_detail,
    build_scoped_detail,
)
from vouchbook.plans.reports.managers import (
    city_summary,
    compute_daily_kpis,
    build_kpi_detail,
    manager_scorecard,
    compute_period_kpis,
)
from vouchbook.plans.reports.referrers import REFERRER_INPUT_COLUMNS, referrer_report
from vouchbook.rules import BILLING_LABELS, DEFAULT_RULES, Rules
from vouchbook.sources.tables import Tables

AS_OF = date(2024, 3, 15)
EXPECTED_RETAINED_IDS = [
    1,
    2,
    3,
    4,
    5,
    6,
    7,
    9,
    13,
    14,
    16,
    17,
    18,
    19,
    20,
    24,
    25,
    26,
    27,
    28,
]


@pytest.fixture
def example():
    return build_example_tables()


@pytest.fixture
def tables(spark, tmp_path, example):
    """Return a factory that writes and loads the example tables, including the test's edits."""
    return lambda: Tables.from_parquet(spark, write_tables(tmp_path, **example))


def update_reward(example, reward_id, **updates):
    example["rewards"][reward_id - 1].update(updates)


def get_retained_ids(tables, rules=DEFAULT_RULES):
    detail_df = expand_copies(build_counted_detail(tables, ["reward_id"], rules))
    return sorted(row.reward_id for row in detail_df.collect())


def kpis_by_manager(tables, as_of=AS_OF, rules=DEFAULT_RULES):
    return {
        row.manager_name: row
        for row in compute_daily_kpis(tables, as_of, rules).collect()
    }


def test_detail_retains_expected_entries_with_cost_city_and_amounts(tables):
    columns = [
        "reward_id",
        "cost_city",
        "order_amount",
        "reward_amount",
        "channel_tier",
    ]
    assert sorted(collect_tuples(build_counted_detail(tables(), columns))) == [
        (reward_id, "Alder", Decimal("123.45"), Decimal("5.00"), "金牌", 1)
        for reward_id in EXPECTED_RETAINED_IDS
    ]


def test_city_summary(tables):
    assert collect_tuples(city_summary(compute_daily_kpis(tables(), AS_OF))) == [
        ("Alder", 2, 1, 2, 1, 2, 1, 4, 7),
        ("Birch", 1, 1, 1, 0, 0, 0, 0, 3),
        ("未知", 1, 1, 1, 0, 0, 0, 1, 1),
    ]


def test_scorecard_includes_inactive_managers_and_excludes_unlisted_or_unknown(tables):
    input_tables = tables()
    assert collect_tuples(
        manager_scorecard(
            compute_daily_kpis(input_tables, AS_OF), input_tables.manager_roster
        )
    ) == [
        ("Alder", "m1", 1, 2, 1, 2, 1, 4, 7),
        ("Alder", "m4", 0, 0, 0, 0, 0, 0, 0),
        ("Birch", "m2", 1, 1, 0, 0, 0, 0, 3),
    ]


def test_referrer_report_includes_run_date_in_monthly_count(tables):
    assert collect_tuples(
        referrer_report(build_scoped_detail(tables(), REFERRER_INPUT_COLUMNS), AS_OF)
    ) == [
        ("Alder", "r1", "m1", datetime(2024, 1, 1), 5, 4, 6),
        ("Birch", "r2", "m2", datetime(2024, 1, 1), 3, 0, 3),
    ]


def test_month_to_date_is_empty_and_net_active_is_negative_on_first_of_month(
    example, tables
):
    for reward_id in (1, 2, 3, 4):
        update_reward(example, reward_id, create_time=datetime(2024, 2, 29, 12))
    kpis = kpis_by_manager(tables(), date(2024, 3, 1))
    assert tuple(kpis.pop("m1"))[2:] == (1, 0, 1, 0, -1, 4, 0)
    assert {name: set(row[2:]) for name, row in kpis.items()} == {
        "m2": {0},
        "m3": {0},
        "m4": {0},
    }


def test_duplicate_account_drops_single_entry_orders_and_duplicates_adjustments(
    example, tables
):
    example["users"] += [("ref1", "r1", None), ("ref2", "other name", None)]
    assert get_retained_ids(tables()) == [9, 9, 13, 17, 18, 20, 25, 26, 27, 28]


def test_non_reversal_adjustments_are_retained_for_cancelled_orders(example, tables):
    example["rewards"] += [
        make_ledger_entry(
            29, order_num="H", record_type="adjustment", adjust_reasons="退 租"
        ),
        make_ledger_entry(30, order_num="H", record_type="unbind_rentals"),
        make_ledger_entry(31, order_num="H", record_type=None),
    ]
    assert get_retained_ids(tables()) == [*EXPECTED_RETAINED_IDS, 29]


def test_override_order_breaks_ties_by_id_then_smallest_values(example, tables):
    update_reward(example, 12, create_time=datetime(2024, 3, 8, 12))
    example["rewards"].append(make_ledger_entry(29, None, order_num="X"))
    example["users"] += [
        ("i2", "b", "1"),
        ("i2", "a", "3"),
        ("i2", "a", "2"),
        ("mgr2", None, None),
    ]
    example["referrers"].append(("ref2", 1, datetime(2024, 2, 2)))
    columns = [
        "order_id",
        "reward_id",
        "invitee_phone",
        "referrer_created_at",
        "manager_name",
    ]
    override_df = build_counted_detail(tables(), columns).where("order_id = 'X'")
    assert collect_tuples(override_df) == [
        ("X", 13, "2", datetime(2024, 2, 2), None, 1)
    ]


def test_clearing_overrides_drops_override_order_and_still_excludes_null_order(
    example, tables
):
    example["override_orders"] = []
    assert get_retained_ids(tables()) == [
        reward_id for reward_id in EXPECTED_RETAINED_IDS if reward_id != 13
    ]


def test_city_summary_counts_a_person_once_per_manager(example, tables):
    update_reward(example, 20, create_time=datetime(2024, 3, 10))
    alder = city_summary(compute_daily_kpis(tables(), AS_OF)).first()
    assert (alder.city, alder.mtd_referrers, alder.mtd_acquired) == ("Alder", 3, 8)


def test_acquisitions_include_stored_labels_and_exclude_wrong_case_codes(
    example, tables
):
    update_reward(example, 1, order_type="有效拉新")
    update_reward(example, 2, order_type="common")
    m1 = kpis_by_manager(tables())["m1"]
    assert (m1.yd_acquired, m1.yd_active) == (3, 0)


def test_keywords_labels_and_threshold_are_configurable(tables):
    rules = Rules(
        billing_labels={**BILLING_LABELS, "COMMON": "new", "RENEWAL": "new"},
        reversal_keywords=(),
        unknown="nowhere",
        active_threshold=0,
    )
    input_tables = tables()
    assert get_retained_ids(input_tables, rules) == sorted([*EXPECTED_RETAINED_IDS, 11])
    kpis = kpis_by_manager(input_tables, rules=rules)
    assert (kpis["m2"].yd_acquired, kpis["m2"].yd_active, kpis["m3"].city) == (
        1,
        1,
        "nowhere",
    )


def test_period_kpis_support_overlaps_open_ends_and_arbitrary_names(tables):
    periods = {
        "from the 15th": Period(AS_OF),
        "Feb. `24": Period(date(2024, 2, 1), date(2024, 3, 1)),
        "2 Feb": Period(date(2024, 2, 2), date(2024, 2, 3)),
    }
    assert sorted(
        collect_tuples(
            compute_period_kpis(build_kpi_detail(tables(), periods), periods)
        )
    ) == [
        ("2 Feb", "m4", 1, 1, 0),
        ("Feb. `24", "m1", 1, 1, 0),
        ("Feb. `24", "m4", 2, 1, 0),
        ("from the 15th", "m1", 1, 1, 0),
    ]


@pytest.mark.parametrize(
    "settings",
    [
        {"billing_labels": {}},
        {"reversal_keywords": "退租"},
        {"reversal_keywords": ("",)},
    ],
)
def test_invalid_rules_are_rejected(settings):
    with pytest.raises(ValueError):
        Rules(**settings)
