"""Tests for the audit, finance, trend and cohort queries against hand-calculated results.

All names and phone numbers are fictional. Reconciliation keeps entries 1 to 6, 12 and 14, and entry
12 belongs to an excluded city.
"""

from datetime import date, datetime

import pytest

from tests.support import (
    make_change_record,
    make_ledger_entry,
    prefetch_results,
    collect_tuples,
    write_tables,
)
from vouchbook.catalog import get_builtin_queries

QUERIES = get_builtin_queries()
JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))
JAN_10, JAN_20 = (datetime(2024, 1, day) for day in (10, 20))
MAR_10, MAR_12, MAR_13, MAR_14 = (datetime(2024, 3, day) for day in (10, 12, 13, 14))
NEW = "有效拉新"
RENEWED = "续租"
GOLD = "金牌"
MASTER = "主记录"
RENEWAL = {"order_type": "RENEWAL"}

# Fields: ID, order, referrer, invitee, manager, timestamp and overrides. The default is a paid
# booking in Dune with a price of 100.00 and a reward of 5.00.
LEDGER = [
    (1, "A", "ann", "c1", "kite", JAN_10, {}),
    (2, "B", "ann", "c2", "kite", JAN_10, {}),
    (3, "C", "ann", "c3", "kite", JAN_10, {}),
    (4, "c", "ann", "c4", "kite2", JAN_20, {"status": "pending"}),
    (5, "E", "ann", "c1", "kite", MAR_14, RENEWAL),
    (
        6,
        "F",
        "bob",
        "c2",
        "moss",
        MAR_10,
        dict(reward=3000, reward_city_id=2, status="frozen"),
    ),
    (7, "G", "bob", "c5", "moss", MAR_10, {}),
    (
        8,
        "G",
        "bob",
        "c5",
        "moss",
        MAR_12,
        {"record_type": "unbind_rentals", "reward": -200},
    ),
    (9, "H", "bob", "c6", "moss", MAR_14, {}),
    (10, "H", "bob", "c6", "moss", MAR_14, {}),
    (11, "I", "bob", "twice", "moss", MAR_14, {}),
    (12, "J", "cy", "cy", "moss", MAR_14, {"channel_level": "Gold"}),
    (13, "X", "bob", "c3", "kite", MAR_13, RENEWAL),
    (
        14,
        "X",
        "bob",
        "c3",
        "kite",
        MAR_14,
        {**RENEWAL, "record_type": "adjustment", "reward": 800},
    ),
    (15, "K", "ann", "c9", "kite", MAR_14, {"is_deleted": 1}),
]
LOOKUPS = {
    "users": [
        ("ann", "Ann", "111"),
        ("bob", "Bob", "222"),
        ("cy", "Cy", None),
        ("kite", "Kite", None),
        ("kite2", "Kite", None),
        ("moss", "Moss", None),
        ("c1", "One", "1-11"),
        ("twice", "Tw", None),
        ("twice", "Ice", None),
    ],
    "referrers": [
        ("ann", 1, datetime(2024, 1, 1)),
        ("bob", 1, JAN_20),
        ("cy", 3, datetime(2024, 2, 1)),
        ("idle", 9, JAN_10),
    ],
    "cities": [(1, "Alder"), (2, "Birch"), (3, "Cedar"), (4, "Dune")],
    "city_rules": [("Cedar", None, True), ("Dune", "Alder", False)],
    "override_orders": [("X",), ("h",)],
    "manager_roster": [("Kite",), ("moss ",)],
    "reward_changes": [
        make_change_record(1, "delete", "2024-03-17 09:00", {"reward_id": 5})
    ],
}


def days(month, first_day, last_day, *row):
    return [(month.replace(day=day), *row) for day in range(first_day, last_day + 1)]


EXPECTED = {
    "ledger_row_disposition": [
        *((reward_id, "reported", 1, 1) for reward_id in (1, 2, 3, 4, 5, 6, 14)),
        *((reward_id, "abnormal", 1, 0) for reward_id in (7, 8, 9, 10)),
        (11, "abnormal", 2, 0),
        (12, "excluded_city", 1, 1),
        (13, "superseded", 1, 0),
        (15, "deleted_flag", 0, 0),
    ],
    "repeated_lookup_keys": [("users", "twice", 2, 2, 1, 1)],
    "orphan_references": [
        *(
            (name, 14, 0, 0, 0)
            for name in ("cost_city", "referrer", "signup", "manager")
        ),
        ("invitee", 14, 0, 10, 5),
        ("home_city", 4, 0, 1, 1),
    ],
    "double_submitted_entries": [(10, 9, "H", 500, 2)],
    "override_candidates": [
        ("H", 2, 2, True, MAR_14, "several_entries"),
        ("I", 1, 1, True, MAR_14, "repeated_lookup_key"),
    ],
    "unmapped_codes": [("channel_level", "Gold", 1, MAR_14, MAR_14, "gold")],
    "manager_name_audit": [
        ("Kite", True, 6, 2, MAR_14, None),
        ("Moss", False, 2, 1, MAR_14, "moss "),
        ("moss ", True, 0, 0, None, None),
    ],
    "city_double_counting": [("Alder", 3, 2, 1, 1)],
    "case_blind_reconciliation": [
        (1, "A", NEW, GOLD, MASTER, True),
        (2, "B", NEW, GOLD, MASTER, True),
        (5, "E", RENEWED, GOLD, MASTER, True),
        (6, "F", NEW, GOLD, MASTER, True),
        (10, "H", NEW, GOLD, MASTER, False),
        (12, "J", NEW, GOLD, MASTER, True),
        (14, "X", RENEWED, GOLD, "调整单", True),
    ],
    "report_restatement": [
        (JAN_10.date(), "Kite", 3, 3, 0),
        (JAN_20.date(), "Kite", 1, 1, 0),
        (MAR_10.date(), "Moss", 2, 1, 1),
    ],
    "cost_city_spend": [
        (3, "Alder", JAN, NEW, 4, 4, 400, 20),
        (3, "Alder", MAR, NEW, 1, 1, 100, 5),
        (3, "Alder", MAR, RENEWED, 2, 2, 200, 13),
        (3, "Birch", MAR, NEW, 1, 1, 100, 30),
        (2, "Alder", JAN, None, 4, 4, 400, 20),
        (2, "Alder", MAR, None, 3, 3, 300, 18),
        (2, "Birch", MAR, None, 1, 1, 100, 30),
        (1, "Alder", None, None, 7, 7, 700, 38),
        (1, "Birch", None, None, 1, 1, 100, 30),
        (0, None, None, None, 8, 8, 800, 68),
    ],
    "cross_city_costs": [
        ("Alder", "Alder", 6, 2, 33, 6 / 7, False),
        ("Cedar", "Alder", 1, 1, 5, 1 / 7, True),
        ("Alder", "Birch", 1, 1, 30, 1.0, True),
    ],
    "channel_tier_economics": [
        (JAN, GOLD, 1, 4, 400, 20, 5.0, 100.0),
        (MAR, GOLD, 2, 1, 300, 43, 43.0, 100.0),
        (MAR, "Gold", 1, 1, 100, 5, 5.0, 100.0),
    ],
    "referrer_payout_statement": [
        ("ann", JAN, 4, 20, 0, 0, 20, 20),
        ("ann", MAR, 1, 0, 5, 0, 5, 25),
        ("bob", MAR, 2, 30, 8, 0, 38, 38),
        ("cy", MAR, 1, 5, 0, 0, 5, 5),
    ],
    "unpaid_reward_aging": [
        ("pending", "up to 60 days", 1, 1, 5),
        ("frozen", "up to 30 days", 1, 1, 30),
    ],
    "reward_concentration": [
        ("Alder", 2, 63, 38 / 63, 38 / 63, 13 / 126),
        ("Cedar", 1, 5, 1.0, 1.0, 0.0),
    ],
    "reward_outliers": [(6, "COMMON", "gold", 3000, 9, 500.0, 6.0)],
    "reversal_rates": [
        ("kite", JAN, 3, 0, 0.0, None),
        ("kite2", JAN, 1, 0, 0.0, None),
        ("kite", MAR, 2, 0, 0.0, None),
        ("moss", MAR, 5, 1, 0.2, 48.0),
    ],
    "reward_clawbacks": [("G", 1, MAR_12, 5, 2, 3)],
    "renewal_credit_check": [
        (5, "c1", "ann", MAR_14, 1, "ann", JAN_10, "same_referrer"),
        (14, "c3", "bob", MAR_14, 3, "ann", JAN_10, "other_referrer"),
    ],
    "contested_invitees": [("c2", 2, 2, "ann", JAN_10, "bob", MAR_10, 30)],
    "self_referral_suspects": [
        (1, "ann", "c1", 500, "same_phone"),
        (12, "cy", "cy", 500, "same_account"),
    ],
    "daily_kpi_history": [
        *days(JAN, 11, 11, "Kite", 1, 1, 0, 0, 0, 3, 3),
        *days(JAN, 12, 20, "Kite", 0, 1, 0, 0, 0, 0, 3),
        *days(JAN, 21, 21, "Kite", 1, 1, 0, 1, 1, 1, 4),
        *days(JAN, 22, 31, "Kite", 0, 1, 0, 1, 1, 0, 4),
        *days(MAR, 15, 15, "Kite", 2, 2, 0, 0, 0, 0, 0),
        *days(MAR, 16, 31, "Kite", 0, 2, 0, 0, 0, 0, 0),
        *days(MAR, 11, 11, "Moss", 1, 1, 0, 0, 0, 1, 1),
        *days(MAR, 12, 31, "Moss", 0, 1, 0, 0, 0, 0, 1),
    ],
    "point_in_time_scorecard": [
        *days(MAR, 16, 17, "Alder", "Kite", 0, 2, 0, 0, 0, 0, 0),
        *days(MAR, 18, 22, "Alder", "Kite", 0, 1, 0, 0, 0, 0, 0),
    ],
    "monthly_active_movement": [
        ("Kite", JAN, 1, 0, 1, 0, 1),
        ("Kite", FEB, 0, 0, 0, 1, -1),
    ],
    "rolling_city_acquisitions": [
        ("Alder", JAN_10.date(), 3, 3, 3),
        ("Alder", JAN_20.date(), 1, 1, 4),
        ("Alder", MAR_10.date(), 1, 1, 1),
    ],
    "top_referrers_per_city": [
        ("Alder", JAN, 1, "ann", 4, None),
        ("Alder", MAR, 1, "bob", 1, None),
    ],
    "referrer_cohort_retention": [
        (JAN, 0, 3, 1, 1 / 3),
        (JAN, 2, 3, 1, 1 / 3),
        (FEB, 1, 1, 1, 1.0),
    ],
    "referrer_activation_funnel": [(JAN, 3, 2, 1, 29.5), (FEB, 1, 1, 0, 42.0)],
    "invitee_renewal_cohorts": [(JAN, 2, 4, 2, 200, 50.0)],
    "dormant_referrers": [("ann", "Kite", JAN_20, 55, 1, 4)],
    "referrer_assignment_history": [
        ("ann", 1, "kite", "gold", JAN_10, JAN_20, 3),
        ("ann", 2, "kite2", "gold", JAN_20, MAR_14, 1),
        ("ann", 3, "kite", "gold", MAR_14, None, 1),
        ("bob", 1, "moss", "gold", MAR_10, MAR_13, 2),
        ("bob", 2, "kite", "gold", MAR_13, MAR_14, 1),
        ("bob", 3, "moss", "gold", MAR_14, None, 3),
        ("cy", 1, "moss", "Gold", MAR_14, None, 1),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    key_columns = ("order_num", "openid", "invitee_openid", "biz_manager")
    rewards = [
        make_ledger_entry(
            reward_id,
            time,
            order_amount=10000,
            **dict(zip(key_columns, keys)),
            **overrides
        )
        for reward_id, *keys, time, overrides in LEDGER
    ]
    source = write_tables(tmp_path_factory.mktemp("worked"), rewards=rewards, **LOOKUPS)
    return prefetch_results(
        request, lambda name: collect_tuples(QUERIES[name](spark, source))
    )


def round_rows(rows):
    return {
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    }


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(name, results):
    rows = results[name].result()
    assert round_rows(rows) == round_rows(EXPECTED[name])
    assert len(rows) == len(EXPECTED[name])


def test_paid_adjustment_restates_clawback_amount(spark, tmp_path):
    def make_order(order_num, *entries):
        return [
            make_ledger_entry(
                10 * ord(order_num) + i,
                order_num=order_num,
                record_type=record_type,
                status=status,
                reward=reward,
            )
            for i, (record_type, status, reward) in enumerate(entries)
        ]

    adjustment = ("adjustment", "paid", 800)
    forfeiture = ("forfeiture", "paid", 0)
    rewards = [
        *make_order("A", ("master", "pending", 500), adjustment, forfeiture),
        *make_order(
            "B",
            ("master", "paid", 500),
            adjustment,
            ("unbind_rentals", "pending", -500),
        ),
        *make_order(
            "C", ("master", "paid", 500), ("adjustment", "pending", 900), forfeiture
        ),
        *make_order(
            "D", ("master", "paid", 900), adjustment, ("unbind_rentals", "frozen", -800)
        ),
    ]
    clawbacks_df = QUERIES["reward_clawbacks"](
        spark, write_tables(tmp_path, rewards=rewards)
    )
    amounts_df = clawbacks_df["order_num", "paid", "taken_back", "outstanding"]
    assert sorted(collect_tuples(amounts_df)) == [
        ("A", 8, 0, 8),
        ("B", 8, 5, 3),
        ("C", 5, 0, 5),
    ]
