"""Small input datasets for tests. All names, phone numbers and reasons are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.support import make_change_record, make_ledger_entry
from vouchbook.sources.schemas import ENTRY_FIELDS

_EARLY_CANCELLATION = {"record_type": "调整单", "adjust_reasons": "提前退租"}

# A ledger small enough to verify the reports by hand. Fields: id, order, referrer, invitee,
# manager, timestamp in 2024, and overrides for the default entry values.
_WORKED_LEDGER = [
    (1, "A", "ref1", "i1", "mgr1", "03-14 00:00:00", {}),
    (2, "B", "ref1", "i2", "mgr1", "03-14 09:00:00", {}),
    (3, "C", "ref1", "i3", "mgr1", "03-14 10:00:00", {"record_type": "unbind_rentals"}),
    (4, "D", "ref1", "i4", "mgr5", "03-14 23:59:59", {}),
    (5, "E", "ref1", "i1", "mgr1", "03-02 12:00:00", {}),
    (6, "F", "ref1", "i5", "mgr1", "03-15 00:00:00", {}),
    (7, "G", "ref1", "i6", "mgr1", "02-20 12:00:00", {}),
    (8, "H", "ref2", "i1", "mgr2", "03-03 12:00:00", {}),
    (9, "H", "ref2", "i1", "mgr2", "03-04 12:00:00", {"record_type": "adjustment"}),
    (10, "J", "ref2", "i7", "mgr2", "03-05 12:00:00", {}),
    (11, "J", "ref2", "i7", "mgr2", "03-06 12:00:00", _EARLY_CANCELLATION),
    (12, "X", "ref2", "i8", "mgr2", "03-07 12:00:00", {}),
    (13, "X", "ref2", "i2", "mgr2", "03-08 12:00:00", {"record_type": "forfeiture"}),
    (14, "K", "ref2", "i3", "mgr2", "03-09 12:00:00", {}),
    (
        15,
        "K",
        "ref2",
        "i3",
        "mgr2",
        "03-10",
        {"record_type": "unbind_rentals", "is_deleted": 1},
    ),
    (16, "L", "ref2", "i9", "mgr2", "03-14 12:00:00", {"order_type": "RENEWAL"}),
    (17, "M", "ref3", "i1", "mgr2", "03-14 13:00:00", {}),
    (18, "N", "ref4", "i1", "mgr3", "03-14 14:00:00", {}),
    (19, "O", "ref2", "i1", "mgr4", "02-01 12:00:00", {"order_type": "order_add"}),
    (20, "P", "ref5", "i1", "mgr4", "02-02 12:00:00", {}),
    (21, None, "ref1", "i9", "mgr1", "03-14 15:00:00", {}),
    (22, "Q", "ref1", "i9", "mgr1", "03-14 16:00:00", {"status": None}),
    (23, "S", "ref1", "i9", "mgr1", "03-14 17:00:00", {"status": "deleted"}),
    (24, "T", "ref1", "i9", None, "03-14 18:00:00", {}),
    (25, "U", "ref5", "i1", "mgr1", "03-01 00:00:00", {}),
    (26, "V", "ref5", "i7", "mgr1", "03-11 12:00:00", {}),
    (27, "W", "ref5", "i8", "mgr1", "03-12 12:00:00", {}),
    (28, "Y", "ref5", "i9", "mgr1", "03-13 12:00:00", {}),
]


def build_example_tables() -> dict[str, list]:
    """Build the example ledger with its lookup and rule tables."""
    key_columns = ("order_num", "openid", "invitee_openid", "biz_manager")
    names = {"ref1": "r1", "ref2": "r2", "ref3": "r3", "ref4": "r4", "ref5": None}
    names |= {"mgr1": "m1", "mgr2": "m2", "mgr3": "m3", "mgr4": "m4", "mgr5": "m1"}
    city_ids = {"ref1": 1, "ref2": 2, "ref3": 3, "ref5": 1}
    return {
        "rewards": [
            make_ledger_entry(
                reward_id, f"2024-{time}", **dict(zip(key_columns, keys)), **overrides
            )
            for reward_id, *keys, time, overrides in _WORKED_LEDGER
        ],
        "users": [(openid, name, None) for openid, name in names.items()],
        "referrers": [
            (openid, city, datetime(2024, 1, 1)) for openid, city in city_ids.items()
        ],
        "cities": [(1, "Alder"), (2, "Birch"), (3, "Cedar"), (4, "Dune")],
        "city_rules": [("Cedar", None, True), ("Dune", "Alder", False)],
        "override_orders": [("X",)],
        "manager_roster": [("m1",), ("m2",), ("m4",), ("m9",)],
    }


_NAMES = ["阿云", "Kite", "kite", " Kite", "", "007", "NULL"]
_NAMES += ['a,"b"', "two\r\nlines", "a\\", "🛵", "～"]
_REASONS = [None] * 4 + ["", " ", "改价", "提前退租", "并非租金退款", "老用户", "退 租"]
_REASONS += ["补差\n价" * 900]
_CODES = {
    "order_type": ["COMMON"] * 12
    + ["RENEWAL"] * 3
    + ["order_reward", "order_add", "有效拉新", "续租", "common", " COMMON", "", None],
    "channel_level": ["gold"] * 9
    + ["standard", "diamond", "Gold", "未知", "dİamond", None],
    "record_type": ["master"] * 14
    + ["adjustment"] * 3
    + [
        "unbind_rentals",
        "forfeiture",
        "主记录",
        "调整单",
        "作废",
        "Adjustment",
        "transfer",
        None,
    ],
    "status": ["paid", "pending", "settled", "frozen"] * 8
    + ["deleted", "DELETED", "deleted ", None],
    "is_deleted": [0] * 40 + [1, 2, None],
}
# A mix of valid and deliberately malformed values for the text import.
_NUMBER_TEXTS = [
    "7",
    "+7",
    "-007",
    " 12 ",
    "",
    None,
    "1.0",
    "1e3",
    "\t5",
    "5\n",
    "１２",
    "-",
] + [
    str(2**31),
    str(-(2**63)),
    str(2**63),
]
_TIME_TEXTS = [
    "2024-03-10 02:30:00",
    " 2024-02-29T23:59:59.123456 ",
    "0001-01-01",
    "1582-10-10",
    "0000-01-01",
    "2023-02-29",
    "2024-03-10 24:00:00",
    "2024-03-10 12:00",
    "2024-03-10 12:00:00Z",
    "2024-03-10 12:00:00.1234567",
    "2024-3-1",
    " ",
    None,
]


def generate_dirty_tables(seed: int, num_entries: int = 2500) -> dict[str, list]:
    """Generate tables with frequent nulls, ties, duplicates, malformed strings and hot keys."""
    rng = random.Random(seed)
    referrers = [f"account{i}" for i in range(14)] + [""]
    invitees = [f"account{i}" for i in range(260)] + [""]
    managers = [f"manager{i}" for i in range(6)]

    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    def make_timestamp(max_day: int = 78) -> datetime:
        # Use few distinct times of day so ties are common. 02:30 is in the DST gap on 2024-03-10.
        day = round(rng.triangular(-20, max_day, max_day - 6))
        minute = rng.choice([0, 150, 150, 180, 180, 181, 210, 1439.9999])
        return datetime(2024, 1, 1) + timedelta(days=day, minutes=minute)

    def make_entry(reward_id: int) -> dict:
        referrer_idx = min(
            rng.randrange(-6, len(referrers)), rng.randrange(len(referrers) + 9)
        )
        referrer_idx = max(referrer_idx, 0)
        order = rng.choice(
            [f"n{reward_id}"] * 12 + [f"n{rng.randrange(150)}"] * 4 + ["hot", ""]
        )
        return make_ledger_entry(
            reward_id,
            maybe_null(make_timestamp(20 if referrer_idx in (2, 3) else 78)),
            order_num=maybe_null(order.upper() if rng.random() < 0.05 else order),
            openid=maybe_null(referrers[referrer_idx]),
            invitee_openid=maybe_null(
                rng.choice(invitees[: rng.choice([20, 261, 261, 261])])
            ),
            biz_manager=maybe_null(
                managers[(referrer_idx + (rng.random() < 0.15)) % len(managers)]
            ),
            reward_city_id=maybe_null(rng.choice([1, 1, 2, 2, 3, 4, 6, 99] * 3 + [5])),
            order_amount=maybe_null(
                rng.choice([0, 9900, 12345, 2**40, rng.randrange(50000)])
            ),
            reward=maybe_null(
                rng.choice([-500, 0, 500, 501, 500, 50000, rng.randrange(900)])
            ),
            adjust_reasons=rng.choice(_REASONS),
            **{field: rng.choice(values) for field, values in _CODES.items()},
        )

    rewards = [make_entry(reward_id) for reward_id in range(-5, num_entries)]
    duplicates = rng.choices(rewards[:20], k=15)
    rewards += [
        {**entry, "reward_id": num_entries + i} for i, entry in enumerate(duplicates)
    ]
    rng.shuffle(rewards)

    changes = []
    for change_id in range(0, 450, 3):
        existing = rng.choice(rewards[: rng.choice([2, 60, 60])])
        change_type, row = rng.choice(
            [
                ("insert", make_entry(2 * num_entries + rng.randrange(40))),
                ("update", existing),
                ("update", {**existing, "status": rng.choice(_CODES["status"])}),
                ("update", make_entry(existing["reward_id"])),
                ("DELETE", existing),
                (
                    "delete",
                    {
                        "reward_id": rng.choice(
                            [existing["reward_id"], 2 * num_entries, -99]
                        )
                    },
                ),
            ]
        )
        changed_at = datetime(2024, 3, rng.choice([10, 17, 22])) + rng.randrange(
            3
        ) * timedelta(minutes=150)
        changes.append(
            make_change_record(change_id, change_type, changed_at.isoformat(), row)
        )
    changes += rng.choices(changes, k=20)
    rng.shuffle(changes)

    def make_user(openid: str | None) -> tuple:
        number = rng.randrange(400)
        phone = rng.choice(
            [f"000{number}", f"000-{number}", f"0 00{number}", "000", "n/a", None]
        )
        return openid, maybe_null(rng.choice(_NAMES)), phone

    def make_referrer(openid: str | None) -> tuple:
        return (
            openid,
            maybe_null(rng.choice([1, 2, 4] * 4 + [3, 5, 6, 99])),
            maybe_null(make_timestamp(40)),
        )

    duplicate_ids = [referrers[7], managers[5], *rng.sample(invitees[20:], 12)]
    users = [
        make_user(openid)
        for openid in [*invitees[:240], "", *managers, *duplicate_ids, None, None]
    ]
    tables = {
        "rewards": rewards,
        "reward_changes": changes,
        "reward_dump": [
            {
                "line_id": line_id,
                **{
                    name: rng.choice(_NUMBER_TEXTS[: rng.choice([6, 99])])
                    for name in ENTRY_FIELDS
                },
                "create_time": rng.choice(_TIME_TEXTS),
            }
            for line_id in range(200)
        ],
        "users": users + users[30:33],
        # Keep the two most active referrers in scope so the reports have enough data.
        "referrers": [(openid, 1, datetime(2023, 12, 1)) for openid in referrers[:2]]
        + [
            make_referrer(openid)
            for openid in [*referrers[2:12], *referrers[7:9], "idle", None]
        ],
        "cities": [*enumerate("甲乙丙丁丙", 1), (5, "戊"), (6, None), (None, "己")],
        "city_rules": [("丙", None, True), ("丁", "甲", False), ("甲", "乙", False)],
        "override_orders": [(f"n{rng.randrange(170)}",) for _ in range(60)]
        + [("",), ("none",)],
        "manager_roster": [(name,) for name in rng.choices(_NAMES, k=14)]
        + [("nobody",)],
    }

    def make_change_feed(rows: list[tuple]) -> list[tuple]:
        """Build a CDC feed with mixed change types, duplicates and out-of-order timestamps."""
        change_types = ["insert", "update", "update", "delete", "Insert"]
        records = [
            (
                change_id,
                rng.choice(change_types),
                datetime(2024, 3, rng.choice([10, 22, 23])),
                *row,
            )
            for change_id, row in enumerate(rows)
        ]
        return rng.sample(records + records[:3], len(records) + 3)

    changed_ids = [*invitees[230:250], *duplicate_ids, referrers[1], managers[2]]
    return tables | {
        "user_changes": make_change_feed(
            [make_user(openid) for openid in rng.choices(changed_ids, k=60)]
        ),
        "referrer_changes": make_change_feed(
            [make_referrer(openid) for openid in rng.choices(referrers[4:], k=12)]
        ),
        "city_changes": make_change_feed(
            [(2, "丙"), (5, "甲"), (5, "庚"), (99, "丁"), (99, None)]
        ),
        "override_changes": make_change_feed(
            [(f"n{rng.randrange(30)}",) for _ in range(30)]
        ),
    }
