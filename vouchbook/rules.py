"""Business rules of the referral programme that are not stored in tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# Mappings from ledger codes to the display labels used in reports.
BILLING_LABELS = {
    "COMMON": "有效拉新",
    "RENEWAL": "续租",
    "order_reward": "续租",
    "order_add": "特殊补单-首单",
}
TIER_LABELS = {"standard": "标准", "gold": "金牌", "diamond": "钻石"}
RECORD_LABELS = {
    "master": "主记录",
    "unbind_rentals": "退租",
    "adjustment": "调整单",
    "forfeiture": "作废",
}

# Keywords that classify an adjustment as a reversal: cancellation, rent refund, existing customer.
REVERSAL_KEYWORDS = ("退租", "租金退款", "老用户")

# Placeholders for a missing reason ("none") and a missing city or tier ("unknown").
NO_REASON = "无"
UNKNOWN = "未知"


@dataclass(frozen=True)
class Rules:
    """Labels, reversal keywords and the activity threshold.

    Entry types are always compared by label, so a ledger value that is already a label is
    treated the same as its code. A referrer is active with more than ``active_threshold``
    distinct new customers under one manager in one period.
    """

    billing_labels: Mapping[str, str] = field(default_factory=BILLING_LABELS.copy)
    tier_labels: Mapping[str, str] = field(default_factory=TIER_LABELS.copy)
    record_labels: Mapping[str, str] = field(default_factory=RECORD_LABELS.copy)
    reversal_keywords: tuple[str, ...] = REVERSAL_KEYWORDS
    no_reason: str = NO_REASON
    unknown: str = UNKNOWN
    active_threshold: int = 3

    def __post_init__(self) -> None:
        missing_codes = BILLING_LABELS.keys() - self.billing_labels.keys()
        missing_codes |= RECORD_LABELS.keys() - self.record_labels.keys()
        if missing_codes:
            raise ValueError(f"these codes need a label: {sorted(missing_codes)}")
        if isinstance(self.reversal_keywords, str) or not all(self.reversal_keywords):
            raise ValueError("reversal_keywords must be a list of non-empty words")
        if self.active_threshold < 0:
            raise ValueError("active_threshold must not be negative")


DEFAULT_RULES = Rules()
