"""Referral-programme analytics on PySpark.

A *referrer* earns a reward for referring an *invitee*, and the referral is attributed to a sales
*manager*. This package reconciles the reward ledger and builds reports, audits and models from it.
"""

from vouchbook.jobs.daily_report import read_report, run_daily_report
from vouchbook.rules import Rules
from vouchbook.session import session_builder
from vouchbook.sources.tables import Tables

__all__ = ["Rules", "Tables", "read_report", "run_daily_report", "session_builder"]
