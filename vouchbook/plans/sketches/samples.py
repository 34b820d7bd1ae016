"""Deterministic sampling."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import concat, count, lit, row_number, sha2

from vouchbook.functions.nulls import all_not_null
from vouchbook.functions.periods import format_run_date
from vouchbook.plans.ledger.entries import has_billing_type
from vouchbook.plans.ledger.reconciliation import build_scoped_detail
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.tables import Tables
from vouchbook.storage.scratch import checkpoint


def draw_audit_sample(
    tables: Tables, as_of: date, sample_size: int = 20, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sample up to ``sample_size`` new-customer orders per manager, with sampling weights.

    Orders are ranked by a hash of the run date and order ID, so the sample is reproducible.
    """
    orders = checkpoint(
        build_scoped_detail(tables, ["manager_name", "order_id", "billing_type"], rules)
        .where(has_billing_type(rules, "COMMON") & all_not_null("manager_name"))
        .select("manager_name", "order_id")
        .distinct()
    )
    order_hash = sha2(concat(lit(f"{format_run_date(as_of)}:"), "order_id"), 256)
    sample_window = Window.partitionBy("manager_name").orderBy(order_hash, "order_id")
    # Spark pushes the row_number limit below the shuffle, so each task shuffles at most
    # ``sample_size`` orders per manager.
    sampled = orders.withColumn("draw_no", row_number().over(sample_window)).where(
        f"draw_no <= {sample_size}"
    )
    population_sizes = orders.groupBy("manager_name").agg(
        count("*").alias("population")
    )
    return sampled.join(population_sizes, "manager_name").selectExpr(
        "manager_name",
        "draw_no",
        "order_id",
        "population",
        f"population / least(population, {sample_size}) AS weight",
    )
