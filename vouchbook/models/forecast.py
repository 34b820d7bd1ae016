"""Forecasts of daily new-customer orders per city.

A single city's daily counts are too noisy to estimate trend or weekly seasonality. Both are fitted
on the whole programme, and the forecast is then allocated to cities by their recent order share.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, date_add, datediff, expr, lit

from vouchbook.functions.periods import day_of
from vouchbook.operators.joins import lookup
from vouchbook.plans.ledger.entries import filter_new_customer_bookings
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.storage.scratch import checkpoint

_BASELINE_DAYS = 28
_TREND_WEEKS = 12
_SHARE_HALF_LIFE_DAYS = 28
# Pseudocount added to each weekday to smooth the seasonality when there are few orders.
_WEEKDAY_PRIOR = 10

_RECENCY_WEIGHT_SQL = f"sum(orders * pow(2, day / {_SHARE_HALF_LIFE_DAYS}))"


def forecast_acquisitions(
    rewards: DataFrame,
    start_date: date,
    horizon_days: int = 14,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Forecast daily orders per city from ``start_date`` onwards, using only earlier data.

    ``actual`` is the day's order count in the ledger. ``baseline`` is the city's daily mean over
    the previous four weeks, which the forecast should outperform.
    """
    # ``day`` is 0 on the first forecast day and negative before it.
    day = datediff(day_of(col("create_time")), lit(start_date))
    daily_counts = checkpoint(
        filter_new_customer_bookings(rewards, rules, "reward_city_id")
        .groupBy("reward_city_id", day.alias("day"))
        .agg(count("*").alias("orders"))
    )
    history = daily_counts.where("day < 0")
    horizon = expr(f"explode(sequence(0, {horizon_days - 1}))")
    city_stats = history.groupBy("reward_city_id").agg(
        expr(
            f"sum(if(day >= -{_BASELINE_DAYS}, orders, 0)) / {_BASELINE_DAYS} AS baseline"
        ),
        expr(f"{_RECENCY_WEIGHT_SQL} AS weight"),
    )
    model_params = _fit_trend_and_seasonality(history).withColumn("day", horizon)
    forecast_sql = "greatest(0, level + slope * (day div 7)) * weekday_shares[day % 7]"
    return (
        lookup(city_stats.withColumn("day", horizon), model_params, "day")
        .join(daily_counts, ["reward_city_id", "day"], "left")
        .select(
            "reward_city_id",
            date_add(lit(start_date), "day").alias("order_date"),
            expr("coalesce(orders, 0) AS actual"),
            "baseline",
            expr(
                f"round({forecast_sql} * coalesce(try_divide(weight, total), 0), 6) AS forecast"
            ),
        )
    )


def _fit_trend_and_seasonality(history: DataFrame) -> DataFrame:
    """Return one row with the least-squares trend of weekly totals and each weekday's share."""
    weeks = range(-_TREND_WEEKS, 0)
    mean_week = sum(weeks) / len(weeks)
    sum_of_squares = sum((week - mean_week) ** 2 for week in weeks)
    recent_orders = f"if(day >= {7 * weeks[0]}, orders, 0)"
    slope = expr(
        f"sum({recent_orders} * (floor(day / 7) - double({mean_week}))) / {sum_of_squares}"
    )
    weekday_shares = (
        (
            expr(f"sum(if(pmod(day, 7) = {weekday}, {recent_orders}, 0))")
            + _WEEKDAY_PRIOR
        )
        / (expr(f"sum({recent_orders})") + 7 * _WEEKDAY_PRIOR)
        for weekday in range(7)
    )
    return history.agg(
        (expr(f"sum({recent_orders})") / len(weeks) - slope * mean_week).alias("level"),
        slope.alias("slope"),
        array(*weekday_shares).alias("weekday_shares"),
        expr(f"{_RECENCY_WEIGHT_SQL} AS total"),
    )
