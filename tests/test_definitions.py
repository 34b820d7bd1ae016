"""Tests comparing the built-in queries with their reference SQL definitions."""

import duckdb
import pytest

from tests.ledgers import generate_dirty_tables
from tests.support import (
    NO_COALESCE_CONF,
    assert_matches_reference,
    configured,
    prefetch_results,
    run_sql,
    collect_tuples,
    write_tables,
)
from vouchbook.catalog import get_builtin_queries
from vouchbook.definitions import list_sql_definitions, build_definition_sql

QUERIES = get_builtin_queries()
EXACT = [name for name in QUERIES if name in list_sql_definitions()]
SORTED = ["city_summary", "manager_scorecard", "referrer_report"]

# Conditions that must hold for every result row, regardless of the input.
INVARIANTS = {
    "repeated_lookup_keys": "lost_orders <= ledger_rows",
    "city_double_counting": (
        "distinct_referrers <= summed_referrers AND distinct_acquired <= summed_acquired"
    ),
    "report_restatement": "still_counted BETWEEN 0 AND first_reported",
    "cost_city_spend": "4 * sum(entries) OVER (PARTITION BY level) = sum(entries) OVER ()",
    "cross_city_costs": "abs(sum(entry_share) OVER (PARTITION BY cost_city) - 1) < 1e-9",
    "referrer_payout_statement": (
        "month_reward = acquisition_reward + renewal_reward + other_reward"
    ),
    "reward_concentration": "top_share <= top_tenth_share AND top_tenth_share <= 1",
    "daily_kpi_history": (
        "mtd_acquired = max(mtd_acquired)"
        " OVER (PARTITION BY manager_name, last_day(as_of) ORDER BY as_of)"
    ),
    "monthly_active_movement": "active = retained + gained",
    "rolling_city_acquisitions": "acquired_1d <= acquired_7d AND acquired_7d <= acquired_30d",
    "referrer_cohort_retention": "retention > 0 AND retention <= 1",
    "referrer_activation_funnel": "activated <= started AND started <= signed_up",
    "invitee_renewal_cohorts": "renewing <= cohort_size",
    "referrer_assignment_history": "count_if(valid_to IS NULL) OVER (PARTITION BY openid) = 1",
    "rule_change_impact": "proposal <> 'lower_threshold' OR mtd_acquired_change = 0",
}


@pytest.fixture(scope="module")
def messy(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def on_messy(request, spark, messy):
    with configured(spark, NO_COALESCE_CONF):
        return prefetch_results(
            request, lambda name: QUERIES[name](spark, messy).toArrow()
        )


@pytest.fixture(scope="module")
def on_empty(request, spark, empty):
    return prefetch_results(request, lambda name: QUERIES[name](spark, empty).toArrow())


@pytest.fixture(scope="module")
def on_samples(request, spark, sample_tables):
    return prefetch_results(
        request, lambda name: QUERIES[name](spark, sample_tables("sf0.01")).toArrow()
    )


@pytest.mark.parametrize("name", EXACT)
def test_query_matches_reference_on_dirty_data(name, on_messy, messy):
    result = on_messy[name].result()
    assert result.num_rows > 0
    assert_matches_reference(result, name, messy)


@pytest.mark.parametrize("name", INVARIANTS)
def test_results_satisfy_invariants(name, on_messy):
    check_results = (
        duckdb.from_arrow(on_messy[name].result()).select(INVARIANTS[name]).fetchall()
    )
    assert set(check_results) == {(True,)}


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(name, on_empty, empty):
    result = on_empty[name].result()
    if name in EXACT:
        assert_matches_reference(result, name, empty)
    else:
        assert result.num_rows == 0


@pytest.mark.parametrize("name", SORTED)
def test_report_sort_order_matches_reference(name, on_samples, sample_tables):
    expected = run_sql(build_definition_sql(name), sample_tables("sf0.01"))
    assert collect_tuples(on_samples[name].result()) == collect_tuples(expected)


@pytest.mark.parametrize("name", ["reconciled_detail"])
def test_detail_is_sorted_by_timestamp_with_nulls_first(name, on_messy):
    timestamps = on_messy[name].result()["ordered_at"].to_pylist()
    assert timestamps[0] is None
    assert timestamps == sorted(timestamps, key=lambda ts: (ts is not None, ts))
