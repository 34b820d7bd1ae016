"""Tests for model accuracy on holdout data and for leakage of future data."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.ledgers import generate_dirty_tables
from tests.support import (
    assert_same_rows,
    make_ledger_entry,
    create_df,
    prefetch_results,
    run_sql,
    collect_tuples,
    write_tables,
)
from vouchbook.definitions import build_definition_sql
from vouchbook.functions.periods import Period, midnight
from vouchbook.models import queries
from vouchbook.models.forecast import forecast_acquisitions
from vouchbook.models.lapse_risk import score_lapse_risk
from vouchbook.models.reversal_risk import score_reversal_risk
from vouchbook.models.segments import SEGMENT_FEATURES, assign_segments
from vouchbook.storage.versions import read_published

# Each model's prediction column. The other columns are facts defined by ``<name>_facts.sql``.
PREDICTION_COLUMNS = {
    "order_reversal_risk": "risk",
    "referrer_lapse_risk": "risk",
    "reversal_reason_classifier": "score",
    "city_acquisition_forecast": "forecast",
    "referrer_segments": "segment",
}


@pytest.fixture(scope="module")
def messy(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_dirty_tables(seed=3)
    )


@pytest.fixture(scope="module")
def on_messy(request, spark, messy):
    return prefetch_results(
        request, lambda name: getattr(queries, name)(spark, messy).toArrow()
    )


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def on_samples(request, spark, sample_tables, outputs):
    def run_model(name):
        kwargs = (
            {}
            if name == "city_acquisition_forecast"
            else {"output": str(outputs / name)}
        )
        return (
            getattr(queries, name)(spark, sample_tables("sf0.1"), **kwargs)
            .toArrow()
            .to_pandas()
        )

    return prefetch_results(request, run_model)


@pytest.fixture(scope="module")
def rewards(spark, messy):
    return spark.read.parquet(f"{messy}/rewards.parquet")


def area_under_curve(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def created_before(cutoff):
    return col("create_time") < midnight(cutoff)


@pytest.mark.parametrize("name", PREDICTION_COLUMNS)
def test_facts_match_reference_and_predictions_are_in_range(name, on_messy, messy):
    result = on_messy[name].result()
    prediction_col = PREDICTION_COLUMNS[name]
    assert_same_rows(
        result.drop_columns(prediction_col),
        run_sql(build_definition_sql(f"{name}_facts"), messy),
    )
    upper_bound = {"segment": 4, "forecast": 100}.get(prediction_col, 1)
    assert all(
        0 <= value <= upper_bound for value in result[prediction_col].to_pylist()
    )


@pytest.mark.parametrize("name", ["order_reversal_risk"])
def test_reversal_risk_meets_auc_threshold_and_is_calibrated(name, on_samples):
    orders = on_samples[name].result()
    assert area_under_curve(orders.was_reversed, orders.risk) > 0.65
    assert orders.risk.mean() == pytest.approx(orders.was_reversed.mean(), abs=0.02)


@pytest.mark.parametrize("name", ["referrer_lapse_risk"])
def test_lapse_risk_meets_auc_threshold(name, on_samples):
    referrers = on_samples[name].result()
    assert area_under_curve(referrers.lapsed, referrers.risk) > 0.75


@pytest.mark.parametrize("name", ["reversal_reason_classifier"])
def test_reason_classifier_meets_auc_threshold_and_flags_paraphrases(
    spark, name, on_samples, outputs
):
    entries = on_samples[name].result()
    assert area_under_curve(entries.is_reversal, entries.score) > 0.9
    flagged = (
        read_published(spark, str(outputs / name / "review_list")).toArrow().to_pandas()
    )
    assert len(flagged) > 0 and (flagged.score > 0.5).all()
    assert not flagged.adjust_reasons.str.contains("退租|租金退款|老用户").any()


@pytest.mark.parametrize("name", ["city_acquisition_forecast"])
def test_forecast_has_lower_absolute_error_than_baseline(name, on_samples):
    daily = on_samples[name].result()
    assert (daily.forecast - daily.actual).abs().sum() < (
        daily.baseline - daily.actual
    ).abs().sum()


@pytest.mark.parametrize("name", ["referrer_segments"])
def test_segments_have_low_inertia_and_centroids_are_published(
    spark, name, on_samples, outputs
):
    referrers = on_samples[name].result()
    features = np.log1p(referrers[list(SEGMENT_FEATURES)])
    features = (features - features.mean()) / features.std(ddof=0)
    segments = features.groupby(referrers.segment)
    inertia = ((features - segments.transform("mean")) ** 2).to_numpy().sum()
    assert inertia <= 0.3 * (features**2).to_numpy().sum()
    centroids = read_published(spark, str(outputs / name)).orderBy("segment").collect()
    assert [(row.segment, row["size"]) for row in centroids] == list(
        zip(range(5), segments.size())
    )
    assert np.allclose([row.centre for row in centroids], segments.mean())


def test_future_reversals_do_not_leak_into_reversal_risk(tmp_path, rewards):
    february = Period(date(2024, 2, 1), date(2024, 3, 1))
    is_booking = col("record_type").isin("master", "主记录")
    filtered_df = rewards.where(created_before(february.start) | is_booking)
    full_scores, filtered_scores = (
        dict(
            collect_tuples(
                score_reversal_risk(ledger_df, february, str(tmp_path))[
                    "order_num", "risk"
                ]
            )
        )
        for ledger_df in (rewards, filtered_df)
    )
    assert full_scores == pytest.approx(filtered_scores, abs=1e-5)


def test_future_acquisitions_do_not_leak_into_lapse_risk(tmp_path, rewards):
    cutoff = date(2024, 2, 14)
    full_scores, filtered_scores = (
        dict(
            collect_tuples(
                score_lapse_risk(ledger_df, cutoff, str(tmp_path))["openid", "risk"]
            )
        )
        for ledger_df in (rewards, rewards.where(created_before(cutoff)))
    )
    assert full_scores == pytest.approx(filtered_scores, abs=1e-5)


def test_future_orders_do_not_leak_into_forecast(rewards):
    start_date = date(2024, 3, 1)
    full_forecast, filtered_forecast = (
        sorted(
            collect_tuples(forecast_acquisitions(ledger_df, start_date).drop("actual"))
        )
        for ledger_df in (rewards, rewards.where(created_before(start_date)))
    )
    assert full_forecast == filtered_forecast


def test_constant_history_produces_constant_forecast(spark):
    days = [datetime(2024, 3, 1) - timedelta(days=offset) for offset in range(1, 100)]
    rewards_df = create_df(
        spark, "rewards", [make_ledger_entry(0, day) for day in days * 2]
    )
    forecast_df = forecast_acquisitions(rewards_df, date(2024, 3, 1))[
        "baseline", "forecast"
    ]
    assert collect_tuples(forecast_df) == [(2.0, 2.0)] * 14


def test_referrers_with_identical_features_share_a_segment(spark):
    features_df = spark.createDataFrame([(1, 0, 1, 9)] * 7, list(SEGMENT_FEATURES))
    assert (
        collect_tuples(assign_segments(features_df).select("segment", "point.acquired"))
        == [(0, 0.0)] * 7
    )


def test_abusers_rank_highest_and_combined_signals_outrank_single_signals(
    spark, tmp_path
):
    # Accounts and phone numbers are synthetic.
    rewards, users = [], []
    for referrer in [
        "canceller",
        "burster",
        "phone farm",
        "circle",
        "all of it",
        *map(str, range(40)),
    ]:
        for index in range(8):
            customer = f"{referrer}/{index}"
            order_fields = {"order_num": f"{referrer}/{index}", "openid": referrer}
            interval = (
                timedelta(minutes=5)
                if referrer in ("burster", "all of it")
                else timedelta(days=1)
            )
            create_time = datetime(2024, 1, 1) + index * interval
            rewards.append(
                make_ledger_entry(
                    len(rewards), create_time, invitee_openid=customer, **order_fields
                )
            )
            shares_phone = referrer in ("phone farm", "all of it")
            users.append(
                (
                    customer,
                    None,
                    f"000-{len(referrer)}" if shares_phone else f"0001{len(users)}",
                )
            )
            if referrer in ("canceller", "all of it"):
                reversal_fields = {
                    "record_type": "forfeiture",
                    "invitee_openid": customer,
                }
                rewards.append(
                    make_ledger_entry(len(rewards), **reversal_fields, **order_fields)
                )
            if referrer == "circle":
                rewards.append(
                    make_ledger_entry(
                        len(rewards), openid=customer, invitee_openid=referrer
                    )
                )
    source = write_tables(tmp_path, rewards=rewards, users=users)

    ranking = queries.referrer_abuse_score(spark, source).collect()
    assert [row.place for row in ranking] == list(range(1, 54))
    assert ranking[0].referrer_id == "all of it"
    assert {row.referrer_id: row.main_signal for row in ranking[1:5]} == {
        "canceller": "reversals",
        "burster": "bursts",
        "phone farm": "shared_phones",
        "circle": "circular",
    }
    legitimate_referrers = [row for row in ranking if row.referrer_id.isdigit()]
    assert {(row.score, row.main_signal) for row in legitimate_referrers} == {(0, None)}
