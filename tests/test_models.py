"""Tests for model accuracy on holdout data and valid predictions on edge cases."""

from __future__ import annotations

import datetime
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date, when

from leadlake import ADS_SPEND, APPOINTMENTS, LEADS
from leadlake.jobs import predictions
from leadlake.models import classifier, marketing_mix
from leadlake.models.budget import allocate_budget
from leadlake.models.settling import ConvergenceWarning
from leadlake.sources.archive import Archive
from tests import made_up
from tests.comparison import fetch_rows, assert_rows

NEW_LEAD_CUTOFF = "TIMESTAMPTZ '2026-01-01'"
LABELLED_LEADS_SQL = f"""
    SELECT lead_id, source, created_at >= {NEW_LEAD_CUTOFF} AS is_new, EXISTS (
        SELECT 1 FROM t_appointments a WHERE a.lead_id = l.lead_id
        AND booked_ts BETWEEN created_at AND created_at + INTERVAL 336 HOUR) AS booked
    FROM first_touches l"""


def run(job, spark, folder: str) -> pd.DataFrame:
    return job(spark, folder).toArrow().to_pandas()


def load_labelled_leads(folder: str) -> pd.DataFrame:
    columns = ["lead_id", "source", "is_new", "booked"]
    return pd.DataFrame(fetch_rows(LABELLED_LEADS_SQL, folder), columns=columns).fillna(
        {"source": "<none>"}
    )


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def compute_log_loss(labels: pd.Series, probabilities) -> float:
    return -np.where(labels, np.log(probabilities), np.log(1 - probabilities)).mean()


def test_booking_score_auc_beats_per_source_rate_baseline(spark, large_archive):
    leads = load_labelled_leads(large_archive)
    training = leads[~leads.is_new]
    holdout = leads[leads.is_new]
    rates = holdout.source.map(training.groupby("source").booked.mean()).fillna(
        training.booked.mean()
    )
    scored = run(predictions.lead_booking_score, spark, large_archive)
    baseline_auc = compute_roc_auc(holdout.booked, rates)
    assert compute_roc_auc(scored.booked, scored.score) > baseline_auc + 0.02


def test_booking_score_has_no_data_leakage(spark, odd_archive, tmp_path):
    scored = run(predictions.lead_booking_score, spark, odd_archive).set_index(
        "lead_id"
    )
    holdout = load_labelled_leads(odd_archive).query("is_new").set_index("lead_id")
    assert scored.booked.to_dict() == holdout.booked.to_dict()
    assert scored.score.between(0, 1).all()

    tables = made_up.generate_edge_case_tables()
    future_ts = made_up.parse_utc("2026-06-01")
    tables["appointments"] = [
        row for row in tables["appointments"] if row[1] not in holdout.index
    ]
    tables["messages"] += [
        (f"x{lead}", lead, "sms", future_ts, "lead", future_ts)
        for lead in holdout.index
    ]
    rescored = run(
        predictions.lead_booking_score, spark, made_up.write_archive(tmp_path, tables)
    )
    assert rescored.set_index("lead_id").score.to_dict() == pytest.approx(
        scored.score.to_dict()
    )


def test_no_show_risk_beats_constant_rate_baseline(spark, large_archive):
    ((rate,),) = fetch_rows(
        "SELECT avg((status = 'no_show')::int) FROM bookings"
        f" WHERE status IN ('no_show', 'done') AND booked_ts < {NEW_LEAD_CUTOFF}",
        large_archive,
    )
    labelled = run(predictions.no_show_risk, spark, large_archive).dropna()
    labels = labelled.no_show.astype(bool)
    assert compute_log_loss(labels, labelled.risk) < compute_log_loss(labels, rate)


def test_no_show_risk_covers_every_new_booking(spark, odd_archive, small_keys_are_hot):
    scored = run(predictions.no_show_risk, spark, odd_archive)
    expected = fetch_rows(
        "SELECT booking_id, CASE status WHEN 'no_show' THEN true WHEN 'done' THEN false END"
        f" FROM bookings WHERE booked_ts >= {NEW_LEAD_CUTOFF}",
        odd_archive,
    )
    assert sorted(zip(scored.booking_id, scored.no_show)) == sorted(expected)
    assert scored.risk.between(0, 1, inclusive="neither").all()


def test_revenue_estimates_beat_median_baseline(spark, large_archive):
    ((median,),) = fetch_rows(
        "SELECT median(revenue) FROM bookings"
        f" WHERE status = 'done' AND revenue > 0 AND booked_ts < {NEW_LEAD_CUTOFF}",
        large_archive,
    )
    labelled = run(predictions.missing_revenue_estimate, spark, large_archive).query(
        "revenue > 0"
    )
    mae = (labelled.revenue - labelled.estimated_revenue).abs().mean()
    assert mae <= 0.7 * (labelled.revenue - median).abs().mean()


def test_every_missing_revenue_is_estimated(spark, odd_archive, small_keys_are_hot):
    estimated = run(predictions.missing_revenue_estimate, spark, odd_archive)
    expected = fetch_rows(
        "SELECT booking_id FROM bookings"
        f" WHERE status = 'done' AND (revenue IS NULL OR booked_ts >= {NEW_LEAD_CUTOFF})",
        odd_archive,
    )
    assert sorted(estimated.booking_id) == sorted(
        booking_id for (booking_id,) in expected
    )
    assert np.isfinite(estimated.estimated_revenue).all()


@pytest.mark.parametrize("archive", ["odd_archive", "large_archive"])
def test_forecast_covers_every_hour_and_beats_naive_baselines(spark, request, archive):
    folder = request.getfixturevalue(archive)
    start = made_up.parse_utc("2026-01-18")
    counts = {
        (channel, hour): messages
        for channel, hour, messages in fetch_rows(
            "SELECT lower(channel), date_trunc('hour', msg_ts), count(*) FROM t_messages"
            " WHERE msg_ts IS NOT NULL AND NOT regexp_full_match(channel, '[0-9]+') GROUP BY ALL",
            folder,
        )
    }
    hours = [start + datetime.timedelta(hours=offset) for offset in range(-168, 336)]
    channels = sorted({channel for channel, hour in counts if hour < start})
    grid = np.array(
        [[counts.get((channel, hour), 0) for hour in hours] for channel in channels]
    )
    last_week, actual = grid[:, :168], grid[:, 168:]

    forecast = run(predictions.message_volume_forecast, spark, folder)
    forecast = forecast.sort_values(["channel", "hour_start"])
    assert forecast.actual_messages.tolist() == actual.ravel().tolist()
    assert forecast.forecast_messages.between(0, math.inf, inclusive="left").all()
    if archive == "large_archive":
        mse = ((forecast.forecast_messages - forecast.actual_messages) ** 2).mean()
        assert mse < ((np.tile(last_week, 2) - actual) ** 2).mean()
        assert mse < ((last_week.mean(axis=1, keepdims=True) - actual) ** 2).mean()


@pytest.mark.parametrize("archive", ["odd_archive", "large_archive"])
def test_segments_have_low_within_cluster_variance(spark, request, archive):
    folder = request.getfixturevalue(archive)
    actual = run(predictions.lead_segments, spark, folder)
    expected = fetch_rows(
        "SELECT lead_id, count(DISTINCT created_at),"
        " (SELECT count(DISTINCT msg_id) FROM t_messages m WHERE m.lead_id = l.lead_id),"
        " (SELECT count(DISTINCT booking_id) FROM t_appointments a WHERE a.lead_id = l.lead_id)"
        " FROM t_leads l WHERE lead_id IS NOT NULL GROUP BY lead_id",
        folder,
    )
    assert sorted(actual.iloc[:, :4].itertuples(index=False, name=None)) == sorted(
        expected
    )
    points = np.log1p(actual.iloc[:, 1:4].to_numpy(float))
    segments = actual.segment.to_numpy()
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.97
    assert (
        distances.min(axis=1).sum() <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_marketing_mix_recovers_known_response_curves_and_reallocates_budget(spark):
    rng, rows = random.Random(3), []
    for campaign, ceiling in (("strong", 900), ("weak", 200), ("useless", 0)):
        adstock = 0.0
        for day in range(90):
            spend = rng.uniform(0, 200)
            adstock = 0.5 * adstock + 0.5 * spend
            revenue = 50 + ceiling * adstock / (adstock + 100) + rng.gauss(0, 1)
            rows.append(
                (
                    campaign,
                    made_up.START_TIME.date() + datetime.timedelta(day),
                    spend,
                    revenue,
                )
            )
    series_df = made_up.create_df(
        spark, rows, "campaign string, dt date, spend double, revenue double"
    )
    series_df = series_df.withColumn("leads", F.round("revenue").cast("bigint"))
    allocation = (
        allocate_budget(marketing_mix.fit_curves(series_df)).toArrow().to_pandas()
    )
    strong, useless, weak = allocation.sort_values("campaign").itertuples()
    assert (strong.carry_over, weak.carry_over) == (0.5, 0.5)
    assert (strong.ceiling, weak.ceiling) == pytest.approx((900, 200), rel=0.1)
    assert not useless.responsive and useless.added_revenue == 0
    assert strong.proposed_daily_spend > strong.daily_spend
    assert allocation.proposed_daily_spend.dot(allocation.day_count) == pytest.approx(
        allocation.total_spend.sum()
    )
    assert allocation.expected_daily_gain.sum() > 0


def test_marketing_mix_attributed_revenue_does_not_exceed_actual_revenue(
    spark, odd_archive
):
    allocation = run(predictions.marketing_mix_model, spark, odd_archive)
    assert allocation.campaign.is_unique and len(allocation)
    assert allocation.added_revenue.between(
        0, allocation.revenue.clip(lower=0) + 1e-6
    ).all()
    assert allocation.proposed_daily_spend.dot(allocation.day_count) == pytest.approx(
        allocation.total_spend.sum()
    )


def test_marketing_mix_beats_campaign_mean_baseline_on_holdout_days(
    spark, large_archive
):
    archive = Archive(spark, large_archive)
    series_df = marketing_mix.build_daily_series(
        archive.ads_spend, archive.leads, archive.appointments
    )
    series_df = series_df.withColumn("hidden", unix_date("dt") % 3 == 0)
    training_df = series_df.withColumn("leads", when(~col("hidden"), col("leads")))
    ((model_sse, baseline_sse),) = fetch_rows(
        """SELECT
            sum((organic_leads + most_paid_leads * stock / (stock + half_saturation) - actual) ^ 2),
            sum((leads / day_count - actual) ^ 2)
        FROM (
            SELECT c.*, s.leads AS actual,
                (SELECT sum((1 - carry_over) * carry_over ^ (s.dt - e.dt) * e.spend) FROM series e
                 WHERE e.campaign = s.campaign AND e.dt <= s.dt) AS stock
            FROM series s JOIN curves c USING (campaign) WHERE hidden AND half_saturation > 0)""",
        large_archive,
        series=series_df.toArrow(),
        curves=marketing_mix.fit_curves(training_df).toArrow(),
    )
    assert model_sse < 0.9 * baseline_sse


def test_marketing_mix_keeps_days_with_missing_spend(spark):
    def get_day(offset: int) -> datetime.datetime:
        return made_up.START_TIME + datetime.timedelta(offset)

    spend = [
        ("a", get_day(offset).date(), amount, get_day(9))
        for offset, amount in ((3, 7.0), (4, None))
    ]
    touches = [
        (f"L{offset}", get_day(offset), "sms", "ads", "a", get_day(9))
        for offset in (0, 4, 6)
    ]
    feeds = ((ADS_SPEND, spend), (LEADS, touches), (APPOINTMENTS, []))
    series_df = marketing_mix.build_daily_series(
        *(made_up.create_deliveries_df(spark, *feed_data) for feed_data in feeds)
    )
    expected = [(0, 0.0, 1), (3, 7.0, 0), (4, 0.0, 1), (5, 0.0, 0), (6, 0.0, 1)]
    assert_rows(series_df.select(F.day("dt") - 1, "spend", "leads"), expected)


@pytest.mark.parametrize(
    "job, key, prediction",
    [
        (predictions.no_show_risk, ["booking_id"], "risk"),
        (predictions.missing_revenue_estimate, ["booking_id"], "estimated_revenue"),
        (
            predictions.message_volume_forecast,
            ["channel", "hour_start"],
            "forecast_messages",
        ),
    ],
)
def test_rows_after_training_cutoff_do_not_change_predictions(
    spark, odd_archive, tmp_path, job, key, prediction
):
    tables = made_up.generate_edge_case_tables()
    future_ts = made_up.parse_utc("2026-01-20")
    for i in range(200):
        status = ("done", "no_show")[i % 2]
        tables["appointments"].append(
            (f"new{i}", "L1", future_ts, status, "cut", 9_000.0, future_ts)
        )
        tables["messages"].append(
            (f"new{i}", "L1", "sms", future_ts, "lead", future_ts)
        )
    before = run(job, spark, odd_archive).set_index(key)[prediction]
    after = run(job, spark, made_up.write_archive(tmp_path, tables)).set_index(key)[
        prediction
    ]
    assert len(before) and after[before.index].tolist() == pytest.approx(
        before.tolist()
    )


def test_training_warns_when_not_converged_after_max_iterations(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(classifier, "MOST_ITERATIONS", 1)
    training_df = spark.range(60).selectExpr(
        "string(id % 6) AS kind", "id % 3 = 0 AS won"
    )
    with pytest.warns(ConvergenceWarning, match="won had not settled after 1 passes"):
        classifier.train(training_df, ["kind"], "won", str(tmp_path / "model"))
