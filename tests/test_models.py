"""Test clustering against brute force, and models against simple baselines and injected anomalies."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesrefine.analytics.anomalies import invoice_anomaly_scores
from salesrefine.analytics.forecast import daily_demand_forecast
from salesrefine.analytics.outlets import outlet_duplicate_clusters, outlet_segments
from salesrefine.sources.feeds import BILLING, CALENDAR, CUSTOMER, MATERIAL
from tests.support import (
    assert_same_rows,
    billing_row,
    run_sql_definition,
    values,
    write_tables,
)

TRAINING_DAYS = [date(2024, 1, 1) + timedelta(days) for days in range(517)]
JUNE = [date(2025, 6, day) for day in range(1, 31)]


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def are_linked(left, right):
    names = [
        [(outlet[column] or "").upper() for column in ("outlet_name", "city")]
        for outlet in (left, right)
    ]
    coords = [(outlet["latitude"], outlet["longitude"]) for outlet in (left, right)]
    return (
        all(names[0])
        and names[0] == names[1]
        or None not in coords[0]
        and any(coords[0])
        and coords[0] == coords[1]
    )


def test_duplicate_clusters_match_brute_force(shuffling_spark, folder):
    outlets = [
        row
        for row in run_sql_definition("gold_dim_outlet", folder)
        if row["outlet_id"] not in (None, "UNKNOWN")
    ]
    clusters = {row["outlet_id"]: {row["outlet_id"]} for row in outlets}
    for left, right in combinations(outlets, 2):
        if are_linked(left, right):
            merged = clusters[left["outlet_id"]] | clusters[right["outlet_id"]]
            clusters |= dict.fromkeys(merged, merged)
    actual = outlet_duplicate_clusters(shuffling_spark, folder).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (outlet, min(members), len(members)) for outlet, members in clusters.items()
    )


def squared_distances(points, labels):
    """Return the squared Euclidean distance from each point to each cluster centroid."""
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_segments_converge_with_inertia_no_worse_than_value_quintiles(spark, folder):
    rfm_sql = """
        SELECT customer_id AS outlet_id, max(max(billing_date)) OVER () - max(billing_date) AS recency_days,
            count(DISTINCT billing_doc) AS invoices, coalesce(sum(net_value), 0) AS net_value
        FROM result WHERE customer_id <> 'UNKNOWN' AND billing_date IS NOT NULL GROUP BY customer_id"""
    segments_df = outlet_segments(spark, folder)
    assert_same_rows(
        segments_df.drop("segment"),
        run_sql_definition("silver_resolve_unknown", folder, rfm_sql),
    )
    rows = segments_df.orderBy("net_value", "outlet_id").collect()
    if rows:
        log_rfm = np.log1p(
            np.array([row[1:4] for row in rows], dtype=float).clip(min=0)
        )
        points = (log_rfm - log_rfm.mean(axis=0)) / np.maximum(
            log_rfm.std(axis=0), 1e-9
        )
        indices = np.arange(len(rows))
        segments = np.array([row.segment for row in rows])
        quintiles = 5 * indices // len(rows)
        distances = squared_distances(points, segments)
        assert set(segments) == set(range(5))
        assert (distances.argmin(axis=1) == segments).mean() >= 0.95
        assert (
            distances[indices, segments].sum()
            <= squared_distances(points, quintiles)[indices, quintiles].sum()
        )


def test_forecast_holdout_error_is_within_tolerance_of_weekday_baseline(spark, folder):
    demand_sql = "SELECT plant, billing_date, count(DISTINCT billing_doc) FROM result WHERE plant IS NOT NULL GROUP BY ALL"
    daily_counts = (
        row.values()
        for row in run_sql_definition("silver_fact_billing", folder, demand_sql)
    )
    demand = Counter({(plant, day): invoices for plant, day, invoices in daily_counts})
    dry_days = {
        row["calendar_date"]
        for row in run_sql_definition("gold_dim_date", folder)
        if row["is_dry_day"]
    }
    plants = {plant for plant, day in demand if day in TRAINING_DAYS}

    def predict_baseline(plant, day):
        similar_days = [
            d
            for d in TRAINING_DAYS
            if (d.weekday(), d in dry_days) == (day.weekday(), day in dry_days)
        ]
        return fmean(demand[plant, d] for d in similar_days or TRAINING_DAYS)

    rows = daily_demand_forecast(spark, folder).collect()
    holdout_demand = [
        (plant, day, demand[plant, day]) for plant in sorted(plants) for day in JUNE
    ]
    assert sorted(row[:3] for row in rows) == holdout_demand
    assert all(0 <= row.forecast_invoices < math.inf for row in rows)
    total_abs_error = sum(
        abs(row.forecast_invoices - row.actual_invoices) for row in rows
    )
    assert total_abs_error <= 1.15 * sum(
        abs(predict_baseline(*row[:2]) - row.actual_invoices) for row in rows
    )


def test_forecast_learns_dry_days_without_holdout_leakage(spark, tmp_path):
    dry_days = [*TRAINING_DAYS[::28], JUNE[9]]
    calendar = [
        {"cal_date": str(day), "liquor_sales_prohibited": "Y"} for day in dry_days
    ]
    history = [
        billing_row(f"{day}/{n}", fkdat=str(day))
        for day in TRAINING_DAYS
        if day not in dry_days
        for n in "123"
    ]
    holdout = [
        billing_row(f"June {i}", fkdat="20250610", werks=f"P{i % 2}")
        for i in range(500)
    ]
    without_holdout_df, with_holdout_df = (
        daily_demand_forecast(
            spark, write_tables(tmp_path / name, {BILLING: rows, CALENDAR: calendar})
        )
        for name, rows in (("blind", history), ("informed", history + holdout))
    )
    assert_same_rows(
        without_holdout_df.drop("actual_invoices"),
        with_holdout_df.drop("actual_invoices"),
    )
    expected = {day: pytest.approx(0 if day in dry_days else 3) for day in JUNE}
    assert (
        dict(values(without_holdout_df, "forecast_date", "forecast_invoices"))
        == expected
    )


def test_forecast_learns_weekly_seasonality_per_plant(spark, tmp_path):
    rows = [
        billing_row(f"{day}/{n}", fkdat=str(day), werks=str(day.weekday()))
        for day in TRAINING_DAYS
        for n in "12"
    ]
    for row in daily_demand_forecast(
        spark, write_tables(tmp_path, {BILLING: rows})
    ).collect():
        assert row.forecast_invoices == pytest.approx(
            2 * (row.forecast_date.weekday() == int(row.plant))
        )


def test_injected_anomalies_rank_highest_with_correct_reasons(spark, tmp_path):
    randint = random.Random(0).randint

    def make_invoice(doc, outlet, quantity, week=0, weekday=0, price=100, discount=0):
        day = str(date(2024, 1, 1) + timedelta(weeks=week, days=weekday))
        amounts = {
            "fkimg": quantity,
            "netwr": quantity * price * (100 - discount) // 100,
            "zzdiscpct": discount,
        }
        return billing_row(
            doc,
            kunnr=outlet,
            fkdat=day,
            erdat=day,
            **{key: str(n) for key, n in amounts.items()},
        )

    # Values that are normal for the chain are anomalous for the kiosk.
    rows = [
        make_invoice(f"kiosk {week}", "kiosk", randint(2, 4), week)
        for week in range(80)
    ]
    rows += [
        make_invoice(
            f"chain {week}", "chain", randint(400, 600), week, weekday=3, discount=20
        )
        for week in range(80)
    ]
    rows += [
        make_invoice("QUANTITY", "kiosk", 500),
        make_invoice("PRICE", "kiosk", 3, price=1),
        make_invoice("DISCOUNT", "kiosk", 3, discount=20),
        make_invoice("TIMING", "kiosk", 3, weekday=6),
    ]
    master_data = {
        CUSTOMER: [{"kunnr": "kiosk"}, {"kunnr": "chain"}],
        MATERIAL: [{"matnr": "12", "zzlistprice": "100"}],
    }
    scores_df = invoice_anomaly_scores(
        spark, write_tables(tmp_path, {BILLING: rows, **master_data})
    )
    top_anomalies = values(
        scores_df.filter(F.col("position") <= 4), "billing_doc", "main_reason"
    )
    assert top_anomalies == [
        (reason, reason) for reason in ("DISCOUNT", "PRICE", "QUANTITY", "TIMING")
    ]


def test_every_invoice_gets_one_finite_score(spark, folder):
    rows = invoice_anomaly_scores(spark, folder).orderBy("position").collect()
    documents = {
        line["billing_doc"]
        for line in run_sql_definition("silver_fact_billing", folder)
    } - {None}
    assert sorted(row.billing_doc for row in rows) == sorted(documents)
    scores = [row.anomaly_score for row in rows]
    assert all(map(math.isfinite, scores)) and scores == sorted(scores, reverse=True)
