"""Model tests using holdout data, brute-force references and synthetic data with known patterns."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tests.comparing import assert_same_rows, connect_duckdb
from tillroll.jobs import modelling
from tillroll.operators.models.forecasting import backtest, compute_calendar_factors
from tillroll.operators.models.recommendations import recommend
from tillroll.operators.models.segments import segment_baskets
from tillroll.plans import sql_parts as sql
from tillroll.plans.inputs import cleaned_lines, web_lines

LINES_SCHEMA = "receipt_id string, product_id string"
SERIES_SCHEMA = "product string, day date, amount double"
MONDAY = dt.date(2023, 1, 2)


def query_duckdb(data_dir: str, select_sql: str) -> pd.DataFrame:
    return (
        connect_duckdb(data_dir)
        .execute(f"WITH {sql.CLEANED_CTE}, {sql.WEB_CTE} {select_sql}")
        .df()
    )


def make_receipt_lines(baskets) -> list[tuple[str, str]]:
    return [
        (str(receipt_id), product)
        for receipt_id, basket in enumerate(baskets)
        for product in basket
    ]


def rmse(actual, predicted):
    return np.sqrt(np.mean((np.asarray(actual, float) - predicted) ** 2, axis=-1))


def test_demand_forecast_outperforms_both_baselines(spark, warehouse, data_root):
    data_dir = str(data_root / "sf0.01")
    select_sql = "SELECT product_id, sale_day, coalesce(sum(quantity), 0) AS n FROM cleaned GROUP BY ALL"
    daily_sales = query_duckdb(data_dir, select_sql).dropna()
    days = pd.date_range(daily_sales.sale_day.min(), daily_sales.sale_day.max())
    train_products = sorted(
        set(daily_sales[daily_sales.sale_day < days[-28]].product_id)
    )
    demand = (
        daily_sales.pivot(index="product_id", columns="sale_day", values="n")
        .reindex(train_products, columns=days)
        .fillna(0)
    )
    actual = demand.values[:, -28:]
    last_week = np.tile(demand.values[:, -35:-28], 4)

    result = modelling.run_demand_forecast(
        warehouse, cleaned_lines(spark, data_dir)
    ).toPandas()
    pivoted = result.pivot(index="product_id", columns="sale_date").astype(float)
    forecast = pivoted["forecast"].values
    assert list(pivoted.index) == train_products and np.allclose(
        pivoted["actual"], actual
    )
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    assert ((actual - forecast) ** 2).sum() < (actual**2).sum()
    assert rmse(actual, forecast).mean() < rmse(actual, last_week).mean()

    metrics = {
        row.method: row[1:]
        for row in warehouse.table("demand_forecast_errors").collect()
    }
    for method, predicted in {
        "forecast": forecast,
        "zero": 0,
        "last_week": last_week,
    }.items():
        assert metrics[method] == pytest.approx(
            (((actual - predicted) ** 2).sum(), rmse(actual, predicted).mean())
        )


def test_web_forecast_outperforms_recent_mean(spark, warehouse, data_root):
    data_dir = str(data_root / "sf0.1")
    daily_sales = query_duckdb(
        data_dir, "SELECT sale_day, sum(line_revenue) AS revenue FROM web GROUP BY ALL"
    ).dropna()
    revenue = (
        daily_sales.set_index("sale_day")
        .sort_index()
        .asfreq("D", fill_value=0)
        .revenue.values
    )
    result = (
        modelling.run_web_forecast(warehouse, web_lines(spark, data_dir))
        .orderBy("order_date")
        .toPandas()
    )

    baseline_rmse = rmse(revenue[-28:], revenue[-56:-28].mean())
    assert np.allclose(result.actual.astype(float), revenue[-28:])
    assert rmse(result.actual, result.forecast.values) <= 0.9 * baseline_rmse
    metrics = {
        row.method: row.mean_rmse
        for row in warehouse.table("web_forecast_errors").collect()
    }
    assert metrics["recent_mean"] == pytest.approx(baseline_rmse)


def test_forecast_captures_weekly_seasonality_and_ignores_spikes_and_holdout_values(
    frame,
):
    def run_backtest(holdout_amount: float) -> dict:
        days = [MONDAY + dt.timedelta(days=n) for n in range(140)]
        rows = [
            ("steady", day, 12.0 if day.weekday() == 5 else 2.0) for day in days[:-7]
        ]
        rows += [
            ("spike", days[-9], 1e9),
            ("returned", days[-20], -1.0),
            ("undated", None, 1.0),
        ]
        rows += [(product, days[-1], holdout_amount) for product in ("steady", "new")]
        result = backtest(
            frame(rows, SERIES_SCHEMA), ["product"], "day", "amount", horizon=7
        )
        return {
            (row.product, row.day.weekday()): row.forecast
            for row in result.table.collect()
        }

    forecasts = run_backtest(1.0)
    assert forecasts == pytest.approx(run_backtest(1e6))
    assert {product for product, _ in forecasts} == {"steady", "spike", "returned"}
    assert [forecasts["steady", weekday] for weekday in range(7)] == pytest.approx(
        [2, 2, 2, 2, 2, 12, 2], rel=0.05
    )
    assert forecasts["spike", 0] < 2 and forecasts["returned", 0] == 0


def test_calendar_factors_include_fourth_year_of_history(frame):
    days = [MONDAY + dt.timedelta(days=n) for n in (*range(70), *range(1400, 1414))]
    rows = [
        ("old", day, 8.0 if day.weekday() == 5 and day.year == MONDAY.year else 1.0)
        for day in days
    ]
    forecasts = {
        row.day.weekday(): row.forecast
        for row in backtest(
            frame(rows, SERIES_SCHEMA), [], "day", "amount", 7
        ).table.collect()
    }
    assert forecasts[5] == pytest.approx(8 * forecasts[0]) and forecasts[0] > 0


def test_spike_capping_can_be_disabled(frame):
    rows = [
        ("spike", MONDAY + dt.timedelta(days=n), 1e6 if n == 12 else 1.0)
        for n in range(21)
    ]
    capped_df, uncapped_df = (
        backtest(
            frame(rows, SERIES_SCHEMA), ["product"], "day", "amount", 7, factor
        ).table
        for factor in (3, None)
    )
    assert capped_df.first().forecast < 2 and uncapped_df.first().forecast > 10_000


def test_calendar_factors_capture_annual_holiday():
    days = [MONDAY + dt.timedelta(days=n) for n in range(500)]
    history = np.array(
        [10.0 if (day.month, day.day) == (5, 1) else 100.0 for day in days[:470]]
    )
    factors = dict(zip(days, compute_calendar_factors(history, days), strict=True))
    assert factors[dt.date(2024, 5, 1)] < 0.2 and factors[
        dt.date(2024, 5, 2)
    ] == pytest.approx(1)


def test_recommendations_match_brute_force_top_k(frame):
    rng = random.Random(0)
    products = [f"{family}{n}" for family in ("AA", "BB", "CC") for n in range(6)] + [
        "",
        "X",
    ]
    line_counts = {
        (customer, p): rng.randint(1, 9)
        for customer in range(1, 21)
        for p in rng.sample(products, customer)
    }
    popularity = Counter()
    family_total = Counter()
    customer_family_total = Counter()
    customer_total = Counter()
    for (customer, product), n_lines in line_counts.items():
        for totals, key in [
            (popularity, product),
            (family_total, product[:2]),
            (customer_total, customer),
        ]:
            totals[key] += 1 + math.log(n_lines)
        customer_family_total[customer, product[:2]] += 1 + math.log(n_lines)

    def compute_score(customer: int, product: str) -> float:
        family = product[:2]
        affinity = (
            customer_family_total[customer, family]
            + 5 * family_total[family] / popularity.total()
        ) / (customer_total[customer] + 5)
        return affinity * popularity[product] / family_total[family]

    purchases_df = frame(
        [(*key, n) for key, n in line_counts.items()],
        "customer_id int, product_id string, n_lines int",
    )
    recommendations = recommend(purchases_df, k=3).orderBy("position").collect()
    for customer in range(1, 21):
        customer_rows = [row for row in recommendations if row.customer_id == customer]
        top_scores = sorted(
            (
                compute_score(customer, p)
                for p in products
                if (customer, p) not in line_counts
            ),
            reverse=True,
        )[:3]
        assert [row.score for row in customer_rows] == pytest.approx(top_scores)
        assert [
            compute_score(customer, row.product_id) for row in customer_rows
        ] == pytest.approx(top_scores)


def test_recommendations_exclude_past_purchases_and_outperform_best_sellers(
    spark, warehouse, data_root
):
    data_dir = str(data_root / "sf0.01")
    select_sql = "SELECT DISTINCT customer_id, product_id, sale_day < '2023-10-01' AS early FROM cleaned"
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, is_train in (
        query_duckdb(data_dir, select_sql).dropna().itertuples(index=False)
    ):
        (train if is_train else holdout)[customer].add(product)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(holdout[c].intersection([p for p in ranking if p not in purchased][:10]))
        for c, purchased in train.items()
    )

    recommended = defaultdict(set)
    for row in modelling.run_recommendations(
        warehouse, cleaned_lines(spark, data_dir), dt.date(2023, 10, 1)
    ).collect():
        recommended[row.customer_id].add(row.product_id)
    hits = sum(
        len(products & holdout[customer]) for customer, products in recommended.items()
    )
    assert {
        c: len(products - train[c]) for c, products in recommended.items()
    } == dict.fromkeys(train, 10)
    assert hits > baseline_hits >= 100
    metrics_df = warehouse.table("recommendation_hits").select("method", "n_hits")
    assert_same_rows(metrics_df, [("model", hits), ("best_sellers", baseline_hits)])


def test_baskets_are_assigned_to_nearest_centroid(spark, warehouse, data_root):
    data_dir = str(data_root / "sf0.001")
    basket_items = query_duckdb(
        data_dir, "SELECT DISTINCT receipt_id, product_id FROM cleaned"
    ).dropna()
    profiles = pd.crosstab(
        basket_items.receipt_id, basket_items.product_id.str[:2], normalize="index"
    )
    assignments = modelling.run_segmentation(
        warehouse, cleaned_lines(spark, data_dir)
    ).toPandas()
    assignments = assignments.set_index("receipt_id").sort_index()

    centroids = profiles.groupby(assignments.segment).mean()
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)
    assert (
        assignments.n_products.to_dict()
        == basket_items.receipt_id.value_counts().to_dict()
    )
    assert list(centroids.index) == list(range(8))
    assert np.allclose(
        assignments.distance,
        distances[np.arange(len(assignments)), assignments.segment],
    )
    assert np.mean(assignments.distance <= distances.min(axis=1) + 1e-9) >= 0.98
    saved_df = warehouse.table("segment_profiles").select(
        "segment", "family", "mean_share"
    )
    assert_same_rows(
        saved_df, [(*key, share) for key, share in centroids.stack().items() if share]
    )


@pytest.mark.parametrize("n_profiles", [1, 3, 9])
def test_identical_profiles_share_segment_and_no_segment_is_empty(frame, n_profiles):
    baskets = [
        [f"{family}-{n}" for n in range(size)]
        for family in range(n_profiles)
        for size in (1, 2)
    ]
    assignments = segment_baskets(
        frame(make_receipt_lines(baskets), LINES_SCHEMA)
    ).baskets.collect()
    segments = {int(row.receipt_id): row.segment for row in assignments}
    assert set(segments.values()) == set(range(min(n_profiles, 8)))
    assert all(
        segments[receipt] == segments[receipt + 1]
        for receipt in range(0, len(baskets), 2)
    )
