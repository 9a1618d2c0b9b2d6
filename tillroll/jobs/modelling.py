"""Jobs that fit a model, save its results and evaluate it against simple baselines."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.concurrency import run_concurrently
from tillroll.functions.dates import extract_date
from tillroll.operators.models import recommendations
from tillroll.operators.models.forecasting import Backtest, backtest
from tillroll.operators.models.segments import segment_baskets
from tillroll.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def run_demand_forecast(
    warehouse: Warehouse, cleaned_lines: DataFrame, horizon: int = 28
) -> DataFrame:
    """Backtest daily units per product. Saves `demand_forecast` and `demand_forecast_errors`."""
    result = backtest(
        cleaned_lines, ["product_id"], "delivery_date", "quantity", horizon
    )
    return _save_backtest(warehouse, result, "demand_forecast", day="sale_date")


def run_web_forecast(
    warehouse: Warehouse, web_lines: DataFrame, horizon: int = 28
) -> DataFrame:
    """Backtest the web shop's daily revenue. Saves `web_forecast` and `web_forecast_errors`."""
    result = backtest(web_lines, [], "order_date", "line_revenue", horizon)
    return _save_backtest(warehouse, result, "web_forecast", day="order_date")


def run_recommendations(
    warehouse: Warehouse, cleaned_lines: DataFrame, split_date: dt.date, k: int = 10
) -> DataFrame:
    """Train a recommender on purchases before `split_date` and count its hits on purchases from that date onward.

    Saves `recommendations` and `recommendation_hits`, which compares the model with the best-seller baseline.
    """
    customer_lines = cleaned_lines.filter("customer_id IS NOT NULL")
    day = extract_date(customer_lines, "delivery_date")
    train_purchases = recommendations.count_purchases(
        customer_lines.filter(day < F.lit(split_date))
    )
    model_recs, baseline_recs = run_concurrently(
        warehouse.spark,
        lambda: warehouse.save(
            recommendations.recommend(train_purchases, k), "recommendations"
        ),
        lambda: recommendations.recommend_best_sellers(train_purchases, k),
    )
    hits = recommendations.count_hits(
        customer_lines.filter(day >= F.lit(split_date)),
        model=model_recs,
        best_sellers=baseline_recs,
    )
    _save_and_log_scores(warehouse, hits, "recommendation_hits")
    return model_recs


def run_segmentation(
    warehouse: Warehouse, cleaned_lines: DataFrame, k: int = 8
) -> DataFrame:
    """Cluster the receipts. Saves `basket_segments` and `segment_profiles` (per-segment means)."""
    segments = segment_baskets(cleaned_lines, k)
    baskets, _ = warehouse.save_all(
        basket_segments=segments.baskets, segment_profiles=segments.profiles
    )
    return baskets


def _save_backtest(
    warehouse: Warehouse, result: Backtest, table: str, day: str
) -> DataFrame:
    saved_result = Backtest(warehouse.save(result.table, table), result.keys)
    _save_and_log_scores(warehouse, saved_result.errors(), f"{table}_errors")
    return saved_result.table.select(
        *saved_result.keys, F.col("day").alias(day), "actual", "forecast"
    )


def _save_and_log_scores(warehouse: Warehouse, scores: DataFrame, table: str) -> None:
    """Save and log a metrics table with one row per evaluated method."""
    for row in warehouse.save(scores, table).collect():
        logger.info("%s: %s", table, row.asDict())
