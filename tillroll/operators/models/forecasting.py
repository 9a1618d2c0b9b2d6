"""Daily forecasts for many time series at once, backtested on their most recent weeks.

A forecast is a series' recent *level* times a *calendar factor*. Most products sell too rarely to estimate
their own weekly seasonality, so the calendar factors are fitted once, pooled across all series. A level is a
ratio of two weighted sums, so all series are fitted in a single aggregation.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.literals import array_literal
from tillroll.operators.cleaning import filter_valid_dates
from tillroll.sources.scratch import materialize_with_metrics
from tillroll.validation import require_positive_int

MIN_CALENDAR_WEEKS = 4
HALF_LIFE_DAYS = 28
BASELINES = ("zero", "last_week", "recent_mean")


@dataclass(frozen=True)
class Backtest:
    """Backtest results. `table` has `actual`, `forecast` and `BASELINES` per series (`keys`) and holdout `day`."""

    table: DataFrame
    keys: Sequence[str]

    def errors(self) -> DataFrame:
        """Return the total squared error and the mean per-series RMSE for each `method`."""
        error = F.col("actual").cast("double") - F.col("predicted")
        return (
            self.table.unpivot(
                [*self.keys, "actual"], ["forecast", *BASELINES], "method", "predicted"
            )
            .groupBy("method", *self.keys)
            .agg(
                F.sum(error * error).alias("squared_error"),
                F.sqrt(F.avg(error * error)).alias("rmse"),
            )
            .groupBy("method")
            .agg(
                F.sum("squared_error").alias("squared_error"),
                F.avg("rmse").alias("mean_rmse"),
            )
        )


def backtest(
    lines: DataFrame,
    keys: Sequence[str],
    date_col: str,
    amount_col: str,
    horizon: int = 28,
    spike_factor: float | None = 3,
) -> Backtest:
    """Hold out the last `horizon` calendar days and forecast them for every series with training data.

    A series is the daily sum of `amount_col` per `keys`, with missing days treated as 0. Lines with an unparseable
    `date_col` are ignored. The baselines are 0, the last seven training days repeated, and the mean of the last
    `horizon` training days.

    When fitting the level, each day's magnitude is capped at `spike_factor` times the larger of the series'
    second-largest magnitude and an approximate 90th percentile across all series. Pass None to disable capping.
    """
    require_positive_int("horizon", horizon)
    totals = (
        filter_valid_dates(lines, date_col)
        .groupBy(*keys, "day")
        .agg(F.coalesce(F.sum(amount_col), F.lit(0)).alias("amount"))
    )
    daily, metrics = materialize_with_metrics(
        totals, last_day=F.max(F.unix_date("day"))
    )
    holdout_start = dt.date(1970, 1, 1) + dt.timedelta(
        days=(metrics["last_day"] or 0) - horizon + 1
    )
    # Offset 0 is the first holdout day; training days have negative offsets.
    daily = daily.withColumn("offset", F.datediff("day", F.lit(holdout_start)))
    training = daily.filter("offset < 0").withColumn(
        "value", F.col("amount").cast("double")
    )

    past_factors, future_factors = _fit_calendar(training, holdout_start, horizon)
    series = _fit_series(
        _with_spikes_capped(training, keys, spike_factor), keys, past_factors, horizon
    )
    holdout = series.select(
        "*",
        F.posexplode(array_literal(future_factors.tolist(), "double")).alias(
            "offset", "factor"
        ),
    )
    results = holdout.join(
        daily.filter("offset >= 0"), [*keys, "offset"], "left"
    ).select(
        *keys,
        F.date_add(F.lit(holdout_start), "offset").alias("day"),
        F.coalesce("amount", F.lit(0)).alias("actual"),
        (F.col("level") * F.col("factor")).alias("forecast"),
        F.lit(0.0).alias("zero"),
        F.expr("last_seven[offset % 7] AS last_week"),
        "recent_mean",
    )
    return Backtest(results, keys)


def _fit_series(
    training: DataFrame, keys: Sequence[str], past_factors: np.ndarray, horizon: int
) -> DataFrame:
    """Compute each series' baselines and `level`, its exponentially weighted amount per unit of calendar factor."""
    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    # exposure[n] is the weighted sum of the factors of the last n + 1 training days.
    exposure = np.cumsum(
        past_factors[::-1] * decay ** np.arange(1, len(past_factors) + 1)
    )
    # Truncate where the cumulative sum has converged to floating-point precision.
    exposure = exposure[: exposure.searchsorted(exposure[-1]) + 1]
    # A series starts at its first sale, but use at least one half-life because short histories are unreliable.
    n_days = F.least(
        F.greatest(-F.min("offset"), F.lit(HALF_LIFE_DAYS)), F.lit(len(exposure))
    )

    value, offset = F.col("value"), F.col("offset")
    weighted_sum = F.sum(F.col("capped") * F.pow(F.lit(decay), -offset))
    level = F.try_divide(
        weighted_sum, array_literal(exposure.tolist(), "double")[n_days - 1]
    )
    return (
        training.groupBy(*keys)
        .agg(
            F.count("*").alias("n_days"),
            F.greatest(level, F.lit(0.0)).alias("level"),
            F.array(
                *(
                    F.sum(F.when(offset == day, value).otherwise(0))
                    for day in range(-7, 0)
                )
            ).alias("last_seven"),
            (F.sum(F.when(offset >= -horizon, value).otherwise(0)) / horizon).alias(
                "recent_mean"
            ),
        )
        .filter("n_days > 0")
    )


def _with_spikes_capped(
    training: DataFrame, keys: Sequence[str], spike_factor: float | None
) -> DataFrame:
    """Add `capped`, the value with one-off outliers clipped, such as data entry errors or duplicate loads.

    The window runs over one series' daily totals, so its size is bounded by the number of days.
    """
    if spike_factor is None:
        return training.withColumn("capped", F.col("value"))
    magnitude = F.abs("value")
    window = Window.partitionBy(*keys).orderBy(magnitude.desc(), "offset")
    second_largest = F.nth_value(magnitude, 2).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # Bucketing by powers of two keeps cardinality low, so the exact percentile is cheap.
    p90_magnitude = training.select(
        F.pow(F.lit(2), F.percentile(F.floor(F.log2(magnitude)), 0.9))
    ).scalar()
    cap = F.greatest("runner_up", p90_magnitude) * spike_factor
    return training.withColumn("runner_up", second_largest).withColumn(
        "capped", F.signum("value") * F.least(magnitude, cap)
    )


def _fit_calendar(
    training: DataFrame, holdout_start: dt.date, horizon: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return calendar factors for the training and holdout days, fitted on the daily totals of all training data."""
    totals = dict(
        training.groupBy("offset").agg(F.sum("amount").cast("double")).collect()
    )
    n_days = -min(totals, default=-1)
    history = np.zeros(n_days)
    history[list(totals)] = np.maximum(list(totals.values()), 0)
    factors = compute_calendar_factors(
        history, np.datetime64(holdout_start) + np.arange(-n_days, horizon)
    )
    return factors[:n_days], factors[n_days:]


def compute_calendar_factors(
    history: np.ndarray, days: Sequence[dt.date] | np.ndarray
) -> np.ndarray:
    """Return each day's seasonal factor relative to an average day. `history` has the totals of the leading `days`.

    A weekday's factor is its median share of a week. A date that fell far below its weekday's norm in
    every observed year, such as a public holiday, is scaled down. Medians make both robust to outliers.
    """
    # Indices into `days` of the full weeks, aligned to the end of the history, excluding weeks with no sales.
    week_indices = np.arange(len(history) % 7, len(history)).reshape(-1, 7)
    week_indices = week_indices[history[week_indices].any(axis=1)]
    if len(week_indices) < MIN_CALENDAR_WEEKS:
        return np.ones(len(days))
    shares = history[week_indices] / history[week_indices].mean(axis=1, keepdims=True)
    seasonality = np.median(shares, axis=0)
    seasonality = (
        seasonality / seasonality.mean() if seasonality.any() else shares.mean(axis=0)
    )

    trading_days = week_indices[:, seasonality > 0]
    days = np.asarray(days, "datetime64[D]")
    months = days.astype("datetime64[M]")
    date_keys = months.astype(int) % 12 * 31 + (days - months).astype(int)
    holiday_factors = _compute_holiday_factors(
        history[trading_days] / seasonality[seasonality > 0], date_keys[trading_days]
    )
    weekday_factors = seasonality[(np.arange(len(days)) - len(history)) % 7]
    return weekday_factors * holiday_factors[date_keys]


def _compute_holiday_factors(
    adjusted_totals: np.ndarray, date_keys: np.ndarray
) -> np.ndarray:
    """Return a factor for each of 12 x 31 dates: 1, unless its weekday-adjusted total was always far below the weekly median."""
    weekly_medians = np.median(adjusted_totals, axis=1, keepdims=True)
    ratios = np.divide(
        adjusted_totals,
        weekly_medians,
        out=np.ones_like(adjusted_totals),
        where=weekly_medians > 0,
    )
    threshold = min(0.5, 1 - 4 * np.median(np.abs(ratios - 1)))
    ratios_by_date = defaultdict(list)
    for key, ratio in zip(date_keys.ravel(), ratios.ravel(), strict=True):
        ratios_by_date[key].append(ratio)
    return np.array(
        [
            (
                np.mean(observed)
                if max(observed := ratios_by_date[key], default=1) < threshold
                else 1
            )
            for key in range(12 * 31)
        ]
    )
