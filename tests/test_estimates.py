"""Compare approximate aggregates and samples with exact results."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import pytest

from tests.comparing import assert_same_rows, connect_duckdb, collect_rows
from tillroll.operators.baskets import sample_baskets
from tillroll.operators.estimates import (
    estimate_receipt_value_quantiles,
    estimate_store_reach,
)
from tillroll.plans import loading, mining, store
from tillroll.plans import sql_parts as sql
from tillroll.plans.inputs import cleaned_lines
from tillroll.schemas import STORE_LINES_SCHEMA


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def exact(data_dir: str, query: str) -> list[tuple]:
    return (
        connect_duckdb(data_dir).execute(f"WITH {sql.CLEANED_CTE} {query}").fetchall()
    )


def test_store_reach_is_within_five_percent(spark, data_dir):
    estimates = {
        row[:2]: row[2:] for row in store.approx_store_reach(spark, data_dir).collect()
    }
    expected_rows = exact(
        data_dir,
        """SELECT if(grouping(store_id) = 1, 'total', 'store'), store_id, count(*), count(DISTINCT receipt_id),
           count(DISTINCT customer_id), count(DISTINCT product_id) FROM cleaned GROUP BY ROLLUP (store_id)""",
    )
    assert len(estimates) == len(expected_rows)
    for expected in expected_rows:
        assert estimates[expected[:2]][0] == expected[2]
        assert estimates[expected[:2]][1:] == pytest.approx(
            expected[3:], rel=0.05, abs=3
        )


def test_store_reach_counts_empty_strings_but_not_nulls(frame):
    reach_df = estimate_store_reach(frame([{"product_id": ""}] * 2, STORE_LINES_SCHEMA))
    assert_same_rows(
        reach_df, [("store", None, 2, 0, 0, 1), ("total", None, 2, 0, 0, 1)]
    )


def test_quantiles_are_receipt_values_within_rank_error_tolerance(spark, data_dir):
    store_values = dict(
        exact(
            data_dir,
            """SELECT store_id, list(value ORDER BY value) FROM (
               SELECT store_id, receipt_id, sum(gross_price) AS value FROM cleaned GROUP BY ALL)
               WHERE COLUMNS(*) IS NOT NULL GROUP BY store_id""",
        )
    )
    estimates = store.approx_basket_value_quantiles(spark, data_dir).collect()
    assert {row.store_id: row.n_receipts for row in estimates} == {
        key: len(values) for key, values in store_values.items()
    }
    for store_id, n, *quantiles in estimates:
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (
                estimate
                in store_values[store_id][
                    max(math.floor((q - 0.005) * n) - 1, 0) : math.ceil((q + 0.005) * n)
                ]
            )


def test_quantiles_preserve_decimals_beyond_double_precision(frame):
    prices = [Decimal("0.1"), Decimal("0.2"), Decimal("98765432109876.5433")]
    lines = [
        {"store_id": "1", "receipt_id": str(price), "gross_price": price}
        for price in prices
    ]
    assert collect_rows(
        estimate_receipt_value_quantiles(frame(lines, STORE_LINES_SCHEMA))
    ) == [("1", 3, prices[1], prices[2], prices[2])]


def test_approx_frequent_itemsets_finds_high_support_itemsets(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    query = f"WITH RECURSIVE {sql.STORE_BASKETS_CTE}, {sql.itemsets(0.002)} SELECT items, freq / n FROM itemsets, total"
    expected = {
        tuple(items): support
        for items, support in connect_duckdb(data_dir).execute(query).fetchall()
    }
    estimates = dict(collect_rows(mining.approx_frequent_itemsets(spark, data_dir)))
    assert (
        {items for items, support in expected.items() if support >= 0.004}
        <= set(estimates)
        <= set(expected)
    )
    assert estimates == pytest.approx(
        {items: expected[items] for items in estimates}, rel=0.1, abs=0.001
    )


def test_sample_contains_complete_receipts_and_is_deterministic(spark, data_dir):
    line_counts = dict(
        exact(
            data_dir,
            "SELECT receipt_id, count(*) FROM cleaned WHERE receipt_id IS NOT NULL GROUP BY ALL",
        )
    )
    sample_df = loading.receipt_sample_export(spark, data_dir)
    sampled_line_counts = Counter(row.receipt_id for row in sample_df.collect())

    assert (
        abs(len(sampled_line_counts) - len(line_counts) / 100)
        <= 4 * math.sqrt(len(line_counts) / 100) + 1
    )
    assert sampled_line_counts == {
        receipt_id: line_counts[receipt_id] for receipt_id in sampled_line_counts
    }
    repartitioned_df = cleaned_lines(spark, data_dir).repartition(5)
    assert_same_rows(
        sample_df, sample_baskets(repartitioned_df, 0.01).select(*sample_df.columns)
    )
