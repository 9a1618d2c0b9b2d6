"""Report tests on small synthetic inputs with hand-calculated expected results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests.comparing import assert_same_rows, collect_rows
from tillroll.functions.amounts import line_revenue
from tillroll.operators import channels, cleaning, store_reports, web_reports
from tillroll.schemas import STORE_LINES_SCHEMA, WEB_LINES_SCHEMA


def line(product: str | None, price: str = "1", quantity: str = "1", **more) -> dict:
    return {
        "product_id": product,
        "gross_price": Decimal(price),
        "quantity": Decimal(quantity),
        **more,
    }


def test_audit_remainder_includes_two_families_removed_by_cleaning(frame):
    valid_ids = ["bt1", "XBT1", " AEC1", "B_T1", ""]
    lines_df = frame(
        map(line, ["BT1", "AEC1", "BET1", "VOLG1", "QSC1", "MAT1", None, *valid_ids]),
        STORE_LINES_SCHEMA,
    )
    assert [row.product_id for row in cleaning.clean(lines_df).collect()] == valid_ids
    audit_counts = dict(cleaning.audit_prefixes(lines_df).collect())
    assert audit_counts == {
        "total": 12,
        "AEC": 1,
        "BET": 1,
        "BT": 1,
        "VOLG": 1,
        "remainder": 7,
    }


def test_product_revenue_is_ranked_and_rounded_from_exact_sums(frame):
    lines_df = frame(
        [
            line("a", "1.4951"),
            line("b", "1.4999"),
            line("c", "-0.25"),
            line("c", "-0.25"),
        ],
        STORE_LINES_SCHEMA,
    )
    assert collect_rows(
        store_reports.revenue_by_product(lines_df).drop("product_name")
    ) == [
        ("b", Decimal("1.50"), 1),
        ("a", Decimal("1.50"), 1),
        ("c", Decimal("-0.50"), -1),
    ]


def test_revenue_ignores_quantity_by_default(frame):
    lines_df = frame([line("a", "2", quantity="3")], STORE_LINES_SCHEMA)
    reports = (
        store_reports.revenue_by_product,
        store_reports.revenue_by_store,
        store_reports.sales_by_day_product,
    )
    for report in reports:
        assert report(lines_df).first().revenue == 2
        assert (
            report(lines_df, line_revenue("quantity", "gross_price")).first().revenue
            == 6
        )


def test_abc_class_thresholds_are_inclusive(frame):
    revenues = {"a": "79", "b": "1", "c": "1", "credit": "-5", "free": "0"} | {
        f"z{n:02}": "1" for n in range(19)
    }
    classes_df = store_reports.assign_abc_classes(
        frame([line(*entry) for entry in revenues.items()], STORE_LINES_SCHEMA)
    )
    assert (
        "".join(row.abc_class for row in classes_df.orderBy("position").collect())
        == "AA" + "B" * 15 + "C" * 5
    )


def test_outlier_threshold_is_exclusive(frame):
    prices = ["1", "1", "2", "3", "200", "200.0001", "-201", "0"]
    outliers_df = store_reports.find_revenue_outliers(
        frame([line("a", price, store_id="1") for price in prices], STORE_LINES_SCHEMA)
    )
    assert_same_rows(
        outliers_df.select("gross_price", "median_price"),
        [(Decimal("200.0001"), 2), (-201, 2)],
    )


def test_weekly_series_fills_gaps_and_includes_prior_year_value(frame):
    lines = [
        line("a", quantity="8", delivery_date="09.01.2022"),
        line("a", quantity="2", delivery_date="2023-01-02"),
    ]
    weeks = collect_rows(
        store_reports.build_weekly_series(frame(lines, STORE_LINES_SCHEMA))
        .drop("product_id")
        .orderBy("week_start")
    )
    assert len(weeks) == 53
    assert weeks[:2] == [
        (dt.date(2022, 1, 3), 8, 8.0, None),
        (dt.date(2022, 1, 10), 0, 4.0, None),
    ]
    assert weeks[-1] == (dt.date(2023, 1, 2), 2, 0.5, 8)


def test_reconciliation_tolerates_one_cent_difference(frame):
    revenues = [Decimal("6.01"), Decimal("5.9899"), None]
    lines = [
        {"quantity": Decimal(2), "unit_price": Decimal(3), "line_revenue": amount}
        for amount in revenues
    ]
    assert collect_rows(
        web_reports.reconcile_revenue(frame(lines, WEB_LINES_SCHEMA))
    ) == [(None, 3, 1, 1, Decimal("11.9999"), 12)]


def test_line_join_fans_out_but_daily_comparison_does_not(frame):
    store_df = frame(
        [line("a", "5", supplier_product_id="7")] * 2 + [line("b")], STORE_LINES_SCHEMA
    )
    web_df = frame(
        [{"product_id": "7", "quantity": Decimal(1), "unit_price": Decimal(4)}] * 3
        + [{}],
        WEB_LINES_SCHEMA,
    )
    assert (
        collect_rows(channels.join_channels_by_product(store_df, web_df))
        == [(None, "a", None, 5, 4)] * 6
    )
    assert collect_rows(channels.sales_by_day_product(store_df, web_df)) == [
        ("7", None, 2, 10, 3, 12)
    ]
