"""Report and association rule tests on small synthetic inputs with hand-calculated expected results."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.comparing import assert_same_rows
from tillroll.operators import (
    baskets,
    channels,
    cleaning,
    quality,
    store_reports,
    web_reports,
)
from tillroll.operators.mining import pairs, rules, sequences
from tillroll.schemas import STORE_LINES_SCHEMA, STORE_RECORDS_SCHEMA, WEB_LINES_SCHEMA

MARCH = dt.date(2023, 3, 1)
APRIL = dt.date(2023, 4, 1)


@pytest.fixture
def lines(frame):
    """Return a factory that builds sales lines from column names and row values. Other columns are null."""

    def make_lines(columns: str, *rows: tuple, schema=STORE_LINES_SCHEMA):
        return frame(
            [dict(zip(columns.split(), row, strict=True)) for row in rows], schema
        )

    return make_lines


@pytest.fixture
def receipts(lines):
    """Return a factory that builds store lines from strings: each word is a receipt and each letter a product."""

    def make_receipts(**stores: str):
        store_baskets = [
            (store, basket) for store, text in stores.items() for basket in text.split()
        ]
        rows = [
            (store, str(receipt_id), product)
            for receipt_id, (store, basket) in enumerate(store_baskets)
            for product in basket
        ]
        return lines("store_id receipt_id product_id", *rows, ("one", None, "a"))

    return make_receipts


def test_shard_profile(frame):
    csv_lines = ["1,1.5,x,", "-2,3", "", "a,b,c,d", ',," 4",,surplus']
    records_df = frame(
        [(n, "A", "a,b,c,d", text.encode()) for n, text in enumerate(csv_lines)],
        STORE_RECORDS_SCHEMA,
    )
    assert_same_rows(
        quality.profile_store_records(records_df).drop("shard"),
        [
            (1, "a", "integer", 3, 1, 2),
            (2, "b", "decimal", 3, 1, 2),
            (3, "c", "text", 3, 1, 0),
            (4, "d", "empty", 3, 3, 0),
        ],
    )


def test_load_quality_counts_one_day_delay_as_on_time(lines):
    loaded_at = dt.datetime(2023, 3, 3, 23)
    rows = [
        ("1", "P", "2.3.2023"),
        ("1", "P", "2.3.2023"),
        ("", None, "1.3.2023"),
        (None, "P", "31.2.2023"),
    ]
    loaded_df = lines(
        "receipt_id product_id delivery_date shard loaded_at",
        *((*row, "A", loaded_at) for row in rows),
    )
    assert_same_rows(
        quality.profile_load_quality(loaded_df), [("A", MARCH, 4, 1, 2, 1, 1, 1, 2)]
    )


def test_control_counts_and_table_description(lines, frame):
    store_df = lines("product_id", ("P",), ("P",), ("BT1",), (None,))
    web_df = lines(
        "product_id order_date",
        ("1", "1.3.2023"),
        ("1", "2023-03-01"),
        (None, "junk"),
        schema=WEB_LINES_SCHEMA,
    )
    texts_df = frame([(1, ""), (2, None)], "line_id long, line_text string")
    counts = {
        "store_lines": 4,
        "cleaned_lines": 2,
        "web_lines": 3,
        "web_products": 2,
        "web_days": 2,
        "web_baskets": 2,
    }
    assert_same_rows(
        quality.compute_control_counts(store_df, web_df, texts_df), counts.items()
    )
    expected_description = [
        ("texts", 1, "line_id", "bigint", 2, 0),
        ("texts", 2, "line_text", "string", 2, 1),
    ]
    assert_same_rows(quality.describe_tables(texts=texts_df), expected_description)


def test_excluded_families(lines):
    store_df = lines(
        "receipt_id product_id gross_price",
        ("1", "BT1", 2),
        (None, "BT", None),
        ("1", "bt1", 5),
        ("2", None, 7),
    )
    expected = [("BT", 2, 2, 1, 2, 0.5), ("MAT", 0, 0, 0, None, 0.0)]
    assert_same_rows(
        cleaning.summarize_excluded_families(store_df, ["BT", "MAT"]), expected
    )


def test_rollup_distinguishes_null_groups_from_totals(lines):
    rows = [
        ("Au", "1.3.2023", "1", 1),
        ("Au", "1.4.2023", "1", 2),
        (None, "junk", None, None),
    ]
    assert_same_rows(
        store_reports.revenue_rollup(
            lines("store_name delivery_date receipt_id gross_price", *rows)
        ),
        [
            *(
                ("store_month", "Au", MARCH, 1, 1, 1),
                ("store_month", "Au", APRIL, 2, 1, 1),
            ),
            *(("month", None, MARCH, 1, 1, 1), ("month", None, APRIL, 2, 1, 1)),
            *(("store", "Au", None, 3, 2, 1), ("total", None, None, 3, 3, 1)),
            *(
                (grain, None, None, None, 1, 0)
                for grain in ("store_month", "store", "month")
            ),
        ],
    )


def test_top_n_reports_break_ties_without_extra_rows(lines):
    rows = [
        ("1", None, "a", 5),
        ("1", "1.3.2023", "c", 5),
        ("1", "1.3.2023", "b", 7),
        ("1", "2023-03-01", "b", -2),
    ]
    store_df = lines(
        "store_id delivery_date product_id gross_price",
        *rows,
        ("2", None, "d", None),
        (None, None, "e", 1),
    )
    expected_days = [
        (1, MARCH, "b", 5, 2),
        (2, MARCH, "c", 5, 1),
        (3, None, "a", 5, 1),
        (4, None, "e", 1, 1),
    ]
    assert_same_rows(store_reports.top_product_days(store_df, 4), expected_days)
    assert_same_rows(
        store_reports.top_products_per_store(store_df, 2),
        [("1", 1, "a", 5, 1), ("1", 2, "b", 5, 2)],
    )


def test_postcode_in_two_provinces_is_counted_once(lines, frame):
    postcodes_df = frame(
        [("1", "Zug"), ("1", "Bern"), ("1", None), (None, "Uri")],
        "postcode string, province string",
    )
    rows = [
        (1, "1", "post", 2),
        (1, "1", "post", 3),
        (2, "1 ", None, None),
        (3, None, None, None),
    ]
    web_df = lines(
        "order_id postcode delivery_method line_revenue", *rows, schema=WEB_LINES_SCHEMA
    )
    assert_same_rows(
        web_reports.sales_by_province(web_df, postcodes_df),
        [("Bern", "post", 1, 2, 5), (None, None, 2, 2, None)],
    )


def test_channel_comparison_does_not_double_count_lines(lines):
    store_df = lines(
        "supplier_product_id quantity gross_price",
        ("1", 2, 3),
        ("1", 2, 3),
        ("", None, 1),
        (None, 1, 1),
    )
    web_df = lines(
        "product_id quantity unit_price",
        ("1", 1, 4),
        ("1", 1, 1),
        ("01", -1, 2),
        schema=WEB_LINES_SCHEMA,
    )
    expected = [
        ("1", "both", 2, 2, 12, 5),
        ("", "store", 1, 0, None, None),
        ("01", "web", 0, 1, None, -2),
    ]
    assert_same_rows(channels.compare_products(store_df, web_df), expected)


def test_basket_sizes(lines):
    rows = [
        ("1", "a", 1),
        ("1", "a", 1),
        ("2", "b", 3),
        ("3", "a", None),
        ("3", "b", None),
        (None, "a", 9),
    ]
    profile_df = baskets.profile_basket_sizes(
        lines("receipt_id product_id gross_price", *rows)
    )
    assert_same_rows(profile_df, [(1, 2, 3, 5, 2 / 3), (2, 1, 2, None, 1.0)])


def test_store_rule_thresholds_are_inclusive(receipts):
    rules_df = pairs.pair_rules_by_store(
        receipts(one="ab " * 4 + "a " * 6, two="abb " * 3 + "a " * 5, three="ab ab")
    )
    assert_same_rows(
        rules_df,
        [
            ("one", "a", "b", 4, 0.4, 0.45),
            ("one", "b", "a", 4, 1.0, 1.0),
            ("two", "b", "a", 3, 1.0, 1.0),
        ],
    )


def test_copurchase_scores_and_tie_breaking(receipts):
    result_df = pairs.top_copurchased_products(receipts(one="abc aab ac a d"), k=1)
    assert_same_rows(
        result_df,
        [
            ("a", 1, "b", 2, 0.5, 1.25),
            ("b", 1, "a", 2, 1.0, 1.25),
            ("c", 1, "a", 2, 1.0, 1.25),
        ],
    )


def test_similar_product_thresholds_are_inclusive(receipts):
    at_threshold = "ab " * 3 + "a " * 2 + "b " * 5
    below_threshold = "cd " * 3 + "c " * 3 + "d " * 5
    infrequent = "ef " * 4
    assert_same_rows(
        pairs.find_similar_products(
            receipts(one=at_threshold + below_threshold + infrequent)
        ),
        [("a", "b", 3, 0.3)],
    )


def test_holdout_split_uses_earliest_basket_date(frame):
    march_rows = [
        (basket, item, MARCH)
        for basket, items in enumerate(["ab", "a", "a", "a", "a"])
        for item in items
    ]
    april_rows = [(1, "b", APRIL), (7, "a", APRIL), (8, "a", APRIL), (8, "c", APRIL)]
    metrics_df = rules.evaluate_on_holdout(
        frame(march_rows + april_rows, "basket int, item string, day date"),
        APRIL,
        0.4,
        0.4,
    )
    assert_same_rows(
        metrics_df, [(["a"], "b", 0.4, 2, 0, 0.0), (["b"], "a", 1.0, 0, 0, None)]
    )


def test_next_visit_rules(frame):
    visits = [
        (1, 1, "aa"),
        (1, 3, "ab"),
        (1, 9, "b"),
        (2, 1, "a"),
        (None, 1, "a"),
        (None, 2, "c"),
    ]
    rows = [
        (customer, MARCH.replace(day=day), item)
        for customer, day, items in visits
        for item in items
    ]
    rules_df = sequences.mine_next_visit_rules(
        frame([*rows, (2, None, "c")], "customer_id long, day date, product_id string"),
        0.5,
    )
    assert_same_rows(
        rules_df,
        [("a", "a", 1, 0.5, 2.0), ("a", "b", 2, 1.0, 4.0), ("b", "b", 1, 1.0, 6.0)],
    )
