from __future__ import annotations

import csv
import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tests.comparing import collect_rows
from tests.datasets import csv_record
from tillroll.functions import amounts, dates, items, records
from tillroll.schemas import QUANTITY


def evaluate(frame, column_fn, inputs, data_type="string") -> dict:
    df = frame([(value,) for value in inputs], f"value {data_type}")
    return dict(collect_rows(df.select("value", column_fn(F.col("value")))))


def test_parse_day_accepts_dotted_and_iso_formats_and_ignores_time(frame):
    inputs = [
        "05.03.2021",
        "5.3.2021",
        "05.3.2021 10:00\nlater",
        "05.03.2021T1",
        "2021-03-05",
        "2021-03-05T23:59:00",
    ]
    assert evaluate(frame, dates.parse_day, inputs) == dict.fromkeys(
        inputs, dt.date(2021, 3, 5)
    )


def test_parse_day_returns_null_for_invalid_input(frame):
    inputs = [
        *(
            "31.02.2021",
            "29.02.2023",
            "00.00.0000",
            "01.01.0000",
            "14.03.22",
            "05.03.20211",
            "005.03.2021",
        ),
        *(
            "2021-3-5",
            "2021/03/05",
            "2021-03",
            " 05.03.2021",
            "05.03.2021\n",
            "٠٥.٠٣.٢٠٢١",
            "",
            None,
        ),
    ]
    assert evaluate(frame, dates.parse_day, inputs) == dict.fromkeys(inputs)


def test_extract_date_accepts_timestamp_and_string_columns(frame):
    df = frame(
        [(dt.datetime(2021, 3, 5, 23, 59), "5.3.2021")], "at timestamp_ntz, text string"
    )
    dates_df = df.select(
        *(
            dates.format_dotted_date(dates.extract_date(df, column))
            for column in df.columns
        )
    )
    assert collect_rows(dates_df) == [("05.03.2021", "05.03.2021")]


def test_parse_amount_accepts_only_plain_decimals_within_range(frame):
    expected = {
        "-12.5": Decimal("-12.5"),
        "007": Decimal(7),
        "0.0005": Decimal("0.001"),
        "-0.0005": Decimal("-0.001"),
        "0" * 50 + "1." + "4" * 50: Decimal("1.444"),
        "9" * 15: Decimal("9" * 15),
    } | dict.fromkeys(
        [
            "9" * 15 + ".9995",
            "9" * 50,
            "12,50",
            "1'250.00",
            "1e3",
            "+1",
            ".5",
            "5.",
            " 1",
            "1\n",
            "",
        ]
    )
    assert (
        evaluate(frame, lambda col: amounts.parse_amount(col, QUANTITY), expected)
        == expected
    )


def test_amounts_round_half_away_from_zero_without_overflow(frame):
    values = [
        Decimal("2.5"),
        Decimal("-2.5"),
        Decimal("0.125"),
        Decimal("123456789012.5"),
    ]
    rounded = evaluate(frame, amounts.whole_amount, values, "decimal(28,4)")
    assert list(rounded.values()) == [3, -3, 0, 123456789013]
    assert evaluate(frame, amounts.round_amount, values, "decimal(28,4)")[
        values[2]
    ] == Decimal("0.13")


def test_split_items_trims_line_and_splits_only_on_delimiter(frame):
    expected = {
        "b  a b": ("b", "a", "b"),
        "\t a\tb c \r": ("a\tb", "c"),
        "\xa0a": ("\xa0a",),
        " \t ": (),
        "": (),
    }
    assert evaluate(frame, items.split_items, expected) == expected
    assert evaluate(frame, lambda col: items.split_items(col, "|"), ["a b|c"]) == {
        "a b|c": ("a b", "c")
    }


def test_formats_itemsets_rules_and_patterns_as_text(spark):
    itemset = F.lit(["a", "b"])
    formatted_df = spark.range(1).select(
        items.itemset_text(itemset, F.lit(12)),
        items.rule_text(itemset, F.lit("c"), F.lit(0.75)),
        items.pattern_text(F.array(itemset, F.lit(["c"])), F.lit(12)),
        items.item_at(itemset, 2),
    )
    assert collect_rows(formatted_df) == [
        ("[a,b], 12", "[a,b]=> [c],0.75", "[[a, b], [c]], 12", None)
    ]


def test_split_fields_matches_stdlib_csv_parser(frame):
    rng = random.Random(0)
    inputs = [
        csv_record(
            "".join(rng.choices('a",\\ \n', k=rng.randrange(5))) for _ in range(3)
        )
        for _ in range(500)
    ]
    inputs.append(csv_record(['x"' * 20_000, "end"]))
    parsed = evaluate(
        frame,
        lambda col: F.transform(records.split_fields(col), records.field_value),
        inputs,
    )
    assert parsed == {text: tuple(next(csv.reader([text]))) for text in inputs}
    assert all(evaluate(frame, records.is_valid_record, inputs).values())


def test_is_valid_record_rejects_malformed_quoting(frame):
    # Synthetic records, each intentionally malformed.
    malformed = ['a"b,c', '"open,c', '"a"b,c', ' "a",b', "a\nb", 'a,"b""', "a,b\r"]
    assert evaluate(frame, records.is_valid_record, malformed) == dict.fromkeys(
        malformed, False
    )
