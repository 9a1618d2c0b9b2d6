"""Test the built-in queries against their DuckDB reference SQL on standard, edge-case and empty datasets."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql, get_physical_plan, collect_rows
from tests.datasets import generate_edge_case_tables, write_dataset
from tillroll.plans.index import discover_queries

QUERIES = discover_queries()
DATASETS = ("sf0.001", "awkward", "empty")
FORBIDDEN_PLAN_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
)


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory) -> dict[str, str]:
    return {
        "sf0.001": str(data_root / "sf0.001"),
        "awkward": str(
            write_dataset(
                tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
            )
        ),
        "empty": str(write_dataset(tmp_path_factory.mktemp("empty"), {})),
    }


@pytest.fixture(scope="module")
def outcomes(request, spark, folders):
    """Run the selected test cases concurrently, since each mostly waits on small Spark jobs."""

    def check_query(name: str, dataset: str) -> None:
        query, data_dir = QUERIES[name], folders[dataset]
        result_df = query.run(spark, data_dir)
        if query.sql:
            assert_matches_sql(result_df, query.sql, data_dir)
        elif dataset == "empty":
            assert collect_rows(result_df) == []
        else:
            collect_rows(result_df)
        assert not FORBIDDEN_PLAN_OPERATORS.search(get_physical_plan(result_df))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["dataset"]): pool.submit(check_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", QUERIES)
def test_query(outcomes, name, dataset):
    outcomes[name, dataset].result()


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("store_revenue_by_product", "revenue"),
        ("store_revenue_by_store", "revenue"),
        ("store_units_by_day_product", "delivery_date"),
        ("store_sales_by_day_product", "revenue"),
        ("web_lines_by_delivery_method", "n_lines"),
        ("web_sales_by_product", "revenue"),
        ("web_sales_by_day", "revenue"),
        ("web_sales_by_day_product", "revenue"),
    ],
)
def test_reports_are_sorted_descending_with_nulls_last(spark, folders, name, column):
    values = [
        row[column] for row in QUERIES[name].run(spark, folders["awkward"]).collect()
    ]
    non_null_values = sorted(
        (value for value in values if value is not None), reverse=True
    )
    assert len(set(non_null_values)) > 1
    assert values == non_null_values + [None] * (len(values) - len(non_null_values))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, folders):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    report_df = QUERIES["store_revenue_by_store"].run(spark, folders["sf0.001"])
    plan = get_physical_plan(report_df)
    assert "Not(StringStartsWith(product_id,MAT))" in plan.partition("PushedFilters")[2]
    assert (
        "ReadSchema: struct<product_id:string,store_name:string,gross_price:decimal(18,4)>"
        in plan
    )


def test_null_date_filter_parses_each_date_once(spark, folders):
    series_df = QUERIES["product_weekly_series"].run(spark, folders["sf0.001"])
    assert get_physical_plan(series_df).count("regexp_replace(delivery_date") == 1


@pytest.mark.parametrize(
    "name",
    [
        "store_units_by_day_product",
        "store_sales_by_day_product",
        "web_sales_by_day_product",
    ],
)
def test_daily_product_reports_shuffle_once_to_aggregate_and_once_to_sort(
    spark, folders, name
):
    plan = get_physical_plan(QUERIES[name].run(spark, folders["sf0.001"]))
    assert re.findall(r"Exchange (\w+)", plan) == [
        "rangepartitioning",
        "hashpartitioning",
    ]
