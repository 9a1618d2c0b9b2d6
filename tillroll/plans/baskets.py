"""Basket aggregation and product co-occurrence queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.basket_mining import export_basket_file
from tillroll.jobs.intake import ingest_baskets
from tillroll.operators import baskets
from tillroll.operators.mining import pairs
from tillroll.plans import sql_parts as sql
from tillroll.plans.inputs import cleaned_lines
from tillroll.sources.dataset import table_path
from tillroll.sources.warehouse import Warehouse

_PRODUCT_PAIRS = f"""{sql.STORE_BASKETS_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS n_holding FROM held),
pairs AS (
    SELECT one.item AS a, other.item AS b, one.n_holding AS n_a, other.n_holding AS n_b, count(*) AS n_together
    FROM counted one JOIN counted other ON one.basket = other.basket AND one.item <> other.item GROUP BY ALL)"""


def web_basket_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the web basket file into item arrays with total and distinct item counts."""
    lines = ingest_baskets(
        Warehouse.for_query(spark), table_path(data_dir, "web_baskets")
    )
    return lines.selectExpr(
        "items", "size(items) AS n_items", "size(array_distinct(items)) AS n_distinct"
    )


WEB_BASKET_SCAN_SQL = f"""
WITH {sql.WEB_ITEMS_CTE}
SELECT items, len(items)::INTEGER AS n_items, len(list_distinct(items))::INTEGER AS n_distinct FROM web_items"""


def receipt_baskets_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the distinct products on each store receipt."""
    return baskets.collect_item_sets(cleaned_lines(spark, data_dir))


RECEIPT_BASKETS_SET_SQL = f"""
WITH {sql.STORE_BASKETS_CTE} SELECT basket AS receipt_id, list(item ORDER BY item) AS items FROM held GROUP BY ALL"""


def receipt_baskets_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the products on each store receipt, keeping duplicates."""
    return baskets.collect_item_lists(cleaned_lines(spark, data_dir))


RECEIPT_BASKETS_LIST_SQL = f"""
WITH {sql.CLEANED_CTE}
SELECT receipt_id, list(product_id ORDER BY product_id) AS items
FROM cleaned WHERE receipt_id IS NOT NULL GROUP BY receipt_id"""


def receipt_baskets_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export store receipts to a basket text file and return the formatted baskets."""
    return export_basket_file(
        Warehouse.for_query(spark), cleaned_lines(spark, data_dir)
    )


RECEIPT_BASKETS_TEXT_SQL = f"""
WITH {sql.STORE_BASKETS_CTE}
SELECT basket AS receipt_id, min(item) AS first_item, string_agg(item, ' ' ORDER BY item) AS items_text
FROM held GROUP BY basket"""


def store_basket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile receipt counts and revenue by basket size to help choose mining thresholds."""
    return baskets.profile_basket_sizes(cleaned_lines(spark, data_dir))


STORE_BASKET_PROFILE_SQL = f"""
WITH {sql.CLEANED_CTE},
receipts AS (
    SELECT count(DISTINCT product_id)::INTEGER AS basket_size, count(*) AS n_lines, sum(gross_price) AS revenue
    FROM cleaned WHERE receipt_id IS NOT NULL GROUP BY receipt_id)
SELECT basket_size, count(*) AS n_baskets, sum(n_lines)::BIGINT AS n_lines,
       sum(revenue)::DECIMAL(28, 4) AS revenue,
       sum(count(*)) OVER (ORDER BY basket_size) / sum(count(*)) OVER () AS cumulative_share
FROM receipts GROUP BY basket_size"""


def bought_together_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-purchased products for each store product, with no minimum support."""
    return pairs.top_copurchased_products(cleaned_lines(spark, data_dir))


BOUGHT_TOGETHER_TOP5_SQL = f"""
WITH {_PRODUCT_PAIRS}
SELECT a AS product_id, row_number() OVER (PARTITION BY a ORDER BY n_together DESC, b)::INTEGER AS "position",
       b AS companion_id, n_together, n_together / n_a AS confidence, n_together / n_a / (n_b / n) AS lift
FROM pairs, total QUALIFY "position" <= 5"""


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs whose receipt sets have Jaccard similarity of at least 0.3, including rare products."""
    return pairs.find_similar_products(cleaned_lines(spark, data_dir))


APPROX_SIMILAR_PRODUCTS_SQL = f"""
WITH {_PRODUCT_PAIRS}
SELECT a AS product_a, b AS product_b, n_together, n_together / (n_a + n_b - n_together) AS jaccard
FROM pairs WHERE a < b AND least(n_a, n_b) >= 5 AND n_together * 10 >= (n_a + n_b - n_together) * 3"""


def pair_rules_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine pairwise association rules per store, with chain-wide confidence for comparison."""
    return pairs.pair_rules_by_store(cleaned_lines(spark, data_dir))


PAIR_RULES_BY_STORE_SQL = f"""
WITH {sql.CLEANED_CTE},
held AS (
    SELECT *, count(DISTINCT receipt_id) OVER (PARTITION BY store_id) AS n_baskets,
           count(*) OVER (PARTITION BY store_id, product_id) AS n_here,
           count(*) OVER (PARTITION BY product_id) AS n_anywhere
    FROM (SELECT DISTINCT store_id, receipt_id, product_id FROM cleaned
          WHERE store_id IS NOT NULL AND receipt_id IS NOT NULL)),
pairs AS (
    SELECT store_id, a.product_id AS antecedent, b.product_id AS consequent,
           a.n_baskets, a.n_here, a.n_anywhere, count(*) AS n_together
    FROM held a JOIN held b USING (store_id, receipt_id) WHERE a.product_id <> b.product_id GROUP BY ALL)
SELECT store_id, antecedent, consequent, n_together, n_together / n_here AS confidence,
       sum(n_together) OVER (PARTITION BY antecedent, consequent) / n_anywhere AS chain_confidence
FROM pairs QUALIFY n_together >= 3 AND n_together * 50 >= n_baskets AND n_together * 5 >= n_here * 2"""
