"""Frequent itemsets, association rules, the rule network and sequential patterns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.items import pattern_text
from tillroll.jobs import basket_mining
from tillroll.jobs.basket_mining import (
    CONFIDENCE,
    NETWORK_CONFIDENCE,
    NETWORK_CUT,
    NETWORK_SUPPORT,
    STORE_SUPPORT,
)
from tillroll.operators.baskets import to_basket_lines
from tillroll.operators.cleaning import filter_valid_dates
from tillroll.operators.graph import Graph
from tillroll.operators.graph.pagerank import pagerank
from tillroll.operators.mining import itemsets, rules, sequences
from tillroll.plans import sql_parts as sql
from tillroll.plans.inputs import cleaned_lines
from tillroll.sources.dataset import table_path
from tillroll.sources.scratch import materialize
from tillroll.sources.warehouse import Warehouse
from tillroll.validation import require_fraction

HOLDOUT_START = dt.date(2023, 10, 1)
_RECEIPT_LINES = "cleaned_receipt_lines"

_NETWORK = f"""RECURSIVE {sql.STORE_BASKETS_CTE}, {sql.rules(0.003, 0.01)},
edges AS (SELECT antecedent[1] AS src, consequent AS dst, confidence FROM rules WHERE confidence > 0.02),
vertices AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges)"""

_VISITS = f"""{sql.CLEANED_CTE},
bought AS (
    SELECT DISTINCT customer_id, sale_day, product_id FROM cleaned
    WHERE customer_id IS NOT NULL AND sale_day IS NOT NULL)"""


def store_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets from store receipts at minimum support 0.02."""
    return _mine_store_itemsets(spark, data_dir, STORE_SUPPORT).table


STORE_FREQUENT_ITEMSETS_SQL = f"WITH RECURSIVE {sql.STORE_BASKETS_CTE}, {sql.itemsets(0.02)} SELECT * FROM itemsets"


def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the frequent itemsets in store receipts at minimum support 0.003 for a low-cost preview."""
    return itemsets.mine_approx_itemsets(
        to_basket_lines(cleaned_lines(spark, data_dir)), NETWORK_SUPPORT
    )


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closed itemsets at minimum support 0.003, flagging maximal ones as product bundle candidates."""
    return itemsets.find_closed_itemsets(
        _mine_store_itemsets(spark, data_dir, NETWORK_SUPPORT)
    )


CLOSED_ITEMSETS_SQL = f"""
WITH RECURSIVE {sql.STORE_BASKETS_CTE}, {sql.itemsets(0.003)}
SELECT small.items, small.freq, max(large.freq) IS NULL AS is_maximal
FROM itemsets small
LEFT JOIN itemsets large ON len(large.items) > len(small.items) AND list_has_all(large.items, small.items)
GROUP BY small.items, small.freq HAVING coalesce(max(large.freq), 0) < small.freq"""


def store_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules from store receipts at minimum support 0.02 and minimum confidence 0.4."""
    freq_itemsets = _mine_store_itemsets(spark, data_dir, STORE_SUPPORT)
    return rules.generate_association_rules(freq_itemsets, CONFIDENCE).select(
        *rules.RULE_COLUMNS
    )


STORE_ASSOCIATION_RULES_SQL = f"""
WITH RECURSIVE {sql.STORE_BASKETS_CTE}, {sql.rules(0.02, 0.4)} SELECT * EXCLUDE (freq) FROM rules"""


def store_basket_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the store basket job end to end and return each receipt with its product recommendations."""
    return basket_mining.run_store_basket_job(
        _prepare_mining_warehouse(spark, data_dir), _RECEIPT_LINES
    ).predictions


STORE_BASKET_PREDICTIONS_SQL = f"""
WITH RECURSIVE {sql.STORE_BASKETS_CTE}, {sql.rules(0.02, 0.4)}, {sql.PREDICTIONS_CTE}
SELECT basket AS receipt_id, items, coalesce(prediction, []) AS prediction
FROM baskets LEFT JOIN suggested USING (basket)"""


def list_basket_rules(
    spark: SparkSession,
    data_dir: str,
    support: float = 0.002,
    confidence: float = 0.005,
    items_col: str = "product_id",
) -> DataFrame:
    """Mine store association rules at low thresholds to cover less common products.

    `meets_defaults` flags rules that also meet the rule network's stricter thresholds.
    """
    require_fraction("confidence", confidence)
    freq_itemsets = itemsets.mine_lines(
        to_basket_lines(cleaned_lines(spark, data_dir), item=items_col), support
    )
    meets_defaults = rules.meets_thresholds(
        freq_itemsets, NETWORK_SUPPORT, NETWORK_CONFIDENCE
    ).alias("meets_defaults")
    return rules.generate_association_rules(freq_itemsets, confidence).select(
        *rules.RULE_COLUMNS, meets_defaults
    )


LIST_BASKET_RULES_SQL = f"""
WITH RECURSIVE {sql.STORE_BASKETS_CTE}, {sql.rules(0.002, 0.005)}
SELECT * EXCLUDE (freq, n), freq >= ceil(0.003 * n) AND confidence >= 0.01 AS meets_defaults FROM rules, total"""


def rule_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate rules mined from receipts before October 2023 on a holdout set of later receipts."""
    lines = (
        _read_dated_lines(spark, data_dir)
        .select("receipt_id", "product_id", "day")
        .toDF("basket", "item", "day")
    )
    return rules.evaluate_on_holdout(
        lines.dropna(), HOLDOUT_START, STORE_SUPPORT, CONFIDENCE
    )


RULE_HOLDOUT_CHECK_SQL = f"""
WITH RECURSIVE {sql.CLEANED_CTE},
receipts AS (
    SELECT receipt_id AS basket, list(DISTINCT product_id) AS items, min(sale_day) < DATE '2023-10-01' AS is_early
    FROM cleaned WHERE receipt_id IS NOT NULL AND sale_day IS NOT NULL GROUP BY receipt_id),
held AS (SELECT basket, unnest(items) AS item FROM receipts WHERE is_early),
total AS (SELECT count(*) AS n FROM receipts WHERE is_early),
{sql.rules(0.02, 0.4)}
SELECT antecedent, consequent, confidence, count(basket) AS n_matched,
       count(*) FILTER (list_contains(items, consequent)) AS n_confirmed,
       n_confirmed / nullif(n_matched, 0) AS test_confidence
FROM rules LEFT JOIN (SELECT * FROM receipts WHERE NOT is_early) ON list_has_all(items, antecedent)
GROUP BY antecedent, consequent, confidence"""


def web_basket_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets from the web basket file at minimum support 0.005 and add a formatted text column."""
    freq_itemsets = basket_mining.mine_basket_file(
        Warehouse.for_query(spark), table_path(data_dir, "web_baskets")
    )
    return basket_mining.add_itemset_text(freq_itemsets)


WEB_BASKET_ITEMSETS_SQL = f"""
WITH RECURSIVE {sql.WEB_BASKETS_CTE}, {sql.itemsets(0.005)}
SELECT *, '[' || array_to_string(items, ',') || '], ' || freq AS itemset_text FROM itemsets"""


def web_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the web basket job end to end and return its association rules with a formatted text column."""
    return basket_mining.run_web_basket_job(
        Warehouse.for_query(spark), table_path(data_dir, "web_baskets")
    ).rules


WEB_BASKET_RULES_SQL = f"""
WITH RECURSIVE {sql.WEB_BASKETS_CTE}, {sql.rules(0.005, 0.4)}
SELECT antecedent, consequent, confidence,
       '[' || array_to_string(antecedent, ',') || ']=> [' || consequent || '],' || confidence AS rule_text
FROM rules"""


def flattened_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the low-support store rules into fixed columns for spreadsheets and charts."""
    freq_itemsets = _mine_store_itemsets(spark, data_dir, NETWORK_SUPPORT)
    return rules.flatten_rules(
        rules.generate_association_rules(freq_itemsets, NETWORK_CONFIDENCE)
    )


FLATTENED_RULES_SQL = f"""
WITH {_NETWORK} SELECT antecedent[1] AS lhs_0, antecedent[2] AS lhs_1, consequent AS rhs_0, confidence FROM rules"""


def rule_network_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rule network job end to end on the store lines and return the product network's edges."""
    return basket_mining.run_rule_network_job(
        _prepare_mining_warehouse(spark, data_dir), _RECEIPT_LINES
    ).edges


RULE_NETWORK_EDGES_SQL = f"WITH {_NETWORK} SELECT * FROM edges"


def rule_network_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rule network's product nodes for visualization."""
    return rules.build_network_nodes(
        rules.network_edges(flattened_rules(spark, data_dir), NETWORK_CUT)
    )


RULE_NETWORK_NODES_SQL = (
    f"WITH {_NETWORK} SELECT id, id AS label, id AS title FROM vertices"
)


def rule_network_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each product in the rule network."""
    edges = materialize(
        rules.network_edges(flattened_rules(spark, data_dir), NETWORK_CUT)
    )
    return pagerank(Graph(rules.build_network_nodes(edges), edges)).withColumnRenamed(
        "id", "product_id"
    )


RULE_NETWORK_PAGERANK_SQL = (
    f"WITH {_NETWORK}, {sql.PAGERANK_CTE} SELECT id AS product_id, pagerank FROM ranked"
)


def receipt_sequential_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sequential patterns at minimum support 0.2, treating each receipt as a single-basket sequence."""
    lines = cleaned_lines(spark, data_dir)
    return _with_pattern_text(
        sequences.mine_sequential_patterns(lines, "receipt_id", None, "product_id")
    )


RECEIPT_SEQUENTIAL_PATTERNS_SQL = f"""
WITH RECURSIVE {sql.STORE_BASKETS_CTE}, {sql.itemsets(0.2)}
SELECT [items] AS "pattern", freq, '[[' || array_to_string(items, ', ') || ']], ' || freq AS pattern_text
FROM itemsets WHERE len(items) <= 5"""


def customer_sequential_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sequential patterns of up to five products from customer visit histories at minimum support 0.2."""
    lines = _read_dated_lines(spark, data_dir)
    return _with_pattern_text(
        sequences.mine_sequential_patterns(lines, "customer_id", "day", "product_id")
    )


CUSTOMER_SEQUENTIAL_PATTERNS_SQL = f"""
WITH RECURSIVE {_VISITS},
enough AS (SELECT ceil(0.2 * count(DISTINCT customer_id)) AS n FROM bought),
common AS (FROM bought QUALIFY count(DISTINCT customer_id) OVER (PARTITION BY product_id) >= (FROM enough)),
endings AS (
    SELECT customer_id, sale_day AS last_day, [[product_id]] AS steps FROM common
    UNION ALL
    SELECT * FROM (
        SELECT DISTINCT customer_id, sale_day,
               if(sale_day = last_day, list_append(steps[:-2], list_append(steps[-1], product_id)),
                  list_append(steps, [product_id])) AS longer
        FROM endings JOIN common USING (customer_id)
        WHERE len(flatten(steps)) < 5
          AND (sale_day > last_day OR (sale_day = last_day AND product_id > steps[-1][-1])))
    QUALIFY count(DISTINCT customer_id) OVER (PARTITION BY longer) >= (FROM enough)),
patterns AS (SELECT steps, count(DISTINCT customer_id) AS freq FROM endings GROUP BY steps)
SELECT steps AS "pattern", freq,
       '[[' || array_to_string([array_to_string(step, ', ') FOR step IN steps], '], [') || ']], ' || freq
           AS pattern_text
FROM patterns"""


def next_visit_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules linking a purchased product to products bought on the customer's next visit."""
    return sequences.mine_next_visit_rules(_read_dated_lines(spark, data_dir))


NEXT_VISIT_RULES_SQL = f"""
WITH {_VISITS},
steps AS (
    SELECT customer_id, sale_day, lead(sale_day) OVER (PARTITION BY customer_id ORDER BY sale_day) AS next_day
    FROM (SELECT DISTINCT customer_id, sale_day FROM bought) QUALIFY next_day IS NOT NULL),
starts AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n_starts
    FROM steps JOIN bought USING (customer_id, sale_day))
SELECT starts.product_id, later.product_id AS next_product_id, count(*) AS n_steps,
       count(*) / n_starts AS confidence, avg(next_day - starts.sale_day) AS mean_gap_days
FROM starts JOIN bought later ON later.customer_id = starts.customer_id AND later.sale_day = next_day
GROUP BY starts.product_id, later.product_id, n_starts
HAVING count(*) >= (SELECT ceil(0.003 * count(*)) FROM steps)"""


def _mine_store_itemsets(
    spark: SparkSession, data_dir: str, support: float
) -> itemsets.Itemsets:
    return itemsets.mine_lines(to_basket_lines(cleaned_lines(spark, data_dir)), support)


def _read_dated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_dates(cleaned_lines(spark, data_dir), "delivery_date")


def _prepare_mining_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """A warehouse with the saved table of cleaned lines that the mining jobs start from."""
    warehouse = Warehouse.for_query(spark)
    warehouse.save(
        cleaned_lines(spark, data_dir).select("receipt_id", "product_id"),
        _RECEIPT_LINES,
    )
    return warehouse


def _with_pattern_text(patterns: DataFrame) -> DataFrame:
    return patterns.withColumn(
        "pattern_text", pattern_text(F.col("pattern"), F.col("freq"))
    )
