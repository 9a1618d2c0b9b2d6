"""Market basket jobs that mine frequent itemsets and association rules from store lines or a web basket file."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.items import itemset_text, rule_text
from tillroll.jobs.intake import ingest_baskets
from tillroll.operators.baskets import (
    to_basket_lines,
    collect_item_sets,
    format_baskets_as_text,
)
from tillroll.operators.cleaning import check_cleaned
from tillroll.operators.mining.itemsets import Itemsets, mine_baskets, mine_lines
from tillroll.operators.mining.rules import (
    RULE_COLUMNS,
    generate_association_rules,
    flatten_rules,
    network_edges,
    build_network_nodes,
    predict,
)
from tillroll.sources.landing import land_text
from tillroll.sources.scratch import materialize, release
from tillroll.sources.warehouse import Warehouse
from tillroll.validation import require_fraction

logger = logging.getLogger(__name__)

# Default thresholds. The rule network includes rarer products and weaker rules than the predictions do.
STORE_SUPPORT = 0.02
WEB_SUPPORT = 0.005
CONFIDENCE = 0.4
NETWORK_SUPPORT = 0.003
NETWORK_CONFIDENCE = 0.01
NETWORK_CUT = 0.02

BASKET_FILE_FOLDER = "exports/baskets"


@dataclass(frozen=True)
class StoreBasketTables:
    itemsets: DataFrame
    rules: DataFrame
    predictions: DataFrame


@dataclass(frozen=True)
class WebBasketTables:
    n_baskets: int
    itemsets: DataFrame
    rules: DataFrame


@dataclass(frozen=True)
class RuleNetworkTables:
    rules: DataFrame
    edges: DataFrame
    nodes: DataFrame


def run_store_basket_job(
    warehouse: Warehouse,
    table: str,
    support: float = STORE_SUPPORT,
    confidence: float = CONFIDENCE,
) -> StoreBasketTables:
    """Mine a saved table of cleaned lines; save its itemsets, its rules and suggestions for each receipt."""
    require_fraction("confidence", confidence)
    baskets = materialize(collect_item_sets(warehouse.table(table)))
    itemsets = mine_baskets(baskets, support)
    saved_itemsets, rules = warehouse.save_all(
        store_itemsets=itemsets.table,
        store_rules=generate_association_rules(itemsets, confidence).select(
            *RULE_COLUMNS
        ),
    )
    predictions = warehouse.save(
        predict(baskets, rules, "receipt_id"), "store_predictions"
    )
    release(baskets)
    return StoreBasketTables(saved_itemsets, rules, predictions)


def run_web_basket_job(
    warehouse: Warehouse,
    path: str,
    support: float = WEB_SUPPORT,
    confidence: float = CONFIDENCE,
) -> WebBasketTables:
    """Mine a basket text file and save the itemsets and rules, each with a human-readable text column."""
    require_fraction("confidence", confidence)
    itemsets = mine_basket_file(warehouse, path, support)
    columns = ("antecedent", "consequent", "confidence")
    rules = generate_association_rules(itemsets, confidence).select(
        *columns, rule_text(*map(F.col, columns)).alias("rule_text")
    )
    return WebBasketTables(
        itemsets.n_baskets,
        *warehouse.save_all(web_itemsets=add_itemset_text(itemsets), web_rules=rules),
    )


def run_rule_network_job(
    warehouse: Warehouse,
    table: str,
    support: float = NETWORK_SUPPORT,
    confidence: float = NETWORK_CONFIDENCE,
    cut: float = NETWORK_CUT,
) -> RuleNetworkTables:
    """Mine a saved table of cleaned lines; save the flattened rules and the network of those above `cut`."""
    for name, threshold in {
        "support": support,
        "confidence": confidence,
        "cut": cut,
    }.items():
        require_fraction(name, threshold)
    lines = warehouse.table(table)
    check_cleaned(lines)
    mined_rules = generate_association_rules(
        mine_lines(to_basket_lines(lines), support), confidence
    )
    rules = warehouse.save(flatten_rules(mined_rules), "network_rules")
    edges = network_edges(rules, cut)
    return RuleNetworkTables(
        rules,
        *warehouse.save_all(
            network_edges=edges, network_nodes=build_network_nodes(edges)
        ),
    )


def mine_basket_file(
    warehouse: Warehouse, path: str, support: float = WEB_SUPPORT
) -> Itemsets:
    """Mine frequent itemsets from a basket text file. The basket count is logged and included in the result."""
    require_fraction("support", support)
    itemsets = mine_baskets(ingest_baskets(warehouse, path), support)
    logger.info("read %d baskets from %s", itemsets.n_baskets, path)
    return itemsets


def add_itemset_text(itemsets: Itemsets) -> DataFrame:
    """Return the itemsets with a human-readable `itemset_text` column."""
    return itemsets.table.withColumn(
        "itemset_text", itemset_text(F.col("items"), F.col("freq"))
    )


def export_basket_file(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Write the receipts to `BASKET_FILE_FOLDER` as a basket text file, and return them with their IDs."""
    baskets = warehouse.save(format_baskets_as_text(lines), "receipt_basket_texts")
    land_text(baskets, "items_text", warehouse.path(BASKET_FILE_FOLDER))
    return baskets
