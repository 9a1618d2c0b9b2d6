"""DuckDB expressions and common table expressions (CTEs) shared by the SQL queries."""

from __future__ import annotations


def day(expr: str) -> str:
    """Build SQL that parses a string to a date, yielding null if it is invalid."""
    date_part = f"regexp_extract({expr}, '^[^ T]*')"
    return rf"""(CASE
        WHEN {date_part} LIKE '%0000%' THEN NULL
        WHEN regexp_full_match({date_part}, '\d\d?\.\d\d?\.\d{{4}}') THEN try_strptime({date_part}, '%d.%m.%Y')
        WHEN regexp_full_match({date_part}, '\d{{4}}-\d\d-\d\d') THEN try_strptime({date_part}, '%Y-%m-%d')
    END)::DATE"""


def is_plain_decimal(expr: str) -> str:
    return rf"regexp_full_match({expr}, '-?\d+(\.\d+)?')"


def amount(expr: str, scale: int) -> str:
    return f"CASE WHEN {is_plain_decimal(expr)} THEN try_cast({expr} AS DECIMAL(18, {scale})) END"


def exact_product(quantity: str, price: str) -> str:
    """Build SQL that multiplies quantity by price without losing precision."""
    return f"({quantity}::DECIMAL(19, 3) * {price})::DECIMAL(37, 7)"


RETAIL_PREDICATE = "NOT regexp_matches(product_id, '^(BT|AEC|BET|VOLG|QSC|MAT)')"

CLEANED_CTE = f"cleaned AS (SELECT *, {day('delivery_date')} AS sale_day FROM store_trx WHERE {RETAIL_PREDICATE})"

WEB_CTE = f"web AS (SELECT *, {day('order_date')} AS sale_day FROM web_trx)"

EDGES_CTE = """edges AS (
    SELECT * FROM people_links WHERE src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people))"""

WEB_ITEMS_CTE = r"""web_items AS (
    SELECT line_id, list_filter(
        string_split(regexp_replace(line_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' '),
        lambda piece: piece <> '') AS items
    FROM web_baskets)"""

# The itemset mining queries read from `held` (basket, item) and `total` (n).
STORE_BASKETS_CTE = f"""{CLEANED_CTE},
held AS (SELECT DISTINCT receipt_id AS basket, product_id AS item FROM cleaned WHERE receipt_id IS NOT NULL),
total AS (SELECT count(DISTINCT basket) AS n FROM held)"""

WEB_BASKETS_CTE = f"""{WEB_ITEMS_CTE},
held AS (SELECT DISTINCT line_id AS basket, unnest(items) AS item FROM web_items),
total AS (SELECT count(*) AS n FROM web_baskets)"""


def itemsets(min_support: float) -> str:
    """Defines `itemsets` (items, freq) within a WITH RECURSIVE."""
    min_count = f"(SELECT ceil({min_support} * n) FROM total)"
    return f"""
common AS (SELECT * FROM held QUALIFY count(*) OVER (PARTITION BY item) >= {min_count}),
occurrences AS (
    SELECT basket, [item] AS items FROM common
    UNION ALL
    SELECT * FROM (
        SELECT basket, list_append(items, item) AS items
        FROM occurrences JOIN common USING (basket) WHERE item > items[-1])
    QUALIFY count(*) OVER (PARTITION BY items) >= {min_count}),
itemsets AS (SELECT items, count(*) AS freq FROM occurrences GROUP BY items)"""


def rules(min_support: float, min_confidence: float) -> str:
    """Defines `itemsets` and `rules` within a WITH RECURSIVE."""
    return f"""{itemsets(min_support)},
rules AS (
    SELECT lhs.items AS antecedent, consequent, whole.freq / lhs.freq AS confidence,
           whole.freq / lhs.freq / (rhs.freq / n) AS lift, whole.freq / n AS support, whole.freq
    FROM (SELECT *, unnest(items) AS consequent FROM itemsets) whole
    JOIN itemsets lhs ON lhs.items = list_filter(whole.items, lambda item: item <> consequent)
    JOIN itemsets rhs ON rhs.items = [consequent], total
    WHERE whole.freq >= {min_confidence} * lhs.freq)"""


# Defines `suggested` (basket, prediction) from `held` and `rules`.
PREDICTIONS_CTE = """
baskets AS (SELECT basket, list(item ORDER BY item) AS items FROM held GROUP BY basket),
suggested AS (
    SELECT basket, list(DISTINCT consequent ORDER BY consequent) AS prediction
    FROM baskets JOIN rules ON list_has_all(items, antecedent) AND NOT list_contains(items, consequent)
    GROUP BY basket)"""

# Defines `ranked` (id, pagerank) from `vertices` and `edges`. Requires WITH RECURSIVE.
PAGERANK_CTE = """
shares AS (
    SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS part FROM edges
    UNION ALL SELECT id, id, 0 FROM vertices),
ranks AS (
    SELECT id, 1::DOUBLE AS score, 0 AS step FROM vertices
    UNION ALL
    SELECT dst, 0.01 + 0.99 * sum(score * part), step + 1
    FROM ranks JOIN shares ON id = src WHERE step < 20 GROUP BY dst, step),
ranked AS (SELECT id, score / avg(score) OVER () AS pagerank FROM ranks WHERE step = 20)"""


def _fields(expr: str) -> str:
    return f"""list_transform(
        regexp_extract_all(',' || {expr}, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field))"""


def _build_records_cte(table: str, record_expr: str) -> str:
    return f"""records AS (
    SELECT *, {_fields("record")} AS fields, {_fields("header_text")} AS headings
    FROM (SELECT *, {record_expr} AS record FROM {table}) WHERE record <> '' AND record <> header_text)"""


_DECODE_LATIN_1_EXPR = """array_to_string(list_transform(
    regexp_extract_all(hex(record_bytes), '..'), lambda byte: chr(('0x' || byte)::INTEGER)), '')"""

# Both define `records`. Use `field` to look up a value by header name.
STORE_RECORDS_CTE = _build_records_cte("store_csv", _DECODE_LATIN_1_EXPR)
WEB_RECORDS_CTE = _build_records_cte("web_csv", "record_text")


def field(name: str) -> str:
    return f"nullif(fields[list_position(headings, '{name}')], '')"
