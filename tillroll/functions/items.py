"""Column functions for parsing, querying and formatting item arrays."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE_AND_CONTROLS = "".join(map(chr, range(0x21)))


def split_items(line: Column, separator: str = " ") -> Column:
    """Split a basket line into items, preserving order and duplicates. A blank line returns an empty array."""
    trimmed = F.btrim(line, F.lit(_SPACE_AND_CONTROLS))
    return F.array_remove(F.split(trimmed, re.escape(separator)), "")


def item_at(items: Column, index: int) -> Column:
    """Return the item at a zero-based index as a string, or null if the index is out of bounds."""
    return F.get(items, index).cast("string")


def contains_all(items: Column, required_items: Column) -> Column:
    """Check whether `items` contains every element of `required_items`, which must have no duplicates."""
    return F.size(F.array_intersect(items, required_items)) == F.size(required_items)


def itemset_text(items: Column, freq: Column) -> Column:
    """Format an itemset and its frequency, e.g. `[a,b], 12`."""
    return F.format_string("[%s], %s", _join_items(items, ","), freq)


def rule_text(antecedent: Column, consequent: Column, confidence: Column) -> Column:
    """A rule and its confidence, as in `[a,b]=> [c],0.75`."""
    return F.format_string(
        "[%s]=> [%s],%s", _join_items(antecedent, ","), consequent, confidence
    )


def pattern_text(pattern: Column, freq: Column) -> Column:
    """A sequence of itemsets and its count, as in `[[a, b], [c]], 12`."""
    formatted_itemsets = F.transform(
        pattern, lambda items: F.format_string("[%s]", _join_items(items, ", "))
    )
    return F.format_string("[%s], %s", _join_items(formatted_itemsets, ", "), freq)


def _join_items(items: Column, separator: str) -> Column:
    return F.array_join(items.cast("array<string>"), separator)
