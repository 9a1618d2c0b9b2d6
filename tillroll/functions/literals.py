"""Convert Python values to literal column expressions."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: list, element_type: str) -> Column:
    """Convert a list to a single array constant. `F.lit` would build one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
