"""Helpers for embedding literals in query plans."""

import json
import math
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: Any, data_type: str) -> Column:
    """Build an array, map or struct literal of the given DDL type from lists and dicts.

    The optimiser constant-folds the expression into a single literal. `F.lit` would need a JVM
    call and a plan node for every element.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def double_sql(value: float) -> str:
    """Format a double as full-precision SQL. NaN and infinities have no literal, so use a cast."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def double_array_sql(values: Iterable[float]) -> str:
    """Format doubles as a SQL array, as required for the quantiles argument of sketch functions."""
    return f"array({', '.join(map(double_sql, values))})"
