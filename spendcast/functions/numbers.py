"""Sums, ratios and literals that safely handle empty groups, zeros and NaN."""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_number,
    from_json,
    lit,
    try_divide,
    when,
)

from spendcast.schemas import DOUBLE


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``where`` without casting it; return 0 instead of null if none match."""
    amount = col(amount) if isinstance(amount, str) else amount
    return coalesce(F.sum(amount if where is None else when(where, amount)), lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null if ``denominator`` is 0."""
    return try_divide(numerator.cast(DOUBLE), denominator.cast(DOUBLE))


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities. Spark orders NaN above every number, so ``value > 0`` does not exclude it."""
    return (value > -math.inf) & (value < math.inf)


def money_text(amount: Column | str, decimals: int = 2) -> Column:
    """Format an amount for display, such as ``12,345.60``, using half-even rounding."""
    return format_number(amount, decimals)


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal, passing all values to the JVM in a single call."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
