"""Order-insensitive comparison of result rows."""

from __future__ import annotations

import decimal
import math
from collections import Counter


def normalise(value):
    """Comparable form of a result value: floats to 6 places, decimals to cents."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.quantize(decimal.Decimal("0.01"))
    return value


def as_bag(rows) -> Counter:
    """Rows as a multiset of normalised tuples (order-insensitive, duplicates kept)."""
    return Counter(tuple(normalise(v) for v in row) for row in rows)
