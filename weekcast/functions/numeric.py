"""Numeric helpers with exact, engine-independent results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_log2(c) -> Column:
    """``floor(log2(x))`` for ``x >= 1``, exact at powers of two.

    ``log2`` is computed as ``ln(x) / ln(2)``, which can land just below an
    integer; the result is corrected against exact powers of two.
    """
    x = _col(c)
    k0 = F.floor(F.log2(x))
    up = F.when(F.pow(F.lit(2.0), k0 + 1) <= x, 1).otherwise(0)
    down = F.when(F.pow(F.lit(2.0), k0) > x, 1).otherwise(0)
    return (k0 + up - down).cast("bigint")
