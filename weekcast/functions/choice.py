"""Row-wise choices and null-aware arithmetic over several columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def argmin_in_order(candidates: Sequence[tuple[str, object, object]]) -> Column:
    """Struct ``(missing, err, ord, name, value)`` of the candidate with the least error.

    ``candidates`` is a list of ``(name, error, value)``.  Ties go to the
    earlier candidate and a null error ranks after every real one.  The
    struct's fields ``name``, ``err`` and ``value`` carry the winner.
    """
    structs = [
        F.struct(
            _col(err).isNull().alias("missing"),
            _col(err).cast("double").alias("err"),
            F.lit(i).alias("ord"),
            F.lit(name).alias("name"),
            _col(value).cast("double").alias("value"),
        )
        for i, (name, err, value) in enumerate(candidates)
    ]
    return F.array_min(F.array(*structs))


def mean_of_present(columns: Sequence[object]) -> Column:
    """Mean of the non-null values among ``columns``; null when all are null."""
    arr = F.filter(F.array(*[_col(c).cast("double") for c in columns]), lambda x: x.isNotNull())
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(arr) > 0, total / F.size(arr))


def count_present(columns: Sequence[object]) -> Column:
    arr = F.filter(F.array(*[_col(c).cast("double") for c in columns]), lambda x: x.isNotNull())
    return F.size(arr).cast("int")


def safe_ratio(numerator, denominator, eps: float = 1e-8) -> Column:
    """``numerator / (denominator + eps)``; a zero denominator gives a huge ratio."""
    return _col(numerator) / (_col(denominator) + F.lit(eps))


def normalized_code(c) -> Column:
    """Upper-case code with leading and trailing white space removed, no-break spaces included."""
    return F.upper(F.regexp_replace(_col(c), r"^[\s\pZ]+|[\s\pZ]+$", ""))
