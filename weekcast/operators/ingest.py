"""Cleaning of raw sale lines.

A re-delivered batch repeats whole rows with the same ``row_id``; every
line counts once.  Only sellable lines (units at least 1) feed the weekly
totals; the others are kept aside with the reason they were set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.functions.choice import normalized_code

LINE_COLUMNS = ["row_id", "sale_date", "item_id", "units", "loaded_at"]


def _normalized(raw: DataFrame, loaded_at: bool = True) -> DataFrame:
    cols = ["row_id", "sale_date", normalized_code("item_code").alias("item_id"), "units"]
    return raw.select(*cols, *(["loaded_at"] if loaded_at else []))


def sellable_lines(raw: DataFrame, loaded_at: bool = True) -> DataFrame:
    """One row per ``row_id`` of lines with units not null and at least 1.

    The filter runs before the de-duplication (copies are equal rows, so the
    order does not matter) and is pushed into the Parquet scan.  A
    re-delivered line repeats the whole row, so a ``distinct`` over the kept
    columns removes exactly the copies; unlike ``dropDuplicates`` on the key
    alone it plans as a hash aggregation with a map-side partial step.  The
    shuffle is keyed on the whole line (``row_id`` first), which spreads
    evenly even when one item holds a large share of the lines.  Without
    ``loaded_at`` the key and the shuffled rows are one column narrower.
    """
    return _normalized(raw.where(F.col("units") >= 1), loaded_at).distinct()


def first_deliveries(raw: DataFrame) -> DataFrame:
    """:func:`sellable_lines` with the time of a line's first delivery as ``loaded_at``, whatever its copies say."""
    lines = _normalized(raw.where(F.col("units") >= 1))
    return lines.groupBy([c for c in LINE_COLUMNS if c != "loaded_at"]).agg(F.min("loaded_at").alias("loaded_at"))


def quarantined_lines(raw: DataFrame) -> DataFrame:
    """Lines that cannot be sold, one per ``row_id``, with a ``reason``."""
    units = F.col("units")
    reason = (
        F.when(units.isNull(), "null_units")
        .when(units == 0, "zero_units")
        .when(units < 0, "negative_units")
        .otherwise("fractional_units")
    )
    bad = raw.where(units.isNull() | (units < 1))
    return _normalized(bad).distinct().withColumn("reason", reason)


def distinct_lines(raw: DataFrame) -> DataFrame:
    """Every line once per ``row_id``, units kept as delivered (null included)."""
    return _normalized(raw).distinct()
