"""Jobs over the other sources: the store-system export, online invoices and the
item master.  They map each source onto the common weekly schema, disguise an
export before it is shared, coerce text columns and fill item attributes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.calendar import epoch_week_of, week_end_of_epoch
from weekcast.functions.choice import normalized_code
from weekcast.operators.fill import forward_fill as ordered_forward_fill
from weekcast.operators.weekly import attach
from weekcast.sources import tables

ISO_DAY = r"^\d{4}-\d{2}-\d{2}$"
US_MINUTE = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$"


def parse_iso_day(c) -> Column:
    """``YYYY-MM-DD`` text to a date; null for anything else (empty, other separators, invalid)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(ISO_DAY), F.try_to_date(col, "yyyy-MM-dd"))


def parse_us_minute_day(c) -> Column:
    """``MM/DD/YYYY HH:MM`` text to its date; null when it does not parse."""
    col = F.col(c) if isinstance(c, str) else c
    ts = F.try_to_timestamp(col, F.lit("MM/dd/yyyy HH:mm"))
    return F.when(col.rlike(US_MINUTE), F.to_date(ts))


def to_weekly(lines: DataFrame, day: str = "day", units: str = "units") -> DataFrame:
    """Sum sale lines (``item_id``, ``day``, ``units``) into Sunday-ending weeks."""
    return (
        lines.select("item_id", epoch_week_of(day).alias("epoch_week"), F.col(units).cast("double").alias("units"))
        .groupBy("item_id", "epoch_week").agg(F.sum("units").alias("sales"))
        .select("item_id", week_end_of_epoch("epoch_week").alias("week_end"), "epoch_week", "sales")
    )


def _export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store export renamed to the common schema: item_id, day, units, export_id."""
    exp = tables.store_export(spark, data_dir)
    return exp.select("export_id", normalized_code("item").alias("item_id"),
                      parse_iso_day("start_date").alias("day"), F.col("sls_unt").alias("units"))


def store_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store export in the common weekly schema: parsed dates, sellable units, weekly sums."""
    lines = _export_lines(spark, data_dir).where(F.col("day").isNotNull() & (F.col("units") >= 1))
    return to_weekly(lines)


SQL_WEEKLY_OF = """SELECT item_id, DATE '1970-01-04' + CAST(7 * e AS INTEGER) AS week_end, e AS epoch_week, sales FROM (
    SELECT item_id, CAST(floor((date_diff('day', DATE '1970-01-04', d) + 6) / 7) AS BIGINT) AS e, sum(u) AS sales
    FROM src GROUP BY 1, 2)"""

STORE_WEEKLY_SALES_SQL = r"""
WITH src AS (
    SELECT upper(regexp_replace(item, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS item_id,
           CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END AS d,
           sls_unt AS u
    FROM store_export)
""" + SQL_WEEKLY_OF.replace("FROM src GROUP", "FROM src WHERE d IS NOT NULL AND u >= 1 GROUP")


def web_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online order lines in the common weekly schema; cancellations (quantity below 1)
    and unparseable dates are dropped."""
    inv = tables.web_invoices(spark, data_dir)
    lines = inv.select(normalized_code("stock_code").alias("item_id"),
                       parse_us_minute_day("invoice_date").alias("day"), F.col("quantity").alias("units"))
    return to_weekly(lines.where(F.col("day").isNotNull() & (F.col("units") >= 1)))


WEB_WEEKLY_SALES_SQL = r"""
WITH src AS (
    SELECT upper(regexp_replace(stock_code, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS item_id,
           CASE WHEN regexp_full_match(invoice_date, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
                THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')::DATE END AS d,
           CAST(quantity AS DOUBLE) AS u
    FROM web_invoices)
""" + SQL_WEEKLY_OF.replace("FROM src GROUP", "FROM src WHERE d IS NOT NULL AND u >= 1 GROUP")


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store export text columns coerced to their types; a bad value becomes null."""
    exp = tables.store_export(spark, data_dir)
    u = F.col("sls_unt")
    whole = u.isNotNull() & (u == F.floor(u)) & (F.abs(u) < F.lit(9.2e18))
    return exp.select(
        "export_id", parse_iso_day("start_date").alias("start_date"),
        F.when(whole, u.cast("bigint")).alias("sls_unt"),
        F.col("company").try_cast("int").alias("company"),
    )


COERCE_TYPES_SQL = r"""
SELECT export_id,
       CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END AS start_date,
       CASE WHEN sls_unt = floor(sls_unt) THEN CAST(sls_unt AS BIGINT) END AS sls_unt,
       TRY_CAST(company AS INTEGER) AS company
FROM store_export
"""


def _export_with_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _export_lines(spark, data_dir).where(F.col("day").isNotNull() & F.col("units").isNotNull())


def items_with_dates(lines: DataFrame, min_dates: int = 25) -> DataFrame:
    """Items with at least ``min_dates`` distinct dates, with that count.

    Distinct (item, day) pairs are found first (a partial aggregation), then
    counted per item, so a hot item never ships all of its lines to one task.
    """
    return (lines.select("item_id", "day").distinct().groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("dates")).where(F.col("dates") >= min_dates))


def min_distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the store export with at least 25 distinct dates."""
    return items_with_dates(_export_with_dates(spark, data_dir)).select(
        "item_id", F.col("dates").cast("bigint"))


SQL_EXPORT_CTE = r"""
s AS (
    SELECT export_id, upper(regexp_replace(item, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS item_id,
           CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END AS date,
           sls_unt AS units
    FROM store_export),
sv AS (SELECT * FROM s WHERE date IS NOT NULL AND units IS NOT NULL),
keep AS (SELECT item_id, count(DISTINCT date) AS dates FROM sv GROUP BY item_id HAVING count(DISTINCT date) >= 25)"""

MIN_DISTINCT_DATES_SQL = f"WITH {SQL_EXPORT_CTE}\nSELECT item_id, dates FROM keep"


def mask_export(spark: SparkSession, data_dir: str, factor: float = 1.966) -> DataFrame:
    """Disguise a store export: units x ``factor`` rounded half-even to tens, for items
    with at least 25 distinct dates."""
    lines = _export_with_dates(spark, data_dir)
    kept = lines.join(items_with_dates(lines).select("item_id"), "item_id", "left_semi")
    masked = F.bround(F.col("units") * F.lit(factor) / 10, 0) * 10
    return kept.select("export_id", "item_id", F.col("day").alias("date"), masked.alias("masked"))


MASK_EXPORT_SQL = f"""WITH {SQL_EXPORT_CTE}
SELECT export_id, item_id, date, round_even(units * 1.966 / 10, 0) * 10 AS masked
FROM sv WHERE item_id IN (SELECT item_id FROM keep)
"""


def hashed_normal(key: Column, seed: int) -> Column:
    """Standard normal draw derived from a hash of ``key`` (Box-Muller).

    Unlike ``randn`` it does not depend on how rows are partitioned, so a
    rerun on another cluster layout gives the same noise.
    """
    def uniform(salt: int) -> Column:
        h = F.xxhash64(F.lit(seed), F.lit(salt), key)
        return (F.pmod(h, F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)

    return F.sqrt(-2.0 * F.log(uniform(1))) * F.cos(2.0 * math.pi * uniform(2))


def mask_export_noise(spark: SparkSession, data_dir: str, factor: float = 1.966, noise_share: float = 0.1,
                      seed: int = 42) -> DataFrame:
    """Disguise a store export: scale units, add Gaussian noise with standard deviation
    ``noise_share`` x the median scaled units, round half-even to tens, keep items with
    at least 25 distinct dates."""
    lines = _export_with_dates(spark, data_dir)
    kept = lines.join(items_with_dates(lines).select("item_id"), "item_id", "left_semi")
    scaled = kept.withColumn("scaled", F.col("units") * F.lit(factor))
    med = scaled.agg(F.percentile("scaled", F.lit(0.5)).alias("_median"))
    noisy = attach(scaled, med).withColumn(
        "noisy", F.col("scaled") + hashed_normal(F.col("export_id"), seed) * F.lit(noise_share) * F.col("_median"))
    return noisy.select("export_id", "item_id", F.col("day").alias("date"),
                        (F.bround(F.col("noisy") / 10, 0) * 10).alias("masked"))


def fill_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item master season, normalised, with nulls replaced by the most common season
    (ties: alphabetically first)."""
    master = tables.item_master(spark, data_dir).select(
        "item_id", F.upper(F.regexp_replace("season", r"^[\s\pZ]+|[\s\pZ]+$", "")).alias("season"))
    counts = master.where(F.col("season").isNotNull()).groupBy("season").agg(F.count(F.lit(1)).alias("n"))
    top = counts.agg(F.min_by("season", F.struct(-F.col("n"), F.col("season"))).alias("_mode"))
    return attach(master, top).select("item_id", F.coalesce("season", "_mode").alias("season"))


FILL_MODE_SQL = r"""
WITH m AS (SELECT item_id, upper(regexp_replace(season, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS season FROM item_master),
c AS (SELECT season, count(*) AS n FROM m WHERE season IS NOT NULL GROUP BY season),
t AS (SELECT season FROM c ORDER BY n DESC, season LIMIT 1)
SELECT item_id, coalesce(m.season, (SELECT season FROM t)) AS season FROM m
"""


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """List price carried forward within a division over items ordered by launch date
    (then item id)."""
    master = tables.item_master(spark, data_dir).select("item_id", "division_code", "launch_date", "list_price")
    filled = ordered_forward_fill(master, "division_code", ["launch_date", "item_id"], "list_price", "price_filled")
    return filled.select("item_id", "price_filled")


FORWARD_FILL_SQL = r"""
SELECT item_id, last_value(list_price IGNORE NULLS) OVER (PARTITION BY division_code ORDER BY launch_date, item_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price_filled
FROM item_master
"""
