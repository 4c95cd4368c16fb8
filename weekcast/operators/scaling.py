"""Column-wise imputation and standardisation of item-level tables.

Both need one statistic per column over all rows (a mean, a sample standard
deviation).  Those come from a single global aggregation whose result is one
row; it reaches every row as scalar subqueries, so the rows themselves are
never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.operators.weekly import attach


def mean_imputed(df: DataFrame, cols: list[str]) -> DataFrame:
    """Nulls of ``cols`` replaced by the column's mean over the non-null rows."""
    means = df.agg(*[F.avg(c).alias(f"_mean_{c}") for c in cols])
    return attach(df, means).select(
        *[F.coalesce(F.col(c), F.col(f"_mean_{c}")).alias(c) if c in cols else F.col(c) for c in df.columns])


def standardized(df: DataFrame, cols: list[str], impute: bool = False) -> DataFrame:
    """``cols`` centred on their mean and divided by their sample standard deviation.

    With ``impute`` the nulls are first replaced by the column mean.  The
    statistics of the imputed column follow from those of the raw one
    (imputed rows add nothing to the mean or to the squared deviations, only
    to the row count), so both steps need a single aggregation.  A column
    without spread (a single row, or every value equal) or without values
    becomes 0, as the standard scaler of Spark ML does.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        aggs += [F.avg(c).alias(f"_mean_{c}"), F.count(c).alias(f"_n_{c}"), F.var_samp(c).alias(f"_var_{c}")]
    stats = df.agg(*aggs)

    def scaled(c: str):
        n = F.col("_rows") if impute else F.col(f"_n_{c}")
        squares = F.coalesce(F.col(f"_var_{c}") * (F.col(f"_n_{c}") - 1), F.lit(0.0))
        sd = F.sqrt(F.try_divide(squares, n - 1))
        value = F.coalesce(F.col(c), F.col(f"_mean_{c}")) if impute else F.col(c)
        return F.when(sd.isNull() | (sd == 0), F.lit(0.0)).otherwise((value - F.col(f"_mean_{c}")) / sd)

    return attach(df, stats).select(*[scaled(c).alias(c) if c in cols else F.col(c) for c in df.columns])
