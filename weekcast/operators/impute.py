"""Imputation of missing item features.

k-nearest-neighbour fill
------------------------
Items with every feature present ("complete") are the candidate neighbours; an
item with a missing feature (a "query") takes, for each missing feature, the
mean over its ``k`` nearest complete items, measured by Euclidean distance
on the features it does have (ties by key).

The search is an exact block nested-loop join that runs entirely on the
executors.  Complete rows are hashed into neighbour blocks of at most about
``max_neighbours`` rows, queries into query blocks of at most about
``max_queries`` rows; each query block is paired with every neighbour block
(rows are replicated with ``explode``, no join of row pairs is planned).  A
cogrouped pandas function computes, in NumPy, the ``k`` nearest of each query
within its neighbour block and emits only those, so the shuffle after it
carries at most ``blocks x k`` candidates per query.  A window per query then
keeps the global ``k`` nearest, which is exact.  No group grows with the data:
more rows mean more blocks, never bigger ones.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast.functions.shipping import ship_module

ship_module(__name__)

# Upper bound on query x neighbour distance cells held in memory at once.
_CELLS = 2_000_000


def _block_top_k(key: str, features: list[str], k: int):
    def run(nbrs: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if nbrs.empty or queries.empty:
            return pd.DataFrame(columns=["_q", "_nb", "_dist", *features])
        n_keys = nbrs[key].to_numpy()
        n_vals = nbrs[features].to_numpy(dtype="float64")
        q_keys = queries[key].to_numpy()
        q_vals = queries[features].to_numpy(dtype="float64")
        q_have = ~np.isnan(q_vals)
        out = []
        # Queries with the same present features share one vectorised distance pass.
        patterns, pattern_of = np.unique(q_have, axis=0, return_inverse=True)
        step = max(1, _CELLS // max(1, len(n_keys)))
        for p, have in enumerate(patterns):
            rows = np.nonzero(pattern_of.ravel() == p)[0]
            cols = np.nonzero(have)[0]
            for start in range(0, len(rows), step):
                chunk = rows[start:start + step]
                diff = n_vals[None, :, cols] - q_vals[chunk][:, None, cols]
                dist = np.einsum("qrf,qrf->qr", diff, diff)
                take = min(k, dist.shape[1])
                kth = np.partition(dist, take - 1, axis=1)[:, take - 1]
                for i, qi in enumerate(chunk):
                    near = np.nonzero(dist[i] <= kth[i])[0]
                    near = near[np.lexsort((n_keys[near], dist[i, near]))][:take]
                    sel = pd.DataFrame(n_vals[near], columns=features)
                    sel.insert(0, "_dist", dist[i, near])
                    sel.insert(0, "_nb", n_keys[near])
                    sel.insert(0, "_q", q_keys[qi])
                    out.append(sel)
        return pd.concat(out, ignore_index=True)

    return run


def knn_fill(df: DataFrame, key: str, features: list[str], k: int = 5,
             max_queries: int = 20_000, max_neighbours: int = 200_000) -> DataFrame:
    """Fill nulls of ``features`` from the ``k`` nearest complete rows (one row per ``key``)."""
    present = F.lit(True)
    for f in features:
        present = present & F.col(f).isNotNull()
    cast = [F.col(f).cast("double").alias(f) for f in features]
    complete = df.where(present).select(key, *cast)
    incomplete = df.where(~present).select(key, *cast)

    sizes = df.agg(F.count_if(present).alias("neighbours"), F.count_if(~present).alias("queries")).first()
    if not sizes["queries"] or not sizes["neighbours"]:
        return df
    neighbour_blocks = max(1, math.ceil(sizes["neighbours"] / max_neighbours))
    query_blocks = max(1, math.ceil(sizes["queries"] / max_queries))

    def blocks(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    nbrs = complete.select("*", F.pmod(F.xxhash64(key), F.lit(neighbour_blocks)).alias("_rb"),
                           blocks(query_blocks).alias("_qb"))
    queries = incomplete.select("*", blocks(neighbour_blocks).alias("_rb"),
                                F.pmod(F.xxhash64(key), F.lit(query_blocks)).alias("_qb"))
    key_type = df.schema[key].dataType
    cand_schema = T.StructType(
        [T.StructField("_q", key_type), T.StructField("_nb", key_type), T.StructField("_dist", T.DoubleType())]
        + [T.StructField(f, T.DoubleType()) for f in features]
    )
    cand = (
        nbrs.groupBy("_rb", "_qb")
        .cogroup(queries.groupBy("_rb", "_qb"))
        .applyInPandas(_block_top_k(key, features, k), cand_schema)
    )
    rank = F.row_number().over(Window.partitionBy("_q").orderBy("_dist", "_nb"))
    nearest = cand.withColumn("_rn", rank).where(F.col("_rn") <= k)
    fills = nearest.groupBy(F.col("_q").alias(key)).agg(*[F.avg(f).alias(f"_fill_{f}") for f in features])
    filled = df.join(fills, key, "left")
    return filled.select(
        *[F.coalesce(F.col(c), F.col(f"_fill_{c}")).alias(c) if c in features else F.col(c) for c in df.columns]
    )
