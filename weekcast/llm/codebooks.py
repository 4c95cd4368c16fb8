"""Vector compression: each vector becomes one codebook entry per part.

A vector of integers is cut into equal parts, and every part position has its own
codebook, fitted by Lloyd's rounds with resident members.  The parts lie partitioned by
(position, entry, salt).  The owner of an entry sums the members that it holds; the sums
give the new entries (a table of positions x entries).  Then each owner looks for the
nearest entry of its members: those that keep their entry stay in the stored table,
and only those that change it move through the next shuffle.  The salt spreads an entry
with many members.

Defined results: rows without a vector, or with null or non-finite components, are left
out; rows that repeat a vec_id are encoded each on its own; with fewer rows than entries the
codebooks are as short; other columns than vec_id, embedding and label play no part.
Vectors of different lengths, or a length the parts don't divide, are an error.
"""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.shipping import ship_module
from weekcast.llm.rows import stored
from weekcast.session import new_output_dir

ship_module(__name__)

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
#: Members of one entry and salt, if all parts were in one entry.
RESIDENTS = 1 << 17

MEMBERS = "position int, entry int, salt int, parts binary, moved boolean"


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, label and embedding of the rows whose vector is whole and finite."""
    x = F.col("embedding")
    broken = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.where(x.isNotNull() & ~broken).select("vec_id", "label", "embedding")


def as_parts(column: pa.Array, parts: int = PARTS) -> np.ndarray:
    """Whole-number components of a vector column as (position, row, component)."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(values * SCALE).astype(np.int64).reshape(len(column), parts, -1).transpose(1, 0, 2)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to the nearest of ``entries`` (the first of equally near ones)."""
    # Doubles hold these sums exactly while components are below 2**24; beyond that Python's integers do.
    kind = float if max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0)) < 1 << 22 else object
    parts, entries = parts.astype(kind), entries.astype(kind)
    part = (entries * entries).sum(axis=1) - 2 * (parts @ entries.T)
    at = part.argmin(axis=1)
    return at, (part[np.arange(len(part)), at] + (parts * parts).sum(axis=1)).astype(np.int64)


def _rows_by_entry(position: int, salt: int, parts: np.ndarray, entry: np.ndarray, old: np.ndarray) -> Iterator[dict]:
    """Members of one position as rows: for each entry those that had it before and those that move to it."""
    key = 2 * entry + (entry != old)
    order = np.argsort(key, kind="stable")
    found, starts = np.unique(key[order], return_index=True)
    for k, own in zip(found.tolist(), np.split(parts[order], starts[1:])):
        yield {"position": position, "entry": k // 2, "salt": salt, "parts": own.tobytes(), "moved": k % 2 == 1}


def _batch(rows: list[dict]) -> pa.RecordBatch:
    types = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.bool_()]
    return pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(["position", "entry", "salt", "parts", "moved"], types))))


def placed(vectors: DataFrame, codebooks: np.ndarray, salts: int) -> DataFrame:
    """All parts with their nearest entry, dealt to the owners."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                salt = hash(batch.column("vec_id")[0].as_py()) % salts
                parts = as_parts(batch.column("embedding"), len(codebooks))
                rows = []
                for k, parts in enumerate(as_parts(batch.column("embedding"), len(codebooks))):
                    entry = nearest(parts, codebooks[k])[0]
                    rows += _rows_by_entry(k, salt, parts, entry, entry)
                yield _batch(rows)
    return vectors.select("vec_id", "embedding").mapInArrow(run, MEMBERS).repartition("position", "entry", "salt")


def reassigned(members: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The members with their nearest entry now; ``moved`` marks those that change it."""
    width = codebooks.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owned = defaultdict(list)
            for row in batch.to_pylist():
                parts = np.frombuffer(row["parts"], np.int64).reshape(-1, width)
                owned[row["position"], row["salt"]].append((parts, np.full(len(parts), row["entry"])))
            rows = []
            for (position, salt), own in owned.items():
                parts, old = (np.concatenate(column) for column in zip(*own))
                rows += _rows_by_entry(position, salt, parts, nearest(parts, codebooks[position])[0], old)
            yield _batch(rows)
    return members.mapInArrow(run, MEMBERS)


def updated(members: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry as the floor of the mean of its members; an entry without members stays."""
    width = codebooks.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(p, np.int64).reshape(-1, width) for p in batch.column("parts").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("position"), batch.column("entry"), pa.array([len(p) for p in own], pa.int64()),
                pa.array([p.sum(axis=0).tolist() for p in own], pa.list_(pa.int64()))], ["position", "entry", "members", "total"])

    sums = members.mapInArrow(run, "position int, entry int, members long, total array<long>").groupBy("position", "entry").agg(
        F.sum("members").alias("members"), *[F.sum(F.col("total")[i]).alias(f"total_{i}") for i in range(width)])
    out = codebooks.copy()
    for position, entry, count, *total in sums.collect():  # positions x entries rows
        out[position, entry] = [t // count for t in total]
    return out


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (position, entry, component) of ``usable`` vectors, begun with the smallest vec_ids."""
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").collect()
    size = F.size("embedding")
    count, low, high = vectors.agg(F.count("*"), F.min(size), F.max(size)).first()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    if low != high or low % parts or not low:
        raise ValueError(f"vectors of {low} to {high} components can't be cut into {parts} equal parts")
    codebooks = as_parts(pa.array([r[0] for r in first], pa.list_(pa.float64())), parts).copy()
    members = stored(placed(vectors, codebooks, 1 + count // RESIDENTS), "members")
    for done in range(1, rounds + 1):
        codebooks = updated(members, codebooks)
        if done < rounds:
            path = new_output_dir(vectors.sparkSession, "members")
            reassigned(members, codebooks).write.partitionBy("moved").parquet(path)
            marked = vectors.sparkSession.read.schema(MEMBERS).parquet(path)
            members = marked.where("NOT moved").unionByName(
                marked.where("moved").repartition("position", "entry", "salt"))
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """vec_id, label, code (two hex digits for each part) and squared error of each vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [nearest(own, codebooks[k]) for k, own in enumerate(as_parts(batch.column("embedding"), len(codebooks)))]
                codes = np.array([at for at, _ in found], np.uint8).T
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes]),
                    pa.array(sum(error for _, error in found), pa.int64())], ["vec_id", "label", "code", "error"])
    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.mapInArrow(run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def compress(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """The codes of all usable vectors (see :func:`encode`) and the codebooks that decode them."""
    whole = usable(vectors)
    codebooks = fit_codebooks(whole)
    return encode(whole, codebooks), codebooks


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every vector, the error summed over its label, and a digest of the codebooks."""
    codes, codebooks = compress(spark.read.parquet(os.path.join(data_dir, "embeddings.parquet")))
    codes = stored(codes, "codes")
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
