"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range.  It
grows with the document, so a short text can be looked up in a long one, and the
union of two sketches is the sketch of both texts.  Likeness is the estimated
containment of the smaller set of shingles in the larger one.

Defined results: a null text is empty, with an empty fingerprint; two empty ones
are alike (1), an empty one and another are not (0).  A text with fewer than five
words is one shingle.  When no hash is below the bound, the smallest one is kept,
so that short texts have a fingerprint too; merging drops it again where it doesn't
belong.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.hashing import windows, words
from weekcast.llm.rows import documents, text_or_empty

SHINGLE_WORDS = 5
#: One hash in eight is kept: those whose top three bits are zero.  48 bits of each are stored.
SCALE_BITS = 3
_SLICE_CHARS = 1_000_000


def sketch(texts: pa.Array) -> list[np.ndarray]:
    """The sorted retained hashes of every text of a column."""
    hashes, starts = windows(words(texts), SHINGLE_WORDS, short=True)
    hashes = hashes >> np.uint64(64 - 48 - SCALE_BITS)
    low = hashes < np.uint64(1 << 48)
    kept = hashes[low]
    at = np.concatenate([[0], np.cumsum(low)])[starts]
    out = []
    for i in range(len(texts)):
        own = np.unique(kept[at[i]:at[i + 1]])
        if not len(own) and starts[i] < starts[i + 1]:
            own = hashes[starts[i]:starts[i + 1]].min(keepdims=True)
        out.append(own)
    return out


def fingerprint(hashes: np.ndarray) -> str:
    """A sketch as text: eight base64 characters (48 bits, big-endian) per hash, seven bytes when out of range."""
    raw = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)
    return base64.b64encode(raw[:, 2:].tobytes() if not raw[:, 1].any() else raw[:, 1:].tobytes()).decode()


def read_fingerprint(text: str) -> np.ndarray:
    """The sketch that :func:`fingerprint` wrote."""
    raw = np.frombuffer(base64.b64decode(text), np.uint8)
    # Only a lone hash out of range takes seven bytes.
    raw = raw.reshape(-1, 7 if len(raw) % 6 else 6)
    wide = np.zeros((len(raw), 8), np.uint8)
    wide[:, 8 - raw.shape[1]:] = raw
    return wide.view(">u8").reshape(-1).astype(np.uint64)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of all shingles of two sketched texts.

    A hash out of range only stands for a text that has none below the bound, so it
    stays only if both are such texts; then the smaller one does.
    """
    both = np.union1d(a, b)
    low = both[both < np.uint64(1 << 48)]
    return low if len(low) else both[:1]


def merged_fingerprint(a: str, b: str) -> Column:
    """The fingerprint of two texts' shingles together, from the columns of their fingerprints (null: empty)."""
    def run(left: pd.Series, right: pd.Series) -> pd.Series:
        pairs = zip(left.fillna(""), right.fillna(""), strict=True)
        return pd.Series([fingerprint(merge(read_fingerprint(x), read_fingerprint(y))) for x, y in pairs], dtype=object)

    return F.pandas_udf(run, "string", F.PandasUDFType.SCALAR)(a, b)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the smaller document's shingles that the larger one has."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def _followed(docs: DataFrame) -> DataFrame:
    """Deal (doc_id, text) into ordered parts by descending doc_id, each with the document after its last.

    Part bounds are quantiles of the ids, and the first document of a part is
    also sent to the part before (that of the first part to the last): each text
    is shuffled once, but for one per part.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("place"))
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("place", [i / parts for i in range(1, parts)], 100 * parts)).head()[0]
    cuts = F.array(*[F.lit(c).cast("long") for c in sorted(set(cuts or [0]), reverse=True)])
    # Binary search: how many cuts are above the place.
    steps = F.array(*[F.lit(1 << k) for k in range(parts.bit_length(), -1, -1)])
    part = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.coalesce(F.get(cuts, at + step - 1) > F.col("place"), F.lit(False)), at + step).otherwise(at))
    placed = rows.withColumn("part", part)
    heads = sorted(placed.groupBy("part").agg(F.max("place").alias("head")).collect())
    if not heads:
        return placed.withColumn("guest", F.lit(False))
    before = {heads[i]["part"]: heads[i - 1]["part"] for i in range(len(heads))}
    head_of = F.create_map(*[F.lit(x) for h in heads for x in (h["part"], h["head"])])
    before_of = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])

    def seat(where: Column, guest: bool) -> Column:
        return F.struct(where.alias("part"), F.lit(guest).alias("guest"))

    seats = F.when(F.col("place") == head_of[F.col("part")],
                   F.array(seat(F.col("part"), False), seat(before_of[F.col("part")], True))
                   ).otherwise(F.array(seat(F.col("part"), False)))
    return (placed.withColumn("seat", F.explode(seats)).select("doc_id", "text", "place", "seat.*")
            .repartition("part").sortWithinPartitions("part", "guest", F.desc("place"), "text"))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str], list[bool]]]:
    """Runs of consecutive rows (ids, texts, guests), each ending with the row that the next run starts with."""
    ids, texts, guests, held = [], [], [], 0
    for batch in batches:
        for doc_id, text, guest in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "guest")), strict=True):
            ids.append(doc_id)
            texts.append(text)
            guests.append(guest)
            held += len(text)
            if held > _SLICE_CHARS and len(ids) > 1:
                yield ids, texts, guests
                ids, texts, guests, held = ids[-1:], texts[-1:], guests[-1:], len(text)
    if len(ids) > 1:
        yield ids, texts, guests


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited copy, whose last third is the start of the next document.

    Shows how the likeness follows an edit: near_edited against the edited copy,
    near_next against the next document (by descending doc_id, then text; the last
    is followed by the first).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, guests in _runs(batches):
            rows = [i for i in range(len(ids) - 1) if not guests[i]]
            edited = [texts[i][:len(texts[i]) - len(texts[i]) // 3] + texts[i + 1][:len(texts[i]) // 3] for i in rows]
            own, new = sketch(pa.array(texts, pa.string())), sketch(pa.array(edited, pa.string()))
            yield pa.RecordBatch.from_arrays([
                pa.array([ids[i] for i in rows], pa.int64()),
                pa.array([len(texts[i]) for i in rows], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                pa.array([fingerprint(own[i]) for i in rows], pa.string()),
                pa.array([fingerprint(s) for s in new], pa.string()),
                pa.array([likeness(own[i], s) for i, s in zip(rows, new, strict=True)], pa.float64()),
                pa.array([likeness(own[i], own[i + 1]) for i in rows], pa.float64()),
            ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return _followed(docs).select("doc_id", "text", "guest").mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited copy and to the next document."""
    return compare_with_edits(documents(spark, data_dir))
