"""Near-duplicate documents by min-max hashing.

Each permutation of the shingle hashes gives two signature values, its minimum
and its maximum, so 126 permutations make 252 values: 42 bands of six.  Two
documents whose shingle sets have a Jaccard similarity of 0.75 share a band with a
probability of 0.9997, more similar ones all but always.

Sharing a band only makes a candidate; links are confirmed on full sets of
five-word shingles.  Documents with equal sets are one class from the start, so
copies never meet.  In every band bucket the class with the smallest doc_id is
the hub.  A hub's classes are compared with it and with each other in blocks of
bounded size.  If they fill several blocks, those that the hub's component does
not have yet then meet the hub's other blocks too.

Defined results: a null text, or one without words, has an empty set and is linked
with nothing; a text with fewer than five words is one shingle; rows that repeat a
doc_id are linked alike; a document without an id is linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.components import components
from weekcast.llm.hashing import mix, windows, words
from weekcast.llm.rows import documents, only_ids, stored, text_slices

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS = 42
BAND_PERMUTATIONS = 3
BLOCK = 256
#: Tasks that may share the members of one hub; its row is repeated as often.
HUB_SHARES = 64
_RNG = np.random.Generator(np.random.PCG64(7))
_FACTORS = _RNG.integers(1, 1 << 31, BANDS * BAND_PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _RNG.integers(0, 1 << 32, BANDS * BAND_PERMUTATIONS, dtype=np.uint32)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text of a column."""
    hashes, starts = windows(words(texts, lower=True), SHINGLE_WORDS, short=True)
    return [np.unique(hashes[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)]


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One 64-bit key per band for each non-empty set, from the minima and maxima of its permutations."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None], len(sets), axis=0)
    for i, (factor, offset) in enumerate(zip(_FACTORS, _OFFSETS, strict=True)):
        permuted = values * factor + offset
        both = np.minimum.reduceat(permuted, starts).astype(np.uint64) << np.uint64(32)
        both |= np.maximum.reduceat(permuted, starts)
        band = i // BAND_PERMUTATIONS
        keys[:, band] = mix(keys[:, band] ^ both) + np.uint64(i)
    return keys


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets) and band keys of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sets = shingle_sets(part.column("text"))
                filled = [i for i, s in enumerate(sets) if len(s)]
                keys = [None] * len(sets)
                if filled:
                    for i, row in zip(filled, band_keys([sets[i] for i in filled]).view(np.int64), strict=True):
                        keys[i] = row
                sums = [np.array([s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)]).tobytes() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(sums, pa.binary()),
                     pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_key", "bands"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(run, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def _sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The full shingle sets (packed 64-bit hashes) of the documents in ``ids``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                packed = [s.tobytes() for s in shingle_sets(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(packed, pa.binary())], ["doc", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return only_ids(texts, ids).mapInArrow(run, "doc long, shingles binary").dropDuplicates(["doc"])


def overlaps(sets: list[np.ndarray], columns: int = 8192) -> np.ndarray:
    """Intersection sizes of all pairs of ``sets``, as products of slices of their membership matrix."""
    sizes = np.array([len(s) for s in sets])
    _, shingle, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = seen[shingle] > 1
    row, shingle = np.repeat(np.arange(len(sets)), sizes)[common], shingle[common]
    _, shingle = np.unique(shingle, return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    row, shingle = row[order], shingle[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, columns):
        a, b = np.searchsorted(shingle, (low, low + columns))
        member = np.zeros((len(sets), min(columns, int(shingle[b - 1]) - low + 1)), np.float32)
        member[row[a:b], shingle[a:b] - low] = 1
        shared += member @ member.T
    np.fill_diagonal(shared, sizes)
    return shared


def _link(table: pa.Table) -> pa.Table:
    """Link each class of one block with the smallest class it is connected to inside the block."""
    docs, at = np.unique(table.column("doc").to_numpy(), return_index=True)
    packed = table.column("shingles").take(pa.array(at)).to_pylist()
    sets = [np.frombuffer(p, np.uint64) for p in packed]
    shared = overlaps(sets).astype(np.int64)
    sizes = np.diag(shared)
    linked = 100 * shared >= SIMILARITY_PERCENT * (sizes[:, None] + sizes[None] - shared)
    label = np.arange(len(docs))
    while True:
        new = np.where(linked, label[None], len(docs)).min(axis=1)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(docs))
    return pa.table({"a": docs[moved], "b": docs[label[moved]]})


def _confirm(blocks: DataFrame, sets: DataFrame) -> DataFrame:
    """Links within each block of ``blocks`` (hub, left, right, doc)."""
    return (blocks.join(sets.hint("merge"), "doc").groupBy("hub", "left", "right")
            .applyInArrow(_link, "a long, b long"))


def _beside_hubs(members: DataFrame, hubs: DataFrame) -> DataFrame:
    """``members`` left-joined with ``hubs``, those with several blocks.

    A hub may have a large part of all members: they are dealt into shares, each
    of which meets its own copy of the hub's row.
    """
    shares = F.sequence(F.lit(0), F.lit(HUB_SHARES - 1))
    return (members.withColumn("share", F.pmod(F.xxhash64("doc"), F.lit(HUB_SHARES)).cast("int"))
            .join(hubs.withColumn("share", F.explode(shares)), ["hub", "share"], "left").drop("share"))


def similar_classes(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """node and component of every class (doc, bands) that is linked with another one."""
    keys = classes.select("doc", F.explode("bands").alias("band"))
    buckets = keys.groupBy("band").agg(F.min("doc").alias("hub"), F.count("*").alias("held")).where("held > 1")
    members = stored(keys.join(buckets, "band").select("hub", "doc").distinct(), "candidates")
    hubs = members.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    sets = stored(_sets_of(docs, members.select("doc").distinct()), "shingle-sets")

    block = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    dealt = (_beside_hubs(members, hubs).withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("left", block))
    # The hub itself is in each of its blocks.
    first = dealt.withColumn("left", F.explode(F.when(
        F.col("doc") == F.col("hub"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("left"))))
    links = stored(_confirm(first.select("hub", "left", F.lit(-1).alias("right"), "doc"), sets), "block-links")

    found = components(links)
    if hubs.isEmpty():
        return found
    centres = hubs.join(found.toDF("hub", "central"), "hub", "left").withColumn("central", F.coalesce("central", "hub"))
    large = _beside_hubs(members, centres).where("blocks IS NOT NULL").withColumn("left", block)
    labelled = large.join(found.toDF("doc", "own"), "doc", "left").withColumn(
        "apart", F.coalesce("own", "doc") != F.col("central"))
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    outside = labelled.where("apart").select("hub", "left", F.explode(others).alias("right"), "doc")
    inside = labelled.select("hub", F.explode(others).alias("left"), F.col("left").alias("right"), "doc")
    meetings = outside.union(inside.join(outside.select("hub", "left", "right").distinct(), ["hub", "left", "right"]))
    more = stored(_confirm(meetings.select("hub", "left", "right", "doc"), sets), "block-links")
    return components(links.union(more))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest doc_id reachable by links) and kept."""
    signed = stored(signatures(docs), "signatures")
    classes = stored(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key")
        .agg(F.min("doc_id").alias("doc"), F.min_by("bands", "doc_id").alias("bands")), "classes")
    linked = similar_classes(docs, classes)
    # Only classes that stand for several documents or are linked need a label.
    labels = (classes.join(linked, F.col("doc") == F.col("node"), "left")
              .select("set_key", F.coalesce("component", "doc").alias("component")))
    component = F.when(F.col("n_shingles") > 0, F.col("component"))
    return (signed.select("doc_id", "n_shingles", "set_key").join(labels, "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce(component, "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest doc_id."""
    return only_ids(docs, near_duplicates(docs).where("kept").select("doc_id").distinct())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates(documents(spark, data_dir))
