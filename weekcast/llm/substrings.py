"""Removal of passages that an earlier document has, found through difference-cover anchors.

Two equal windows of 50 words lie at any two positions.  Among 31 consecutive
positions there is always one whose remainder modulo 31 is in a fixed set of six
for both of them, so both windows hold an equal run of 20 words that starts at
such a cover position.  Only those runs (a fifth of all) are hashed and compared.
Where an anchor occurs in two documents it is extended: all 50-word windows around
it are hashed, and a window that starts in a document with a smaller doc_id is
removed word by word.

A passage may be in a large part of all documents.  Each batch settles its own
repeats first and sends one row for each of them, so no shuffled group holds a row
per document.

Defined results: a null text has no words; documents under 50 words lose none;
repeats within one document stay; a document without an id neither loses words
nor causes it; rows that repeat a doc_id don't affect each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.llm.hashing import mix, windows, words
from weekcast.llm.rows import documents, text_slices

PERIOD = 31
#: Every difference modulo 31 is the difference of two of these.
COVER = (1, 5, 11, 24, 25, 27)
#: A span holds the first and the last start of consecutive runs in the high and low
#: half of one number, which keeps the many shuffled rows short; settled ones are inverted.
_ROWS = "key long, doc_id long, span long"


def _rows(key, doc, first, last, settled: bool) -> pa.RecordBatch:
    span = (first.astype(np.int64) << 32) | last
    return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(doc), pa.array(~span if settled else span)],
                                      ["key", "doc_id", "span"])


def _settle(key: np.ndarray, doc: np.ndarray, at: np.ndarray, later_only: bool) -> Iterator[pa.RecordBatch]:
    """Compare the runs of one batch by ``key`` and yield one open row per key, besides what is settled.

    A run is settled when another document of the batch has it (with
    ``later_only``, a document with a smaller id).  Settled runs are spread by
    document, and consecutive ones become one row.
    """
    if not len(key):
        return
    order = np.lexsort((at, doc, key))
    key, doc, at = key[order], doc[order], at[order]
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    group = np.cumsum(new) - 1
    heads = np.flatnonzero(new)
    smallest, largest = doc[heads], doc[np.append(heads[1:], len(key)) - 1]
    shared = doc > smallest[group] if later_only else (smallest < largest)[group]
    # The smallest document speaks for its key; all of its runs stay open unless they are settled.
    witness = ~shared | new if not later_only else ~shared
    yield _rows(key[witness], doc[witness], at[witness], at[witness], False)
    doc, at = doc[shared], at[shared]
    if len(doc):
        order = np.lexsort((at, doc))
        doc, at = doc[order], at[order]
        cut = np.ones(len(doc), bool)
        cut[1:] = (doc[1:] != doc[:-1]) | (at[1:] > at[:-1] + 1)
        begin = np.flatnonzero(cut)
        end = np.append(begin[1:], len(doc)) - 1
        yield _rows(mix(doc[begin].view(np.uint64) + at[begin].astype(np.uint64)), doc[begin], at[begin], at[end], True)


def _runs(docs: DataFrame, size: int, pick, later_only: bool) -> DataFrame:
    """Hash runs of ``size`` words; ``pick(row batch, run starts)`` selects which."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for part in text_slices(batch):
                hashes, starts = windows(words(part.column("text")), size)
                ids = part.column("doc_id").fill_null(-1).to_numpy()
                owner = np.repeat(np.arange(len(ids)), np.diff(starts))
                at = np.arange(len(hashes)) - starts[owner]
                chosen = pick(part, starts, at) & part.column("doc_id").is_valid().to_numpy(False)[owner]
                found.append((hashes[chosen], ids[owner[chosen]], at[chosen]))
            if found:
                yield from _settle(*map(np.concatenate, zip(*found, strict=True)), later_only)

    return docs.mapInArrow(run, _ROWS)


def _at_cover(part: pa.RecordBatch, starts: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.isin(at % PERIOD, COVER)


def _around_anchors(part: pa.RecordBatch, starts: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Windows that hold one of the row's anchors at most PERIOD - 1 words after their start."""
    spans = part.column("spans")
    owner = np.repeat(np.arange(len(spans)), np.diff(spans.offsets.to_numpy()) if len(spans) else 0)
    flat = spans.flatten().to_numpy()
    first, last = flat >> 32, flat & 0xFFFFFFFF
    n = np.diff(starts)
    low, high = np.maximum(first - PERIOD + 1, 0), np.minimum(last + 1, n[owner])
    some = low < high
    edges = np.zeros(starts[-1] + 1, np.int64)
    np.add.at(edges, starts[owner[some]] + low[some], 1)
    np.add.at(edges, starts[owner[some]] + high[some], -1)
    return np.cumsum(edges[:-1]) > 0


def _spans(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.col("doc_id").alias("of_doc")).agg(F.collect_list(F.greatest("span", F.bitwise_not("span"))).alias("spans"))


def repeated_spans(docs: DataFrame, size: int = 50) -> DataFrame:
    """Per document, the ranges of starts of ``size``-word windows that an earlier document has.

    Returns of_doc and spans, an array of packed (first, last).
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    same = Window.partitionBy("key")
    anchors = _runs(texts, size - PERIOD + 1, _at_cover, later_only=False)
    shared = anchors.withColumns({"low": F.min("doc_id").over(same), "high": F.max("doc_id").over(same)})
    near = _spans(shared.where("span < 0 OR low < high"))
    # A left join, like the one that cuts the texts, so that both read one shuffle of them.
    around = texts.join(near, texts["doc_id"] == near["of_doc"], "left").select(
        "doc_id", "text", F.coalesce("spans", F.array().cast("array<long>")).alias("spans"))
    candidates = _runs(around, size, _around_anchors, later_only=True)
    return _spans(candidates.withColumn("low", F.min("doc_id").over(same)).where("span < 0 OR doc_id > low"))


def without_repeats(docs: DataFrame, size: int = 50) -> DataFrame:
    """Remove each word covered by a repeated window: doc_id, n_words, n_removed, kept_text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                total, removed, kept = [], [], []
                for text, spans in zip(part.column("text").cast(pa.binary()).to_pylist(),
                                       part.column("spans").to_pylist(), strict=True):
                    own = (text or b"").split()
                    total.append(len(own))
                    if spans:
                        edges = np.zeros(len(own) + 1, np.int64)
                        for span in spans:
                            first, last = span >> 32, span & 0xFFFFFFFF
                            if first < len(own):
                                edges[first] += 1
                                edges[min(last + size, len(own))] -= 1
                        own = [own[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                    removed.append(total[-1] - len(own))
                    kept.append(b" ".join(own))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spans = repeated_spans(docs, size)
    return texts.join(spans, texts["doc_id"] == spans["of_doc"], "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words without the passages of 50 words that an earlier document has."""
    return without_repeats(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
