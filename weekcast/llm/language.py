"""Language identification by error-correcting output codes.

Every language has a codeword of bits.  For each bit a binary classifier over
hashed byte trigrams tells the languages with a 1 from those with a 0; its
weights are log ratios of trigram frequencies, counted over all labelled
documents in one distributed pass.  A text's bit margins are compared with each
codeword by their logistic loss, and the codeword with the smallest loss is the
language.  When another codeword is nearly as close, the text is flagged.  A text far
from every codeword is in a language that no label names.

Defined results: a text without any letter, or null, is ``und`` with score 0; so
is everything when no document has a label.  The label, source and id of a
document play no part in its prediction.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.hashing import column_bytes
from weekcast.llm.rows import documents, text_slices

UNKNOWN = "und"
BUCKET_BITS = 15
#: Margins are average log ratios per trigram; this many trigrams of evidence count as independent.
EVIDENCE = 40.0
#: Loss of a text whose trigrams say nothing; only a text that contradicts every codeword is farther.
NO_EVIDENCE = math.log(2) + 1e-6
#: Share of the recognised labelled texts that a corpus filter must keep.
KNOWN_SHARE = 0.9999
# Trigrams see ASCII letters in lower case and the bytes of other scripts; all else is one gap.
_SYMBOL = np.zeros(256, np.uint32)
_SYMBOL[128:] = np.arange(128, 256)
_SYMBOL[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_SYMBOL[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


class Coder(NamedTuple):
    """The fitted classifiers: languages, their codewords (-1/+1) and a weight per trigram bucket and bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray


def codewords(n: int, seed: int = 5) -> np.ndarray:
    """One row of -1/+1 per language; columns are distinct splits of the languages into two groups.

    All ``2**(n-1) - 1`` splits when there are few, else ten bits per doubling of
    the languages, drawn with a fixed seed.
    """
    wanted = max(1, min(2 ** min(n - 1, 30) - 1, math.ceil(10 * math.log2(max(n, 2)))))
    if n - 1 <= 12:
        splits = list(itertools.islice(itertools.product((-1, 1), repeat=n - 1), 2 ** (n - 1) - 1))
        picked = np.random.default_rng(seed).permutation(len(splits))[:wanted]
        return np.array([[1, *splits[i]] for i in sorted(picked)] or [[1]], np.float32).T
    return np.random.default_rng(seed).choice(np.array([-1, 1], np.float32), (n, wanted))


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every trigram of a column, with the offsets of its rows; bucket 0 is no evidence."""
    raw, offsets = column_bytes(texts)
    s = np.concatenate([_SYMBOL[raw], np.zeros(2, np.uint32)])
    joined = (s[:-2] << np.uint32(16)) | (s[1:-1] << np.uint32(8)) | s[2:]
    buckets = (joined * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
    buckets[(s[:-2] == 0) & (s[1:-1] == 0)] = 0
    for back in (1, 2):  # trigrams that reach into the next row
        at = offsets[1:] - back
        buckets[at[at >= offsets[:-1]]] = 0
    return buckets, offsets


def held_out() -> Column:
    """A quarter of all documents, by a checksum of the id: never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame) -> Coder:
    """Fit the classifiers on every row of ``docs`` (text, lang) that has a label.

    The driver gets one row per trigram bucket and language, whatever the input.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in text_slices(batch):
                buckets, offsets = _trigrams(part.column("text"))
                langs = part.column("lang").dictionary_encode()
                owner = np.repeat(langs.indices.to_numpy(), np.diff(offsets))
                for i, lang in enumerate(langs.dictionary.to_pylist()):
                    new = np.bincount(buckets[owner == i], minlength=1 << BUCKET_BITS)
                    totals[lang] = totals.get(lang, 0) + new
        for lang, seen in totals.items():
            at = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(seen[at], pa.int64())],
                ["lang", "bucket", "seen"])

    counted = (docs.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
               .mapInArrow(count, "lang string, bucket int, seen long")
               .groupBy("lang", "bucket").agg(F.sum("seen").alias("seen")).toPandas())
    languages = sorted(counted["lang"].unique())
    if not languages:
        return Coder([], np.zeros((0, 1), np.float32), np.zeros((1 << BUCKET_BITS, 1), np.float32))
    seen = np.zeros((1 << BUCKET_BITS, len(languages)))
    seen[counted["bucket"], np.searchsorted(languages, counted["lang"])] = counted["seen"]
    seen[0] = 0
    # Languages weigh alike, whatever the number of their documents.
    rates = (seen + 0.1) / (seen + 0.1).sum(axis=0)
    code = codewords(len(languages))
    ones = (rates @ (code > 0)) / np.maximum((code > 0).sum(axis=0), 1)
    zeros = (rates @ (code < 0)) / np.maximum((code < 0).sum(axis=0), 1)
    weights = np.log(np.maximum(ones, 1e-12) / np.maximum(zeros, 1e-12)) if len(languages) > 1 else np.ones_like(ones)
    weights[0] = 0
    return Coder(languages, code, weights.astype(np.float32))


def decode(coder: Coder, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Language, score, ambiguity and distance (loss of the nearest codeword) of every text of a column."""
    n = len(texts)
    distance = np.full(n, np.inf)
    names, scores, unsure = np.full(n, UNKNOWN, object), np.zeros(n), np.zeros(n, bool)
    legible = np.array([t is not None and any(map(str.isalpha, t)) for t in texts.to_pylist()], bool)
    if not coder.languages or not legible.any():
        return names, scores, unsure, distance
    buckets, offsets = _trigrams(texts)
    sums = np.zeros((n, coder.code.shape[1]))
    filled = np.flatnonzero(np.diff(offsets))
    for bit in range(coder.code.shape[1]):
        sums[filled, bit] = np.add.reduceat(coder.weights[buckets, bit], offsets[filled], dtype=np.float64)
    evidence = np.add.reduceat(buckets > 0, offsets[filled], dtype=np.int64)
    margins = np.zeros_like(sums)
    margins[filled] = sums[filled] / np.maximum(evidence, 1)[:, None] * np.minimum(evidence, EVIDENCE)[:, None]
    loss = np.logaddexp(0, -margins[:, None, :] * coder.code[None]).mean(axis=2)
    order = np.argsort(loss, axis=1, kind="stable")
    odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
    share = odds.max(axis=1) / odds.sum(axis=1)
    names[legible] = np.array(coder.languages, object)[order[legible, 0]]
    scores[legible] = share[legible]
    distance[legible] = loss.min(axis=1)[legible]
    if len(coder.languages) > 1:
        ranked = np.take_along_axis(loss, order, axis=1)
        unsure = legible & (ranked[:, 1] - ranked[:, 0] < 0.1)
    return names, scores, unsure, distance


def identify(docs: DataFrame, coder: Coder) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, lang_pred, score (0 to 1) and ambiguous."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                names, scores, unsure, _ = decode(coder, part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), pa.array(names, pa.string()), pa.array(scores),
                     pa.array(unsure)], ["doc_id", "held_out", "lang_pred", "score", "ambiguous"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(
        run, f"doc_id {kind}, held_out boolean, lang_pred string, score double, ambiguous boolean")


def usual_distance(docs: DataFrame, coder: Coder) -> float:
    """The distance within which ``KNOWN_SHARE`` of the recognised labelled texts lie, or that of a text
    without evidence if larger.  A share doesn't drift with the size of the corpus, as a maximum would."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                names, _, _, distance = decode(coder, part.column("text"))
                right = (names == part.column("lang").to_numpy(False)) & np.isfinite(distance)
                yield pa.RecordBatch.from_arrays([pa.array(distance[right])], ["distance"])

    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
    found = known.mapInArrow(measure, "distance double").agg(F.percentile_approx("distance", KNOWN_SHARE, 100_000))
    return max(NO_EVIDENCE, found.first()[0] or 0.0)


def in_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` written in one of the languages that its labels name.

    The rest has no letters, or is farther from every codeword than all but one in
    10,000 of the labelled texts that are recognised.  A single language has no other to differ from, so it
    takes every text with letters.
    """
    coder, at = fit(docs.where(~held_out())), docs.columns.index("text")
    limit = usual_distance(docs, coder)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([batch.column(at)], ["text"])
            distances = [decode(coder, part.column("text"))[3] for part in text_slices(texts)]
            if distances:
                yield batch.filter(pa.array(np.concatenate(distances) <= limit))

    return docs.mapInArrow(keep, docs.schema)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = documents(spark, data_dir)
    return identify(docs, fit(docs.where(~held_out())))
