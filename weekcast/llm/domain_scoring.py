"""Scoring documents by cross-entropy difference between a target and a background language model.

Both models are bigram models over every word of the corpus.  They share order,
vocabulary and smoothing, so a difference in loss comes from the texts alone.  A
document's score is its mean loss per word under the target model minus that under
the background model; the lower, the more it reads like the target.  Each document is
scored by models of the other documents: its own counts are taken out first.

The counts of words and word pairs grow with the corpus and stay distributed.
Documents are dealt into chunks of bounded size.  A chunk sends each of its n-grams
once, with its own counts, to the range of codes the n-gram falls in.  The range adds
up all chunks and answers each with the totals of its n-grams, so that a common
word costs a row per chunk, not one per occurrence.

Defined results: a document without words has no losses and no score; without
target documents the target model is uniform over the vocabulary; rows that repeat
a doc_id count and are scored separately.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.hashing import mix, words
from weekcast.llm.rows import documents, labels, stored, text_slices

#: Bytes of text in a chunk, about; there are as many ranges of codes as chunks.
CHUNK_BYTES = 8_000_000
#: Share of the bigram estimate; the rest is the unigram estimate.
BIGRAM_SHARE = 0.7
_START = np.uint64(0x5851F42D4C957F2D)
#: The lowest two bits of a code tell words, words as the first of a pair, and pairs apart.
_WORD, _FIRST, _PAIR = (np.uint64(kind) for kind in range(3))


def _chunk_ngrams(docs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of a chunk.

    Returns their sorted codes, three rows with the places among them of each word, of the word
    before it and of the pair, and the number of words of each text.
    """
    parts = [words(part.column("text"), lower=True) for batch in docs.to_batches() for part in text_slices(batch)]
    n = np.concatenate([np.diff(part.starts) for part in parts] or [np.zeros(0, np.int64)])
    word = np.concatenate([part.hashes for part in parts] or [np.zeros(0, np.uint64)])
    single, word_at = np.unique(word, return_inverse=True)
    first = np.append(single, _START)
    first_at = np.roll(word_at, 1)
    first_at[(np.cumsum(n) - n)[n > 0]] = len(single)
    pair, pair_at = np.unique(mix(mix(first)[first_at] + word), return_inverse=True)
    codes = [grams & ~np.uint64(3) | kind for grams, kind in ((single, _WORD), (first, _FIRST), (pair, _PAIR))]
    known, place = np.unique(np.concatenate(codes), return_inverse=True)
    of_word, of_first, of_pair = np.split(place.astype(np.int32), np.cumsum([len(single), len(first)]))
    return known, np.stack([of_word[word_at], of_first[first_at], of_pair[pair_at]]), n


def _pack(values: np.ndarray) -> bytes:
    """Non-negative integers in as few bytes each as the largest needs (told first), bytes of equal weight side by side."""
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    whole = np.zeros((planes.shape[1], 8), np.uint8)
    whole[:, :data[0]] = planes.T
    return whole.view("<u8").ravel()


def _joined(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([_unpack(data) for data in column.to_pylist()] or [np.zeros(0, np.uint64)])


def _texts_and_targets(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The texts of a chunk, and which of them are target documents by the chunk's ``wanted`` rows."""
    docs = rows.filter(pc.invert(rows["wanted"]))
    ids = rows.filter(rows["wanted"])["doc_id"].combine_chunks()
    return docs, pc.is_in(docs["doc_id"], value_set=ids, skip_nulls=True).to_numpy().astype(bool)


def _corpus_counts(dealt: DataFrame, ranges: int) -> DataFrame:
    """The corpus-wide counts of each chunk's n-grams.

    Returns chunk, code_range, and the packed target and background counts in the order of the
    codes; one row of each range also has the number of its distinct words and of their occurrences.
    """
    def send(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        docs, good = _texts_and_targets(rows)
        known, places, n = _chunk_ngrams(docs)
        chosen = np.repeat(good, n)
        target = sum(np.bincount(row[chosen], minlength=len(known)) for row in places)
        background = sum(np.bincount(row, minlength=len(known)) for row in places)
        owner = (known >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
        used, at = np.unique(owner, return_index=True)
        cuts = list(zip(at, [*at[1:], len(known)]))
        return pa.table({
            "code_range": pa.array(used.astype(np.int64)), "chunk": pa.array([key[0].as_py()] * len(used), pa.int64()),
            "codes": pa.array([_pack(np.diff(known[a:b], prepend=np.uint64(0))) for a, b in cuts], pa.binary()),
            "target": pa.array([_pack(target[a:b]) for a, b in cuts], pa.binary()),
            "background": pa.array([_pack(background[a:b]) for a, b in cuts], pa.binary())})

    def answer(rows: pa.Table) -> pa.Table:
        parts = [np.cumsum(_unpack(data), dtype=np.uint64) for data in rows["codes"].to_pylist()]
        known, places = np.unique(np.concatenate(parts), return_inverse=True)
        ends = np.cumsum([len(part) for part in parts])[:-1]
        single = known & np.uint64(3) == _WORD
        out, sums = {"chunk": rows["chunk"], "code_range": rows["code_range"]}, [single.sum()]
        for name in ("target", "background"):
            total = np.bincount(places, _joined(rows[name]), len(known)).astype(np.int64)
            out[name] = pa.array([_pack(part) for part in np.split(total[places], ends)], pa.binary())
            sums.append(total[single].sum())
        for name, value in zip(("vocabulary", "target_words", "background_words"), sums):
            out[name] = pa.array([int(value)] + [0] * (len(parts) - 1), pa.int64())
        return pa.table(out)

    sent = dealt.groupBy("chunk").applyInArrow(
        send, "code_range long, chunk long, codes binary, target binary, background binary")
    return sent.groupBy("code_range").applyInArrow(
        answer, "chunk long, code_range long, target binary, background binary, "
                "vocabulary long, target_words long, background_words long")


def _own_counts(places: np.ndarray, n: np.ndarray) -> np.ndarray:
    """How often each n-gram of ``places`` occurs in its own text."""
    text = np.repeat(np.arange(len(n)), n)
    out = np.zeros(places.shape, np.int64)
    for row, own in zip(places, out):
        _, at, count = np.unique(text * (int(row.max(initial=0)) + 1) + row, return_inverse=True, return_counts=True)
        own[:] = count[at]
    return out


def _losses(counts: np.ndarray, total: np.ndarray, vocabulary: int) -> np.ndarray:
    """Negative log probability of each word from the counts of the word, the one before it and the pair."""
    word, first, pair = counts
    share = BIGRAM_SHARE * (first > 0)
    return -np.log(share * pair / np.maximum(first, 1) + (1 - share) * (word + 1.0) / (total + vocabulary))


def score(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, target_loss, background_loss and score (their difference).

    The target model counts the documents whose doc_id is in the one-column ``wanted``, the
    background model all of ``docs``.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = size // CHUNK_BYTES + 1

    def chunk(of: Column) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(chunks)).alias("chunk")

    # Rows without an id are dealt by their text, so that they don't meet in one chunk.
    texts = docs.select(chunk(F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))),
                        "doc_id", "text")
    ids = wanted.toDF("doc_id").where("doc_id IS NOT NULL").select(F.col("doc_id").cast(kind)).distinct()
    marks = ids.select(chunk(F.xxhash64("doc_id")), "doc_id", F.lit(None).cast("string").alias("text"))
    dealt = texts.withColumn("wanted", F.lit(False)).union(marks.withColumn("wanted", F.lit(True)))
    counts = stored(_corpus_counts(dealt, chunks), "ngram-counts")
    vocabulary, *totals = (int(x or 0) for x in counts.agg(
        F.sum("vocabulary"), F.sum("target_words"), F.sum("background_words")).first())

    def run(rows: pa.Table, found: pa.Table) -> pa.Table:
        rows, good = _texts_and_targets(rows)
        _, places, n = _chunk_ngrams(rows)
        own = _own_counts(places, n)
        found = found.sort_by("code_range")
        ends = np.concatenate([[0], np.cumsum(n)])
        means = []
        for name, total, held in zip(("target", "background"), totals, (good, np.ones(len(n), bool))):
            inside = np.repeat(held, n)
            counts = _joined(found[name]).astype(np.float64)[places] - own * inside
            losses = _losses(counts, total - np.repeat(n, n) * inside, vocabulary)
            sums = np.concatenate([[0.0], np.cumsum(losses)])[ends]
            means.append(np.diff(sums) / np.maximum(n, 1))
        columns = [pa.array(x, mask=n == 0) for x in (*means, means[0] - means[1])]
        return pa.table([rows["doc_id"], pa.array(n), *columns],
                        ["doc_id", "n_words", "target_loss", "background_loss", "score"])

    answers = counts.select("chunk", "code_range", "target", "background")
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        run, f"doc_id {kind}, n_words long, target_loss double, background_loss double, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's cross-entropy difference, with the documents labelled as good as the target."""
    return score(documents(spark, data_dir), labels(spark, data_dir).where("quality = 1").select("doc_id"))
