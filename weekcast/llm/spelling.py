"""Grouping spelling variants: words that differ by one letter, found with Gram matrices.

Two words that differ by one inserted, deleted or replaced letter have letter counts at a
squared distance of two at most.  The squared distances of a whole block of words come from
one NumPy product of their letter counts; pairs at most two apart are then compared
letter by letter.

A block holds words with the same number of letters in each of several letter groups, so
its words have one length.  Each word also joins the blocks it would belong to without one
of its letters.  There it meets the words of its own and of the next shorter length that
one edit can reach, and each pair meets once.  The number of letter groups grows
with the vocabulary, which keeps blocks small.

Defined results: a null text has no words; a null doc_id counts as an empty text; rows
that repeat a doc_id count each; ties of a word's most frequent neighbour go to the first in
code-point order; other columns play no part.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.shipping import ship_module
from weekcast.llm.rows import documents, stored

ship_module(__name__)

LETTERS = r"[A-Za-zÀ-ÿ]"
SHORTEST = 7
LEAST_COUNT = 2
#: One run in so many loses a letter, which plants variants of known words.
DROP_ONE_IN = 31
#: A form is so many times as frequent as its variant.
FORM_RATIO = 10
TILE = 2048
_MIX = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 62, 64, dtype=np.int64)


def vocabulary(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST_COUNT, drop_one_in: int = DROP_ONE_IN) -> DataFrame:
    """``word, n``: runs of letters with A-Z in lower case, one in ``drop_one_in`` of them without one letter."""
    runs = docs.select(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"),
        F.explode(F.regexp_extract_all("text", F.lit(f"({LETTERS}{{{shortest},}})"), F.lit(1))).alias("run"))
    runs = runs.withColumn("run", F.translate("run", string.ascii_uppercase, string.ascii_lowercase))
    runs = runs.withColumn("h", F.crc32(F.concat_ws(":", "doc_id", "run").cast("binary")))
    at = (F.col("h") % F.char_length("run")).cast("int")
    shorter = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.char_length("run")))
    return (runs.select(F.when(F.col("h") % drop_one_in == 0, shorter).otherwise(F.col("run")).alias("word"))
            .where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least))


def letter_groups(words: int) -> int:
    """Letter groups of a vocabulary of so many words."""
    return min(32, max(4, round(math.log2(words + 1) / 2.5)))


def _code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All letters in a row and the number of letters of each word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), np.array([len(w) for w in words], np.int64)


def _counts(words: list[str], columns: int) -> np.ndarray:
    """How often each word has the letters of each column; a letter's column is its code point modulo ``columns``."""
    letters, sizes = _code_points(words)
    at = np.repeat(np.arange(len(words)) * columns, sizes) + letters % columns
    return np.bincount(at, minlength=len(words) * columns).reshape(-1, columns)


def blocked(words: DataFrame, groups: int) -> DataFrame:
    """Each word in its own block (``less`` is -1) and in those without a letter of group ``less``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _counts(batch.column("word").to_pylist(), groups)
            block = counts @ _MIX[:groups]
            row, less = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([block, block[row] - _MIX[less]])),
                pa.array(np.concatenate([np.full(len(block), -1), less]).astype(np.int32)),
                *[batch.column(c).take(pa.array(np.concatenate([np.arange(len(block)), row]))) for c in ("word", "n")],
            ], ["block", "less", "word", "n"])
    return words.mapInArrow(run, "block long, less int, word string, n long")


def one_edit_apart(words: list[str], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words ``a`` and ``b`` (positions in ``words``) differ by exactly one letter."""
    letters, sizes = _code_points(words)
    starts = np.cumsum(sizes) - sizes
    short, long = np.where(sizes[a] <= sizes[b], a, b), np.where(sizes[a] <= sizes[b], b, a)
    size = sizes[short]
    pair = np.repeat(np.arange(len(a)), size)
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    x = letters[starts[short][pair] + place]
    ahead = x != letters[starts[long][pair] + place]
    behind = x != letters[starts[long][pair] + place + (sizes[long] - size)[pair]]
    # One letter more: what agrees from the front and from the back covers the shorter word.
    far = np.iinfo(np.int64).max
    front, back = np.full(len(a), far), np.full(len(a), -1)
    np.minimum.at(front, pair[ahead], place[ahead])
    np.maximum.at(back, pair[behind], place[behind])
    differing = np.bincount(pair[ahead], minlength=len(a))
    return np.where(sizes[long] == size, differing == 1, (sizes[long] == size + 1) & (np.minimum(front, size) > back))


def near_in_block(words: list[str], less: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one block that are one letter apart and don't meet in another block as well."""
    counts = _counts(words, 32).astype(float)
    norms = (counts * counts).sum(axis=1)
    out = []
    for i in range(0, len(words), TILE):
        for j in range(i, len(words), TILE):
            gram = counts[i:i + TILE] @ counts[j:j + TILE].T
            distance = norms[i:i + TILE, None] + norms[None, j:j + TILE] - 2 * gram
            a, b = np.nonzero(distance <= 2)
            a, b = a + i, b + j
            # Words of one block meet there, not in every block that lacks the same letter of both.
            fresh = (a < b) & ((less[a] != less[b]) | (less[a] < 0))
            a, b = a[fresh], b[fresh]
            near = one_edit_apart(words, a, b) if len(a) else np.zeros(0, bool)
            out.append((a[near], b[near]))
    return tuple(np.concatenate(column) for column in zip(*out))


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by block, cut anew so that none ends within a block."""
    held = []
    for batch in batches:
        if batch.num_rows:
            block = batch.column("block").to_numpy()
            last = int(np.searchsorted(block, block[-1]))
            if last or held and held[-1].column("block")[0].as_py() != block[0]:
                yield pa.Table.from_batches([*held, batch.slice(0, last)])
                held = []
            held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def near_words(words: DataFrame) -> DataFrame:
    """``word, other, other_n``: every word with each word that is one letter apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches):
            block, less, n = (table.column(c).to_numpy() for c in ("block", "less", "n"))
            word = table.column("word").to_pylist()
            edges = np.flatnonzero(np.append(True, block[1:] != block[:-1])).tolist()
            found = [np.add(near_in_block(word[a:b], less[a:b]), a) for a, b in zip(edges, [*edges[1:], len(word)]) if b - a > 1]
            if found:
                left, right = np.concatenate(found, axis=1)
                left, right = np.append(left, right), np.append(right, left)
                words_of = table.column("word").combine_chunks()
                yield pa.RecordBatch.from_arrays([words_of.take(pa.array(left)), words_of.take(pa.array(right)), pa.array(n[right])],
                                                 ["word", "other", "other_n"])
    dealt = blocked(words, letter_groups(words.count())).repartition("block").sortWithinPartitions("block")
    return dealt.mapInArrow(run, "word string, other string, other_n long")


def group_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for the words of a :func:`vocabulary`.

    ``form`` is the most frequent word one letter apart, if it is ``ratio`` times as
    frequent; ``root`` is where the chain of forms ends.
    """
    words = stored(words, "words")
    best = F.min(F.struct((-F.col("other_n")).alias("order"), "other"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.order") >= ratio * F.col("n")
    forms = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, F.col("best.other")).alias("form"),
        F.when(frequent, -F.col("best.order")).alias("form_n")), "forms")
    # Counts grow by the ratio with each form, so chains are short; each pass doubles the steps taken.
    most = words.agg(F.max("n")).first()[0] or 1
    steps = math.ceil(math.log(most, ratio)) + 1
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        roots = stored(roots, "roots")
        further = roots.toDF("root", "further")
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of the documents with its usual form and the root of its variants."""
    return group_variants(vocabulary(documents(spark, data_dir)))
