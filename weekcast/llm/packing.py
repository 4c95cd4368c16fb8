"""Packing documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of
squared piece lengths).  Pieces are placed largest first into the open sequence
that has room in every dimension and would be left with the smallest weighted
norm of what remains; a piece that fits nowhere opens a new sequence.

Documents are cut only when longer than a sequence.  Pieces are dealt at random
into groups of bounded size, each packed by one task; a group wastes about one
part-filled sequence among thousands.

Defined results: a null text is empty and gives one piece with the end token
alone; rows that repeat a doc_id are packed as separate documents.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weekcast.llm.rows import documents, stored, text_slices

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 8192
MEMO_WORDS = 600_000
_COMBINING = re.compile(rb"[\xcc\xcd]")
#: Byte-level vocabularies write the bytes without a visible Latin-1 character as U+0100 and up.
_BYTE_SYMBOLS = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}


class WordEncoder(dict):
    """Token ids (little-endian 32-bit) of single words, remembered up to a bound.

    For tokenizers that drop white space and split at it, so that a text's ids
    are those of its words in a row.  Words of plain Latin letters skip the
    normaliser: they are split by the tokenizer's own pattern and their parts, which
    are remembered too, go to its model directly.
    """

    def __init__(self, spec: str):
        super().__init__()
        self.whole = Tokenizer.from_str(spec)
        self.model = self.whole.model
        steps = json.loads(spec)["pre_tokenizer"].get("pretokenizers", [{}])
        pattern = steps[0].get("pattern", {}).get("Regex")
        lowers = '"Lowercase"' in json.dumps(json.loads(spec).get("normalizer"))
        direct = pattern and lowers and steps[0].get("invert") and steps[-1].get("type") == "ByteLevel"
        self.pattern = regex.compile(pattern) if direct else None

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= MEMO_WORDS:
            self.clear()
        text = word.decode()
        # Letters before U+0250 are the same in every normal form.
        if self.pattern and text.isprintable() and max(text) < "\u0250" and "<|" not in text:
            text = text.lower()
            parts = [text] if text.isalpha() else self.pattern.findall(text)
            if len(parts) == 1:
                symbols = parts[0] if text.isascii() else parts[0].encode().decode("latin-1").translate(_BYTE_SYMBOLS)
                ids = array("I", [t.id for t in self.model.tokenize(symbols)]).tobytes()
            else:
                ids = b"".join([self[part.encode()] for part in parts])
        else:
            ids = np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        # Lower case first makes more words alike.  Before a combining mark it could
        # change how the tokenizer composes letters, and special tokens are written in lower
        # case, so such texts stay as they are.
        if self.pattern and b"<|" not in text and not _COMBINING.search(text):
            text = text.lower()
        return b"".join(map(self.__getitem__, text.split()))


_encoders: dict[int, WordEncoder] = {}


def _encoder(spec: str) -> WordEncoder:
    """The encoder of this Python worker, kept between its tasks."""
    key = zlib.crc32(spec.encode())
    if key not in _encoders:
        _encoders[key] = WordEncoder(spec)
    return _encoders[key]


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end_id: int = 0,
                 with_ids: bool = False) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut those over ``size`` tokens.

    Returns doc_id, piece, start, length, ids_crc32 and, if asked for, the ids.
    The tokenizer file is read here and travels with the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec)
        for batch in batches:
            for part in text_slices(batch):
                rows, piece, start, length, crc, kept = [], [], [], [], [], []
                for row, text in enumerate(part.column("text").cast(pa.binary()).to_pylist()):
                    ids = encoder.encode(text or b"") + end
                    for k, at in enumerate(range(0, len(ids), 4 * size)):
                        own = ids[at:at + 4 * size]
                        rows.append(row)
                        piece.append(k)
                        start.append(at // 4)
                        length.append(len(own) // 4)
                        crc.append(zlib.crc32(own))
                        if with_ids:
                            kept.append(np.frombuffer(own, "<u4").astype(np.int32))
                columns = [part.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                           *(pa.array(x, pa.int64()) for x in (start, length, crc))]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array(kept, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def best_fit(lengths: np.ndarray, size: int, most_documents: int, most_attention: float,
             weights: tuple[float, float, float] = (1.0, 0.01, 0.01)) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces into bins under all three capacities: the bin and the offset of each piece."""
    capacity = np.array([size, most_documents, most_attention], float)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left = np.zeros((len(lengths), 3))
    weight = np.array(weights)
    used = 0
    live = np.zeros(0, np.int64)
    smallest = lengths.min(initial=size)
    for item in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[item], 1.0, float(lengths[item]) ** 2]) / capacity
        rest = left[live] - need
        fits = (rest >= -1e-12).all(axis=1)
        if fits.any():
            norms = np.where(fits, (rest * rest) @ weight, np.inf)
            at = live[norms.argmin()]
        else:
            at, used = used, used + 1
            left[at] = 1.0
            live = np.append(live, at)
        bins[item], offsets[item] = at, round((1.0 - left[at, 0]) * size)
        left[at] -= need
        if left[at, 0] * size < smallest - 0.5 or left[at, 1] * most_documents < 0.5:
            live = live[live != at]
    return bins, offsets


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, most_documents: int | None = None,
         most_attention: float | None = None) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (with a ``length`` of at most ``size``).

    ``most_attention`` must admit the longest piece alone; without limits given,
    only the number of tokens binds.  ``pieces`` is read twice: store it first.
    """
    documents_cap, attention_cap = most_documents or size, most_attention or float(size) ** 2
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def place(frame: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_fit(frame["length"].to_numpy(), size, documents_cap, attention_cap)
        group = int(frame["pack_group"].iloc[0])
        return frame.drop(columns="pack_group").assign(sequence_id=(group << 32) + bins, offset=offsets)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInPandas(place, f"{schema}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from pieces that were made ``with_ids``."""
    inside = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(inside, lambda x: x["ids"])).alias("ids"))


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Where every piece of every document of ``docs`` goes."""
    return pack(stored(token_pieces(docs, tokenizer_file or word_tokenizer()), "token-pieces"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(documents(spark, data_dir))
