"""SentencePiece encoding and decoding by merge rounds over whole columns.

All texts of a batch become one flat array of symbols.  It is cut between
neighbouring characters that no piece of the vocabulary holds side by side, since
no merge can cross such a place, and equal cuts ("words") are merged once.  In each
round every word finds its best pair and merges its occurrences from left to right,
up to the first merge that creates a pair at least as good; merged symbols are
removed, and a word without a pair leaves.  The ids equal those of the library.

The model must be a BPE model with byte fallback.

Defined results: a null text is empty and has the begin and end ids only; rows that
repeat a doc_id stay separate rows; other columns play no part.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from weekcast.llm.rows import documents, text_slices

NEVER = np.int64(1) << 40
#: Longer words are merged one pair at a time from a heap: rounds would cost the square of their length.
ROUND_SYMBOLS = 4096
KNOWN_WORDS = 400_000


def flat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``start, start + 1, ...`` of all ranges in a row."""
    shift = np.cumsum(lengths) - lengths
    return np.repeat(starts - shift, lengths) + np.arange(lengths.sum())


class PieceCoder:
    """Tables of one model: which symbols merge into which piece, and how good each merge is."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        self.known: dict[bytes, bytes] = {}
        n = self.size = self.library.get_piece_size()
        bytes_of = {self.library.id_to_piece(i): i for i in range(n) if self.library.is_byte(i)}
        if len(bytes_of) < 256:
            raise ValueError("the model has no byte fallback")
        self.byte_ids = np.array([bytes_of[f"<0x{b:02X}>"] for b in range(256)], np.int64)
        plain = {self.library.id_to_piece(i): i for i in range(n) if not (
            self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_unused(i))}
        letters = sorted({c for piece in plain for c in piece})
        # A character without a piece of its own is the symbol n + code point.
        self.symbol_of = np.arange(0x110000, dtype=np.int64) + n
        self.symbol_of[[ord(c) for c in letters if c in plain]] = [plain[c] for c in letters if c in plain]

        better = {s: r for r, s in enumerate(sorted({self.library.get_score(i) for i in plain.values()}, reverse=True))}
        joined = {}
        for piece, made in plain.items():
            for cut in range(1, len(piece)):
                pair = [plain.get(p, n + ord(p) if len(p) == 1 else None) for p in (piece[:cut], piece[cut:])]
                if None not in pair:
                    joined[pair[0] * (n + 0x110000) + pair[1]] = better[self.library.get_score(made)], made
        self.pairs = np.array(sorted(joined), np.int64)
        self.ranks, self.made = np.array([joined[p] for p in self.pairs.tolist()], np.int64).reshape(-1, 2).T

        inner = sorted({c for piece in plain if len(piece) > 1 for c in piece})
        kind = {c: i + 1 for i, c in enumerate(inner)}
        self.kind_of = np.zeros(0x110000, np.int16)
        self.kind_of[[ord(c) for c in inner]] = list(kind.values())
        self.touch = np.zeros((len(inner) + 1, len(inner) + 1), bool)
        for piece in plain:
            for a, b in zip(piece, piece[1:]):
                self.touch[kind[a], kind[b]] = True

        surface = [b"" if self.library.is_control(i) else bytes([int(p[3:5], 16)]) if self.library.is_byte(i)
                   else " ⁇ ".encode() if self.library.is_unknown(i) else p.replace("▁", " ").encode()
                   for i, p in enumerate(map(self.library.id_to_piece, range(n)))]
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.surface_size = np.array([len(s) for s in surface], np.int64)
        self.surface_at = np.cumsum(self.surface_size) - self.surface_size
        self.spaced = np.array([self.library.id_to_piece(i).startswith("▁") for i in range(n)])

    def join(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (smaller is better, ``NEVER`` without one) and piece of each pair of symbols."""
        pair = left * (self.size + 0x110000) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NEVER), self.made[at]

    def _next_pairs(self, symbol: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of the pairs that begin ``at`` these places; words don't join."""
        after = np.minimum(at + 1, len(symbol) - 1)
        rank, made = self.join(symbol[at], symbol[after])
        return np.where((word[at] == word[after]) & (after > at), rank, NEVER), made

    def merge_words(self, symbol: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every word (a run of equal numbers in ``word``) until it has no pair left."""
        done = []
        rank, made = self._next_pairs(symbol, word, np.arange(len(symbol)))
        while len(symbol):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(first, len(word)))
            best = np.minimum.reduceat(rank, first)
            if (best == NEVER).any():
                ready = np.repeat(best == NEVER, sizes)
                done.append((symbol[ready], word[ready]))
                symbol, word, rank, made = symbol[~ready], word[~ready], rank[~ready], made[~ready]
                best, sizes = best[best < NEVER], sizes[best < NEVER]
                if not len(symbol):
                    break
            best = np.repeat(best, sizes)
            at = np.flatnonzero(rank == best)
            # Of overlapping pairs (one letter repeated) every other one merges.
            run = np.flatnonzero(np.append(True, np.diff(at) > 1))
            place = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
            at = at[place % 2 == 0]
            # What each merge puts beside itself, given the merges to its left.
            after = symbol.copy()
            after[at] = made[at]
            before_at = at - 1
            joined = np.zeros(len(at), bool)
            joined[1:] = at[1:] - at[:-1] == 2
            before_at[joined] -= 1
            left, _ = self.join(after[before_at], made[at])
            next_at = np.minimum(at + 2, len(symbol) - 1)
            right, _ = self.join(made[at], symbol[next_at])
            stops = (left <= best[at]) & (at > 0) & (word[before_at] == word[at])
            stops |= (right <= best[at]) & (at + 2 < len(symbol)) & (word[next_at] == word[at])
            # A word merges up to its first stop.
            count = np.cumsum(stops) - stops
            head = np.append(True, word[at[1:]] != word[at[:-1]])
            groups = np.flatnonzero(head)
            at = at[count == np.repeat(count[groups], np.diff(np.append(groups, len(at))))]
            symbol[at] = made[at]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            changed = (np.cumsum(keep) - 1)[at]
            changed = np.concatenate([changed, np.maximum(changed - 1, 0)])
            symbol, word, rank, made = symbol[keep], word[keep], rank[keep], made[keep]
            rank[changed], made[changed] = self._next_pairs(symbol, word, changed)
        if not done:
            return symbol, word
        symbol, word = (np.concatenate(column) for column in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbol[order], word[order]

    def merge_long(self, symbol: np.ndarray) -> np.ndarray:
        """The same merges for one very long word, the best pair taken from a heap each time."""
        held, last = symbol.tolist(), len(symbol)
        left, right = list(range(-1, last - 1)), list(range(1, last + 1))
        rank, made = self.join(symbol[:-1], symbol[1:])
        heap = [(r, i, held[i], held[i + 1], m) for i, (r, m) in enumerate(zip(rank.tolist(), made.tolist())) if r < NEVER]
        heapq.heapify(heap)
        while heap:
            _, i, a, b, piece = heapq.heappop(heap)
            j = right[i]
            if held[i] != a or j >= last or held[j] != b:
                continue
            held[i], held[j], right[i] = piece, -1, right[j]
            if right[i] < last:
                left[right[i]] = i
            for x, y in ((left[i], i), (i, right[i])):
                if x >= 0 and y < last:
                    (r,), (m,) = self.join(np.array([held[x]]), np.array([held[y]]))
                    if r < NEVER:
                        heapq.heappush(heap, (int(r), x, held[x], held[y], int(m)))
        return np.array([s for s in held if s >= 0], np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all texts (without begin and end ids) and the number of ids of each."""
        texts = [self.library.normalize(t) for t in texts]
        code = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        if not len(code):
            return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
        ends = np.cumsum([len(t) for t in texts])
        kind = self.kind_of[code]
        cut = np.ones(len(code), bool)
        cut[1:] = ~self.touch[kind[:-1], kind[1:]]
        cut[ends[ends < len(code)]] = True
        starts = np.flatnonzero(cut)
        offsets = pa.py_buffer(np.append(starts, len(code)) * 4)
        found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, offsets, pa.py_buffer(code)]).dictionary_encode()
        index = found.indices.to_numpy()
        ids_of = self._ids_of_words(found.dictionary)
        held = np.array([len(i) for i in ids_of], np.int64) // 4
        begin = np.cumsum(held) - held
        ids = np.frombuffer(b"".join(ids_of), "<u4")[flat_ranges(begin[index], held[index])]
        total = np.append(0, np.cumsum(held[index]))
        at = total[np.searchsorted(starts, ends)]
        return ids.astype(np.int64), np.diff(np.append(0, at))

    def _ids_of_words(self, words: pa.LargeBinaryArray) -> list[bytes]:
        """The ids of distinct words (given in UTF-32); words of earlier batches are remembered up to a bound."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        words = words.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in words if w not in self.known]
        if new:
            size = np.array([len(w) for w in new], np.int64) // 4
            symbol = self.symbol_of[np.frombuffer(b"".join(new), np.uint32)]
            word = np.repeat(np.arange(len(new)), size)
            long = size > ROUND_SYMBOLS
            parts = [(self.merge_long(symbol[word == w]), w) for w in np.flatnonzero(long)]
            parts = [self.merge_words(symbol[~long[word]], word[~long[word]]), *[(s, np.full(len(s), w)) for s, w in parts]]
            symbol, word = (np.concatenate(column) for column in zip(*parts))
            order = np.argsort(word, kind="stable")
            symbol, word = self._with_bytes(symbol[order], word[order])
            raw, ends = symbol.astype("<u4").tobytes(), np.cumsum(4 * np.bincount(word, minlength=len(new))).tolist()
            self.known.update(zip(new, (raw[a:b] for a, b in zip([0, *ends], ends))))
        return [self.known[w] for w in words]

    def _with_bytes(self, symbol: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the ids of their UTF-8 bytes."""
        unknown = np.flatnonzero(symbol >= self.size)
        if not len(unknown):
            return symbol, word
        raw = [chr(c).encode() for c in (symbol[unknown] - self.size).tolist()]
        width = np.ones(len(symbol), np.int64)
        width[unknown] = [len(r) for r in raw]
        out = np.repeat(symbol, width)
        out[np.repeat(symbol >= self.size, width)] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        return out, np.repeat(word, width)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """UTF-8 text of each run of ``counts`` ids; bytes that are no UTF-8 become U+FFFD."""
        size = self.surface_size[ids]
        data = self.surface[flat_ranges(self.surface_at[ids], size)].tobytes()
        ends = np.cumsum(counts)
        at = np.append(0, np.cumsum(size))
        out = []
        for start, end in zip((ends - counts).tolist(), ends.tolist()):
            visible = start + int((size[start:end] > 0).argmax()) if end > start else start
            # The first piece loses the space that encoding put before the text.
            skip = int(end > start and self.spaced[ids[visible]])
            out.append(data[at[start] + skip:at[end]].decode(errors="replace").encode())
        return out


_coders: dict[int, PieceCoder] = {}


def _coder(model: bytes) -> PieceCoder:
    """The tables of this Python worker, kept between its tasks."""
    key = zlib.crc32(model)
    if key not in _coders:
        _coders[key] = PieceCoder(model)
    return _coders[key]


def encode_documents(docs: DataFrame, model_file: str, with_ids: bool = True) -> DataFrame:
    """Encode whole texts with begin and end ids and decode the ids again.

    Returns doc_id, n_tokens, ids_sha256 (ids as little-endian unsigned 32-bit integers),
    decoded_sha256 and, ``with_ids``, the ids and the decoded text.  The model file is
    read here and travels with the tasks.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model)
        begin, end = coder.library.bos_id(), coder.library.eos_id()
        for batch in batches:
            for part in text_slices(batch, 2_000_000):
                ids, counts = coder.encode([t or "" for t in part.column("text").to_pylist()])
                ends = np.cumsum(counts)
                edges = np.column_stack([ends - counts, ends]).ravel()
                ids, counts = np.insert(ids, edges, np.tile([begin, end], len(ends))), counts + 2
                decoded = coder.decode(ids, counts)
                raw, at = ids.astype("<u4").tobytes(), np.append(0, np.cumsum(counts)).tolist()
                digests = [hashlib.sha256(raw[4 * a:4 * b]).hexdigest() for a, b in zip(at, at[1:])]
                columns = [part.column("doc_id"), pa.array(counts), pa.array(digests),
                           pa.array([hashlib.sha256(t).hexdigest() for t in decoded])]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if with_ids:
                    columns += [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids.astype(np.int32))),
                                pa.array(decoded).cast(pa.string())]
                    names += ["ids", "decoded"]
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(run, schema + ", ids array<int>, decoded string" * with_ids)


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ids and digests of the ids and of the decoded text of every document."""
    return encode_documents(documents(spark, data_dir), piece_model(), with_ids=False)
