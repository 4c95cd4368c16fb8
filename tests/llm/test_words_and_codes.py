"""Spelling variants, vector codes and piece encoding against brute force and the library."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from weekcast.llm import codebooks, pieces, spelling

SCHEMA = "doc_id long, text string, word int, ids int, n int, block string"


def documents_of(spark, texts, ids=None):
    rows = [(i if ids is None else ids[i], t, 1, 2, 3, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


# --- spelling variants ---------------------------------------------------------------------

def made_up_prose():
    """Made-up words of a few stems with many repeats, misspellings and accents."""
    pick = random.Random(5)
    stems = ["".join(pick.choice("abcdeiorst") for _ in range(k)) for k in (6, 7, 7, 8, 8, 9, 10, 12)] + ["ÉCOLESß", "aaaaaaaa"]
    out = []
    for _ in range(120):
        words = []
        for _ in range(60):
            w = pick.choices(stems, [200, 90, 50, 30, 20, 10, 9, 8, 8, 7])[0]
            if pick.random() < 0.15:
                k = pick.randrange(len(w))
                w = pick.choice([w[:k] + w[k + 1:], w[:k] + pick.choice("aeé") + w[k:], w[:k] + pick.choice("xyz") + w[k + 1:]])
            words.append(pick.choice([w, w.title(), w + "1", w + "-" + w]))
        out.append(" ".join(words))
    chain = "planetary " * 400 + "planetarx " * 30 + "planetaxx " * 2
    return out + [chain, None, "", "short", "b" * 5000 + " " + "b" * 5000]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def grouped_by_hand(texts, ids):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    n = Counter()
    for i, text in zip(ids, texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(lower)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            if h % 31 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            n[run] += len(run) >= 7
    n = {w: c for w, c in n.items() if c >= 2}
    near = {w: [] for w in n}
    for a, b in combinations(n, 2):
        if abs(len(a) - len(b)) <= 1 and len(a) < 100 and edits(a, b) == 1:
            near[a].append(b)
            near[b].append(a)
    form = {}
    for w in n:
        best = min(near[w], key=lambda o: (-n[o], o), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n[w], len(near[w]), n.get(form[w]))
    return out


def test_variants_match_all_pairs(spark, monkeypatch):
    texts = made_up_prose()
    ids = [None if i == 7 else i // 2 for i in range(len(texts))]
    want = grouped_by_hand(texts, ids)
    assert sum(1 for w in want.values() if w[0]) > 20 and any(w[0] and w[0] != w[1] for w in want.values())
    monkeypatch.setattr(spelling, "TILE", 16)
    rows = spelling.group_variants(spelling.vocabulary(documents_of(spark, texts, ids))).collect()
    assert len(rows) == len(want) and {r.word: tuple(r)[1:] for r in rows} == want


def test_no_words(spark):
    assert spelling.group_variants(spelling.vocabulary(documents_of(spark, [None, "", "a b"]))).count() == 0
    assert spelling.group_variants(spelling.vocabulary(documents_of(spark, ["x"]).limit(0))).count() == 0


def test_blocks_survive_batch_edges():
    import pyarrow as pa
    blocks = [[1, 1, 2], [2, 2], [2, 3], [], [3], [4]]
    batches = [pa.RecordBatch.from_arrays([pa.array(b, pa.int64())], ["block"]) for b in blocks]
    assert [t.column("block").to_pylist() for t in spelling.whole_blocks(batches)] == [[1, 1], [2, 2, 2, 2], [3, 3], [4]]


# --- vector codes --------------------------------------------------------------------------

VECTORS = "vec_id long, embedding array<float>, label int, code int, entry int, parts string"


def vectors_of(spark, rows):
    return spark.createDataFrame([(*r, 1, 2, "x") for r in rows], VECTORS).repartition(4)


def made_up_vectors(n=300, width=32):
    pick = np.random.default_rng(3)
    rows = [(int(i), [float(np.float32(x)) for x in pick.normal(0, 0.2, width)], [0, 1, None][i % 3]) for i in pick.permutation(n)]
    same = rows[0][1]
    rows += [(n + i, same, 5) for i in range(150)]  # one vector repeated often
    rows += [rows[1], (900, None, 1), (901, [math.nan] * width, 1), (902, [math.inf] + same[1:], 1), (903, [None] + same[1:], 1)]
    return rows


def lloyd_by_hand(rows, parts=16, entries=64, rounds=2):
    kept = sorted((i, v, label) for i, v, label in ((r[0], r[1], r[2] if r[2] is not None else -1) for r in rows)
                  if v and all(x is not None and math.isfinite(x) for x in v))
    whole = [[math.floor(256 * x) for x in v] for _, v, _ in kept]
    width = len(whole[0]) // parts
    cut = [[v[k * width:(k + 1) * width] for v in whole] for k in range(parts)]
    books = [[list(p) for p in own[:entries]] for own in cut]

    def assign(own, book):
        return [min((sum((a - b) ** 2 for a, b in zip(p, e)), i) for i, e in enumerate(book)) for p in own]

    for _ in range(rounds):
        for own, book in zip(cut, books):
            at = assign(own, book)
            for e in range(len(book)):
                members = [p for p, (_, i) in zip(own, at) if i == e]
                if members:
                    book[e] = [sum(c) // len(members) for c in zip(*members)]
    found = [assign(own, book) for own, book in zip(cut, books)]
    out = [(i, "".join(f"{f[r][1]:02x}" for f in found), sum(f[r][0] for f in found), label) for r, (i, _, label) in enumerate(kept)]
    return out, hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()


def test_codes_match_plain_rounds(spark, tmp_path, monkeypatch):
    rows = made_up_vectors()
    want, digest = lloyd_by_hand(rows)
    monkeypatch.setattr(codebooks, "RESIDENTS", 100)
    vectors_of(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = codebooks.compressed_vectors(spark, str(tmp_path)).collect()
    by_label = Counter()
    for _, _, error, label in want:
        by_label[label] += error
    assert sorted((r.vec_id, r.code, r.error, r.label_error) for r in got) == sorted((i, c, e, by_label[la]) for i, c, e, la in want)
    assert {r.codebooks_sha256 for r in got} == {digest}


def test_more_rounds_and_few_vectors(spark):
    rows = made_up_vectors()[:20]
    codes, books = codebooks.compress(vectors_of(spark, rows))
    assert books.shape == (16, 20, 2) and codes.agg({"error": "sum"}).first()[0] == 0
    many = codebooks.usable(vectors_of(spark, made_up_vectors()))
    errors = [codebooks.encode(many, codebooks.fit_codebooks(many, rounds=r)).agg({"error": "sum"}).first()[0] for r in (1, 4)]
    assert errors[1] < errors[0]


def test_vectors_that_are_missing_or_uneven(spark):
    assert codebooks.compress(vectors_of(spark, [(1, None, 1)]))[0].count() == 0
    with pytest.raises(ValueError):
        codebooks.compress(vectors_of(spark, [(1, [0.5] * 16, 1), (2, [0.5] * 32, 1)]))


def test_nearest_is_exact_for_large_numbers():
    parts = np.array([[1 << 28, 3], [0, 0]])
    at, error = codebooks.nearest(parts, np.array([[(1 << 28) + 2, 3], [(1 << 28) - 1, 3], [-1, 0], [1, 0]]))
    assert at.tolist() == [1, 2] and error.tolist() == [1, 1]


# --- sentence pieces -----------------------------------------------------------------------

@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=pieces.piece_model())


def awkward_texts():
    pick = random.Random(1)
    syllables = ["th", "in", "g", "e", "r", "a", "n", " ", "  ", "1", "é", "ing", "s", "t", "\n", "ß", "ق", "中", "(", "▁", "<s>"]
    return [None, "", " ", "  a b ", "a\n\nb\t", "ﬁ ½ é", "a▁b", "\x00a", "<s> </s> <0x41>", "😀 x😀😀", " " * 300, "a" * 99 + " aaaa",
            "x" * 6000, "".join(pick.choice("abcdeing thr") for _ in range(20000)),
            "".join(pick.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(9000)),
            *["".join(pick.choices(syllables, k=pick.randrange(40))) for _ in range(3000)]]


def test_pieces_equal_the_library(spark, library):
    texts = awkward_texts()
    rows = pieces.encode_documents(documents_of(spark, texts), pieces.piece_model()).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert r.ids == want and r.n_tokens == len(want) and r.decoded == library.decode(want)
        assert r.ids_sha256 == hashlib.sha256(np.array(want, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(r.decoded.encode()).hexdigest()


def test_pieces_of_no_rows_and_repeated_rows(spark):
    docs = documents_of(spark, ["one text", "one text"], [4, None])
    assert pieces.encode_documents(docs.limit(0), pieces.piece_model()).count() == 0
    rows = pieces.encode_documents(docs.union(docs), pieces.piece_model(), with_ids=False).collect()
    assert len(rows) == 4 and len({r.ids_sha256 for r in rows}) == 1
