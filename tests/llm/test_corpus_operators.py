"""The corpus operators against brute-force versions, on small made-up texts with odd rows."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from weekcast.llm import domain_scoring, exact_dedup, language, minhash, mixing, packing, sketches, substrings
from weekcast.llm import url_reputation
from weekcast.llm.revisits import read_records, resolve

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest int, kept int, size int, part int"


def texts():
    """Made-up documents: copies, near copies, shared passages, nulls, empty and very long ones."""
    pick = random.Random(3)

    def word():
        return pick.choice("abcdefgh") + pick.choice("aeiou") + str(pick.randrange(60))

    base = [word() for _ in range(130)]
    near = base.copy()
    near[60] = "Changed"
    passage = [word() for _ in range(70)]
    out = [" ".join(base), " ".join(near), "\n".join(base), " ".join(base[:90]), None, "", "  ", "12 34", "Word", "word"]
    out += [" ".join([word() for _ in range(20)] + passage + [word() for _ in range(k)]) for k in (0, 7, 31, 40)]
    out += [" ".join(word() for _ in range(9000)), "Ein été J̌ ΣΣ, it's 2048!", "An <|EndOfText|> and <|endoftext|> inside"]
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", None, "de"][i % 3], [None, "b", "a"][i % 3], None, 1, 2, 3, 4) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def repeated(spark, docs):
    """The documents with one row repeated as a whole and one row without an id."""
    return docs.union(docs.where("doc_id = 0")).union(docs.where("doc_id = 13").selectExpr(
        "cast(null as long)", *[c for c in docs.columns if c != "doc_id"]))


OPERATORS = {
    "exact": lambda d: exact_dedup.deduplicate(d, exact_dedup.new_index(d.sparkSession)),
    "unique": lambda d: exact_dedup.without_copies(d, exact_dedup.new_index(d.sparkSession)),
    "mix": mixing.mix,
    "mixed": mixing.mixed_documents,
    "near": minhash.near_duplicates,
    "pack": packing.pack_documents,
    "language": lambda d: language.identify(d, language.fit(d)),
    "known": language.in_known_language,
    "passages": substrings.without_repeats,
    "sketch": sketches.compare_with_edits,
    "scoring": lambda d: domain_scoring.score(d, d.select("doc_id")),
}
WHOLE = {"exact", "mix", "near", "language", "passages", "sketch", "scoring"}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_and_repeated_rows(spark, docs, repeated, name):
    assert OPERATORS[name](docs.limit(0)).count() == 0
    n = OPERATORS[name](repeated).count()
    assert n == repeated.count() if name in WHOLE else n > 0


def test_exact_copies_and_a_second_batch(spark, docs, repeated):
    index = exact_dedup.new_index(spark)
    rows = {r.doc_id: r for r in exact_dedup.deduplicate(docs, index).collect()}
    groups = {}
    for i, t in enumerate(texts()):
        groups.setdefault("".join((t or "").split()), []).append((-len(t or ""), i))
    for same, members in groups.items():
        for _, i in members:
            assert rows[i].keep_id == min(members)[1] and rows[i].group_size == len(members)
            assert rows[i].text_sha256 == hashlib.sha256(same.encode()).hexdigest()
    assert not exact_dedup.deduplicate(docs, index).where("kept").count()
    # A batch that is run again under its name decides as before; the same texts in another batch are copies.
    index = exact_dedup.new_index(spark)
    first, again = (sorted(map(tuple, exact_dedup.deduplicate(docs, index, "monday").collect()), key=str) for _ in range(2))
    assert first == again and spark.table(index).count() == len(groups)
    assert exact_dedup.without_copies(docs, index, "monday").count() == len(groups)
    assert not exact_dedup.without_copies(docs, index, "tuesday").count()
    assert exact_dedup.without_copies(repeated, exact_dedup.new_index(spark)).count() == len(groups)


def test_mix_meets_targets(docs):
    rows = mixing.mix(docs).collect()
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
    by_source = {}
    for r in rows:
        by_source.setdefault(r.source_size, [r.target, 0])[1] += r.taken
    assert abs(sum(t for t, _ in by_source.values()) - 1.5 * sum(r["size"] for r in rows)) < 1e-6
    assert all(abs(taken - target) <= mixing.BLOCK_WORDS for target, taken in by_source.values())
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix(docs.repartition(5)).collect()))


def test_blocks_go_to_the_highest_quotients(spark):
    rng = random.Random(3)
    rows = []
    for group in range(12):
        claims = [rng.choice([0.0, rng.random(), 40 * rng.random(), 5000 * rng.random(), 7.5]) for _ in range(1 + 3 * group)]
        rows += [(group, i, c, 10 ** 6, int(sum(claims) + 0.5)) for i, c in enumerate(claims)]
    # Parties that may win no more than they claim: the rest goes to the others.
    rows += [(99, i, c, int(c) + (i > 2), 1015) for i, c in enumerate([1000.0, 2.0, 10.0, 1.4, 1.2, 0.4])]
    parties = spark.createDataFrame(rows, "g int, i int, claim double, most long, total long")
    got = {(r.g, r.i): r.quota for r in mixing.apportion(parties, ["g"], ["i"]).collect()}
    for group in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == group]
        won = [0] * len(own)
        for _ in range(own[0][4]):
            best = max((i for i, r in enumerate(own) if won[i] < r[3]), key=lambda i: (own[i][2] / (2 * won[i] + 1), -i))
            won[best] += own[best][2] > 0
        assert won == [got[group, i] for i in range(len(own))] and sum(won) == own[0][4]


def test_mix_cuts_shards_by_quota(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 200)
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), " ".join("w" * rng.randint(0, 60))) for i in range(600)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    sizes = {i: len(t.split()) for i, _, t in rows}
    assert all(r["size"] == sizes[r.doc_id] and 0 <= r.taken <= 2 * r["size"] for r in got) and len(got) == 600
    # Water filling by hand: sources in order weigh 5, 2, 1 and 5; full ones leave the rest to the others.
    held = {s: sum(sizes[i] for i, x, _ in rows if x == s) for s in ("a", "b", "c", None)}
    weight, full = dict(zip(held, (5, 2, 1, 5))), set()
    while True:
        left = 1.5 * sum(held.values()) - sum(2 * held[s] for s in full)
        level = left / sum(w for s, w in weight.items() if s not in full)
        over = {s for s in held if s not in full and weight[s] * level > 2 * held[s]}
        if not over:
            break
        full |= over
    for source, words in held.items():
        own = [r for r in got if rows[r.doc_id][1] == source]
        target = 2 * words if source in full else weight[source] * level
        assert abs(own[0].target - target) < 1e-6
        assert abs(sum(r.taken for r in own) - target) <= 0.02 * words + 2 * mixing.BLOCK_WORDS


def all_pairs(found):
    """Size of every shingle set and the smallest linked document, by comparing all pairs."""
    sets, label = {}, {}
    for i, t in enumerate(found):
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
        label[i] = i
    for _ in sets:
        before = dict(label)
        for a, b in product(sets, sets):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                label[a] = min(label[a], label[b])
        if label == before:
            break
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_duplicates_match_all_pairs(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(docs).collect()}
    assert got == all_pairs(texts())


def test_large_groups_of_near_duplicates_fill_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 4)
    pick = random.Random(8)
    base = [f"w{pick.randrange(900)}" for _ in range(150)]
    made = []
    for k in range(40):  # made-up texts that drift away from the first, so that not all pairs are linked
        base = base[:(7 * k) % 150] + [f"new{k}"] + base[(7 * k) % 150 + 1:]
        made.append(" ".join(base))
    frame = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(frame).collect()}
    assert got == all_pairs(made)


def test_cover_has_every_difference():
    found = {(a - b) % substrings.PERIOD for a, b in product(substrings.COVER, repeat=2)}
    assert found == set(range(substrings.PERIOD))


def test_repeated_passages_match_all_windows(docs):
    seen, want = set(), {}
    for i, t in enumerate(texts()):
        w = (t or "").split()
        own = [tuple(w[k:k + 50]) for k in range(len(w) - 49)]
        gone = {j for k, x in enumerate(own) if x in seen for j in range(k, k + 50)}
        seen.update(own)
        want[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substrings.without_repeats(docs).collect()}
    assert got == want and any(n for _, n, _ in want.values())


def test_packed_sequences_restore_every_document(docs):
    file = packing.word_tokenizer()
    packed = packing.pack(packing.stored(packing.token_pieces(docs, file, with_ids=True), "pieces")).cache()
    ids = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    own = {}
    for r in packed.orderBy("doc_id", "piece").collect():
        piece = ids[r.sequence_id][r.offset:r.offset + r.length]
        assert zlib.crc32(np.array(piece, "<u4").tobytes()) == r.ids_crc32 and r.start == len(own.get(r.doc_id, []))
        own[r.doc_id] = own.get(r.doc_id, []) + piece
    plain = Tokenizer.from_file(file)
    assert own == {i: plain.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts())}
    assert max(map(len, ids.values())) <= packing.SEQUENCE_TOKENS


def test_best_fit_keeps_every_capacity():
    lengths = np.random.default_rng(1).integers(1, 100, 400)
    bins, _ = packing.best_fit(lengths, 100, 5, 4000.0 + 100 ** 2)
    for b in set(bins):
        own = lengths[bins == b]
        assert own.sum() <= 100 and len(own) <= 5 and (own ** 2).sum() <= 14000


def test_languages_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = {r.doc_id: r.lang for r in language.documents(spark, folder).select("doc_id", "lang").collect()}
    rows = language.predicted_languages(spark, folder).where("held_out").collect()
    assert np.mean([truth[r.doc_id] == r.lang_pred for r in rows]) > 0.97


def test_scores_use_every_word_and_pair(spark, docs, monkeypatch):
    monkeypatch.setattr(domain_scoring, "CHUNK_BYTES", 20_000)
    found = {i: re.findall(rb"[^\x20\x09-\x0d]+", (t or "").encode().lower()) for i, t in enumerate(texts())}
    wanted = {0, 10, 11}
    losses = {i: [] for i in found}
    vocabulary = len({w for own in found.values() for w in own})
    assert vocabulary > 1500
    for members in (wanted, set(found)):
        for i, w in found.items():
            others = members - {i}
            own = [x for k in others for x in found[k]]
            pairs = [pair for k in others for pair in zip([None, *found[k]], found[k])]
            word, first, pair = Counter(own), Counter(a for a, _ in pairs), Counter(pairs)
            total = 0.0
            for a, b in zip([None, *w], w):
                share = 0.7 if first[a] else 0.0
                total -= math.log(share * pair[a, b] / max(first[a], 1)
                                  + (1 - share) * (word[b] + 1) / (len(own) + vocabulary))
            losses[i].append(total / len(w) if w else None)
    ids = spark.createDataFrame([(i,) for i in wanted], "doc_id int")
    for r in domain_scoring.score(docs, ids).collect():
        assert r.n_words == len(found[r.doc_id])
        assert [r.target_loss, r.background_loss] == (pytest.approx(losses[r.doc_id]) if r.n_words else [None, None])


def test_targets_score_like_other_good_documents(spark):
    # Made-up texts of two styles; half of the first style is the target.
    pick = random.Random(4)
    style = [[f"{s}{i}" for i in range(400)] for s in "ab"]
    made = [" ".join(pick.choices(style[i % 2], k=60)) for i in range(400)]
    frame = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    rows = domain_scoring.score(frame, frame.where("doc_id % 4 = 0").select("doc_id")).collect()
    inside, outside, other = (np.mean([r.score for r in rows if keep(r.doc_id)]) for keep in (
        lambda i: i % 4 == 0, lambda i: i % 4 == 2, lambda i: i % 2 == 1))
    assert abs(inside - outside) < 0.15 * (other - outside)


def test_numbers_are_no_letters(spark, docs):
    rows = spark.createDataFrame([(1, "½ ² ①"), (2, "der")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language.identify(rows, language.fit(docs)).collect()}
    assert got[1] == "und" and got[2] != "und"


def test_texts_in_other_languages_go(spark):
    docs = language.documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).select("doc_id", "text", "lang")
    other = ["Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
             "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
             "Все люди рождаются свободными и равными в своем достоинстве и правах."]
    more = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(other)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in language.in_known_language(docs.union(more)).select("doc_id").collect()}
    legible = {r.doc_id for r in docs.where(r"text RLIKE '\\p{L}'").select("doc_id").collect()}
    assert kept == legible


def test_likeness_follows_containment():
    import pyarrow as pa
    words = [f"w{i}" for i in range(6000)]
    whole, part, other = sketches.sketch(pa.array([" ".join(words), " ".join(words[:600]), "x y z q r s t"]))
    assert sketches.likeness(whole, part) == 1 and sketches.likeness(whole, other) == 0


def test_merged_fingerprint_is_that_of_both_texts(spark):
    import pyarrow as pa
    texts = ["", "a", "b c", "one two three four five six", " ".join(f"w{i}" for i in range(300)), " ".join(f"w{i}" for i in range(200, 900))]
    own = sketches.sketch(pa.array(texts))
    pairs = [(i, j) for i in range(len(texts)) for j in range(len(texts))]
    shingles = [sketches.windows(sketches.words(pa.array([t])), 5, short=True)[0] for t in texts]
    rows = spark.createDataFrame([(i, j, sketches.fingerprint(own[i]), sketches.fingerprint(own[j])) for i, j in pairs], "i int, j int, a string, b string")
    shift = 64 - 48 - sketches.SCALE_BITS
    for r in rows.select("i", "j", sketches.merged_fingerprint("a", "b").alias("m")).collect():
        both = sorted({int(h) >> shift for h in [*shingles[r.i], *shingles[r.j]]})
        assert [int(h) for h in sketches.read_fingerprint(r.m)] == ([h for h in both if h < 1 << 48] or both[:1])


def test_url_rules(spark):
    urls = ["http://WWW.example.com/en/1", "https://a.example.com/en/x?y", "http://b.com/fr/", "http://x.net/es/#a",
            "http://x.org/en/", "nowhere", None, "http://b.com"]
    rows = url_reputation.judge(spark.createDataFrame(
        [(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, unwanted boolean"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows.collect()}
    assert got[0] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[1] == ("a.example.com", "/en/x", "example.com/en/", "block")
    assert got[2][2:] == ("com/", "allow") and got[3][2:] == ("net/es/", "block")
    assert got[5][:3] == got[6][:3] == ("", "", None) and got[7] == ("b.com", "", None, "allow")


def test_reputation_decides_where_no_rule_does(spark):
    pages = [(f"http://bad.example.co.uk/{i}", i != 3) for i in range(12)]  # made-up labels
    pages += [(f"http://good{k}.example{k}.org/{i}", i == k == 1) for k in range(6) for i in range(10)]
    pages += [("http://new.example.org/1", None), ("http://once.example9.org/1", True), ("http://bad.example.com/1", True), (None, None)]
    rows = [(i, u, bad, "x", 1) for i, (u, bad) in enumerate(pages)]
    frame = spark.createDataFrame(rows, "page_id long, url string, unwanted boolean, host string, seen int")
    got = url_reputation.judge(frame.union(frame)).collect()
    assert len(got) == 2 * len(rows) and {r.host for r in got if r.verdict == "block"} == {"bad.example.co.uk"}
    assert url_reputation.judge(frame.limit(0)).count() == 0


def test_revisits(spark):
    def record(kind, name, time, headers, body="", url="http://A.com:80/x#top"):
        return (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\nWARC-Target-URI: {url}\r\n"
                f"WARC-Date: 2024-01-{time:02}T00:00:00Z\r\n\r\nHTTP/1.1 {200 if body else 304} x\r\n{headers}\r\n\r\n{body}",)
    rows = [record("response", "a", 2, "ETag: 1\r\nAge: 5\r\nContent-Length: 3", "old"),
            record("response", "b", 4, "ETag: 2\r\nAge: 5\r\nContent-Length: 3", "new"),
            record("revisit", "early", 1, "ETag: 1"), record("revisit", "c", 3, "etag: 1\r\nAge: 9\r\nContent-Length: 0"),
            record("revisit", "d", 5, "ETag: 1"), record("revisit", "e", 6, "X: 1", url="http://a.com/x"), (None,)]
    got = {r.record_id: r for r in resolve(read_records(spark.createDataFrame(rows, "record string"))).collect()}
    assert [got[k].outcome for k in ("early", "c", "d", "e")] == ["missing", "resolved", "changed", "resolved"]
    assert got["c"].refers_to == "a" and got["c"].headers == {"etag": "1", "age": "9", "content-length": "3"}
    assert got["e"].refers_to == "b" and got["e"].body == "new" and len(got) == 7
    assert [got[k].body for k in ("a", "b", "c", "d", "early")] == ["old", "new", "old", None, None]
    later = [record("response", "f", 7, "ETag: W/\"3\"", "fine"), record("response", "g", 8, "ETag: 4", "busy"),
             record("revisit", "h", 9, "ETag: \"3\"")]
    later[1] = (later[1][0].replace("HTTP/1.1 200", "HTTP/1.1 503"),)
    last = {r.record_id: r for r in resolve(read_records(spark.createDataFrame(later, "record string"))).collect()}
    assert last["h"].outcome == "resolved" and last["h"].body == "fine" and last["g"].body == "busy"
    twice = resolve(read_records(spark.createDataFrame(rows + rows, "record string")))
    assert twice.count() == 14 and twice.where("body = 'old'").count() == 4
