"""N-gram tables, importance resampling, source divergence and sharding against plain Python versions.

All texts are made up for these tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from stratum.llm import divergence, resampling, shards
from stratum.llm.grams import LETTERS, LETTERS_AND_DIGITS, Grams, intern, parts, same_bytes

PIECES = ["one", "Two", "tHree3", "é€", "x" * 40, "y" * 31, "a b", ", ", " ", ".", "\n", "-", "ZZ top", "four5"]
SCHEMA = "doc_id long, text string, lang string, source string, row string, score string, size string, number string"


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _texts(n, seed=3):
    chance = random.Random(seed)
    return ["".join(chance.choice(PIECES) for _ in range(chance.randrange(60))) for _ in range(n)] + [None, "", " .\n"]


def _docs(spark, n=150):
    chance = random.Random(4)
    texts = _texts(n)
    rows = [(i, text, chance.choice(["en", "fr", None]), chance.choice(["a", "b", "c", None]), "x", "y", "z", "n") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], rows[5], (None, *rows[6][1:])], SCHEMA)


@pytest.mark.parametrize("most", [1, 3])
def test_grams_are_cut_hashed_and_interned(most):
    texts = _texts(200)
    found = [[] for _ in texts]
    for row, letters, row_starts in parts(pa.array(texts)):
        grams = Grams(letters, row_starts, LETTERS_AND_DIGITS, 1, most)
        distinct, which = intern(grams)
        assert len({grams.text(at) for at in distinct}) == len(distinct)
        for at, (value, text_row) in enumerate(zip(grams.hashes(7), grams.rows, strict=True)):
            assert int(value) == xxhash.xxh64_intdigest(grams.text(at), 7)
            assert grams.text(at) == grams.text(distinct[which[at]])
            found[row + text_row].append(grams.text(at).decode())
    for text, grams in zip(texts, found, strict=True):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
        assert grams == [" ".join(words[i : i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]


def test_grams_of_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr(Grams, "hashes", lambda self, seed=0: np.zeros(len(self.sizes), np.uint64))
    _, letters, row_starts = next(parts(pa.array(["one two one three two"])))
    grams = Grams(letters, row_starts, LETTERS)
    distinct, which = intern(grams)
    assert [grams.text(distinct[k]) for k in which] == [b"one", b"two", b"one", b"three", b"two"]


def test_resampling_draws_the_highest_scores(spark):
    docs = _docs(spark)
    target = spark.createDataFrame([("one two one", 1), (None, 2)], "text string, doc_id int")
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
    bucket = lambda word: zlib.crc32(word.encode()) % 10_000
    rows = docs.collect()
    source, wanted = Counter(bucket(w) for r in rows for w in words(r.text)), Counter(map(bucket, words("one two one")))
    of_source, of_target = sum(source.values()) + 10_000, 3 + 10_000
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * of_source / ((source[b] + 1) * of_target))) for b in source}
    scored = []
    for r in rows:
        h = int(hashlib.sha256(f"5:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(w)] for w in words(r.text))
        scored.append((r.doc_id, len(words(r.text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / (1 << 32))))))
    enough = sorted((s for s in scored if s[1] >= 10), key=lambda s: (-s[3], s[0] is None, s[0]))
    drawn = [(*s, k + 1) for k, s in enumerate(enough[: len(enough) * 30 // 100])]
    found = resampling.importance(docs, target, percent=30, least_words=10, seed=5).drop("row").collect()
    assert sorted(map(str, (tuple(f)[:4] for f in found))) == sorted(map(str, scored))
    assert sorted((tuple(f) for f in found if f.rank), key=lambda f: f[4]) == drawn
    chosen = resampling.resample(docs, target, percent=30, least_words=10, seed=5)
    assert chosen.columns == docs.columns and chosen.count() == len(drawn)
    assert resampling.importance(docs.limit(0), target).count() == 0


def test_divergence_of_sources(spark):
    docs = _docs(spark)
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for r in docs.collect():
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", _lower(r.text))
        held[r.lang or ""].update(set(words))
        counts[r.lang or "", r.source or ""].update(words)
    wanted = set()
    for lang, documents in held.items():
        terms = [t for t, n in documents.items() if n >= 30]

        def shares(count, terms=terms):
            total = sum(count[t] for t in terms)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(terms)) for t in terms}

        own = {source: shares(count) for (of, source), count in counts.items() if of == lang}
        everything = shares(sum((count for (of, _), count in counts.items() if of == lang), Counter()))
        for source, share in own.items():
            pairs = [(sum(abs(share[t] - other[t]) for t in terms), name) for name, other in own.items() if name != source]
            more = [(share[t] - everything[t], t) for t in terms if counts[lang, source][t] and share[t] > everything[t]]
            for part, found in (("pair", pairs), ("term", more)):
                found.sort(key=lambda f: (-f[0], f[1].encode()))
                wanted |= {(lang, source, part, item, value, k + 1) for k, (value, item) in enumerate(found) if part == "pair" or k < 2}
    assert {part for _, _, part, *_ in wanted} == {"pair", "term"}
    assert {tuple(r) for r in divergence.audit(docs, top=2).collect()} == wanted
    assert divergence.audit(docs.limit(0)).count() == 0


def test_divergence_without_terms_ranks_sources_by_name(spark):
    docs = spark.createDataFrame([("en", s, "word") for s in "cab"], "lang string, source string, text string")
    found = {(r.source, r["item"], r.value, r["rank"]) for r in divergence.audit(docs).collect()}
    assert found == {("a", "b", 0, 1), ("a", "c", 0, 2), ("b", "a", 0, 1), ("b", "c", 0, 2), ("c", "a", 0, 1), ("c", "b", 0, 2)}


def test_divergence_over_several_passes(spark, monkeypatch):
    docs = _docs(spark)
    once = sorted(map(str, divergence.audit(docs).collect()))
    monkeypatch.setattr(divergence, "SHARD_BYTES", 12)
    monkeypatch.setattr(divergence, "PASS_BYTES", 500)
    assert sorted(map(str, divergence.audit(docs).collect())) == once


def test_perfect_hash_numbers_every_key_once():
    hashes = np.concatenate([np.random.default_rng(1).integers(0, 1 << 63, 5000, np.uint64), np.full(3, 9, np.uint64)])
    order, tables = divergence.perfect_hash(hashes)
    assert sorted(order.tolist()) == list(range(len(hashes)))
    assert sorted(np.concatenate([t[t >= 0] for t in tables]).tolist()) == list(range(len(hashes)))


def test_same_bytes():
    text = np.frombuffer(b"abcdefghijabcdefghik" + bytes(8), np.uint8)
    places = np.array([0, 0]), np.array([10, 10]), np.array([9, 10])
    assert same_bytes(text, places[0], text, places[1], places[2]).tolist() == [True, False]


@pytest.mark.parametrize("part_bytes", [1 << 28, 2000])
def test_shards_have_equal_bytes_and_gapless_slots(spark, monkeypatch, part_bytes):
    from pyspark.sql import functions as F

    monkeypatch.setattr(shards, "PART_BYTES", part_bytes)
    chance = random.Random(5)
    # A third of the rows are one repeated row.
    rows = [(i, chance.randrange(1, 60), "s") for i in range(1000)] + [(1, 7, "s")] * 500 + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, shard string")
    found = shards.shard(docs, F.col("size"), [F.col("doc_id")], 8).collect()
    assert Counter((r.row.doc_id, r.row.size, r.row.shard) for r in found) == Counter(rows)
    slots, size = defaultdict(list), Counter()
    for r in found:
        slots[r.shard].append(r.slot)
        size[r.shard] += r.row["size"] or 0
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) - min(size[k] for k in range(8)) <= 120
    assert shards.shard(docs.limit(0), F.col("size"), [F.col("doc_id")]).count() == 0


def test_shards_are_written_with_whole_texts(spark, tmp_path):
    docs = _docs(spark)
    shards.write_shards(docs, f"{tmp_path}/shards", 3)
    stored = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(map(str, stored.select(*docs.columns).collect())) == sorted(map(str, docs.collect()))
    assert {r["shard"] for r in stored.select("shard").distinct().collect()} == {0, 1, 2}
