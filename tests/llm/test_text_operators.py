"""The text operators against plain Python versions of what they compute, on small made-up texts."""

import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from stratum.llm import (
    decontamination,
    language,
    main_text,
    near_duplicates,
    personal_data,
    quality_classifier,
    quality_rules,
    repeated_passages,
    secrets,
    source_mix,
)

# Words and fragments made up for these tests; the credentials and personal data are not real.
WORDS = "one two Three four, five #six | sev€n\tეight".split(" ")
PIECES = ["a@b.c", "_d@e.f", "é", "😀", "1.2.3.4", ".5.6", "999.1.1.1", " ", "-", "4111 1111 1111 1111", "+1 (555) 123-4567", "\n"]
PIECES += ["token=", "PassWord = '", "abcdef", "AKIA", "ABCDEFGH12345678", "0123456789abcdef01234567", "user: bob ", "pwd=hunter22 "]


def _texts(spark, pieces, joiner, most, rows=300, seed=1):
    chance = random.Random(seed)
    texts = [joiner.join(chance.choice(pieces) for _ in range(chance.randrange(most))) for _ in range(rows)]
    texts += [None, "", " \n\t", texts[5], texts[5]]
    # Columns named like the operators' own must not get in their way.
    data = [(i, text, "x", "y", "z") for i, text in enumerate(texts)]
    return spark.createDataFrame(data, "doc_id long, text string, row string, words string, size string")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_rule_measurements(spark):
    docs = _texts(spark, [*WORDS, "\n"], " ", 90)
    for got in quality_rules.rule_ledger(docs).collect():
        words = _words(got.row.text)
        windows = list(zip(words, words[1:], words[2:], strict=False))
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        assert (got.n_words, got.word_chars, got.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (got.failures & 1 == 1) == (len(words) < 50)
    assert quality_rules.keep_passing(docs).columns == docs.columns
    assert quality_rules.keep_passing(docs.limit(0)).count() == 0


def test_ablation_counts_documents_that_one_rule_rejects(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,)], "failures int")
    rows = {r.rule: (r.n_failed, r.n_failed_alone) for r in quality_rules.ablation(ledger, quality_rules.BASE).collect()}
    assert rows == {"too_few_words": (3, 2), "repeated_words": (1, 0)}


def test_secret_spans(spark):
    for got in secrets.find_secrets(_texts(spark, PIECES, "", 14)).collect():
        text = got.row.text or ""
        assert all(text[s.start : s.end] == s.match for s in [*got.strong, *got.linked])
        assert [s.start for s in got.strong if s.kind == "hex"] == [m.start() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]


def test_weak_parts_need_a_complement_in_their_block_of_lines(spark):
    # Made-up credentials.
    texts = ["user: bob pwd=hunter22", "user: bob\npwd=hunter22", "pwd=hunter22", "user: bob\n \r\npwd=hunter22"]
    texts += ["pwd=hunter22\n\n[db]\r\nhost: db.example\r\nport: 1\r\npwd=hunter33\r\n\r\nuser: eve"]
    found = {r.row.doc_id: [s.match for s in r.linked] for r in secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    pair = ["user: bob", "pwd=hunter22"]
    assert found == {0: pair, 1: pair, 2: [], 3: [], 4: ["host: db.example", "pwd=hunter33"]}


def test_personal_data_spans_and_redaction(spark):
    docs = _texts(spark, PIECES, "", 14)
    for got in personal_data.find_personal_data(docs).collect():
        text = got.row.text or ""
        emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert [(s.start, s.end) for s in got.fixed if s.kind == "email"] == emails
    # A made-up address.
    one = spark.createDataFrame([(1, "write to x@example.com now"), (2, None)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in personal_data.redact(one).collect()} == {1: "write to <email> now", 2: None}


def test_words_around_known_identifiers_find_unseen_ones(spark):
    # Made-up numbers: seven phones and one badge number follow the same words.
    texts = [f"reach me at +1 555 000 {i}000 today" for i in range(1, 8)] + ["reach me at QX-99817-22 today"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.row.doc_id: [s.match for s in r.discovered] for r in personal_data.find_personal_data(docs).collect()}
    assert found[7] == ["QX-99817-22"] and not any(found[i] for i in range(7))


def test_a_context_of_mixed_numbers_marks_none(spark):
    # Made-up numbers: six phones and four order numbers follow the same words.
    texts = [f"listed as +1 555 000 {i}000 there" for i in range(1, 7)] + [f"listed as 77{i}0041 there" for i in range(4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert not any(r.discovered for r in personal_data.find_personal_data(docs).collect())


def test_found_identifiers_lead_to_further_contexts(spark):
    # Made-up numbers: badges stand where phones do and after words of their own; one only there.
    badges = [f"QX-9981{i}" for i in range(8)]
    texts = [f"reach me at {who} today" for who in [*(f"+1 555 000 {i}" for i in range(1000, 1040)), *badges[:7]]]
    texts += [f"badge no. {badge} of {i}" for i, badge in enumerate(badges)] + [f"w{i} x{i} {880000 + i} y{i}" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [s.match for r in personal_data.find_personal_data(docs).collect() for s in r.discovered]
    assert sorted(found) == sorted([*badges, *badges[:7]])


def test_benchmark_words_hit(spark):
    docs = _texts(spark, ["a", "B", "é", "x1"], " ", 60)
    chance = random.Random(2)
    items = [(i, " ".join(chance.choice(["a", "b", "É", "x1"]) for _ in range(n))) for i, n in enumerate([0, 3, 6, 13, 14, 17] * 4)] + [(None, "a"), (90, None)]
    patterns = defaultdict(set)
    split = lambda text: [w.decode() for w in decontamination.words_of((text or "").encode())]
    for item, text in items:
        words = split(text)
        for i in range(max(1, len(words) - 12) if words and item is not None else 0):
            patterns[tuple(words[i : i + 13])].add(str(item))
    for got in decontamination.find_benchmark(docs, spark.createDataFrame(items, "item_id long, text string")).collect():
        words, hit, found = split(got.row.text), set(), set()
        for size in {len(p) for p in patterns}:
            for i in range(len(words) - size + 1):
                if ids := patterns.get(tuple(words[i : i + size])):
                    hit |= set(range(i, i + size))
                    found |= ids
        assert (got.n_words, got.n_hit, got["items"]) == (len(words), len(hit), sorted(found))


def test_mix_meets_targets(spark):
    chance = random.Random(3)
    queue = [(i, chance.choice(["a", "b", "c", None]), chance.choice([None, 0, 5, 50, 200])) for i in range(3000)]
    rows = source_mix.mix(spark.createDataFrame(queue, "doc_id long, source string, size long")).collect()
    taken, targets = Counter(), {r.source: r.target for r in rows}
    for r in rows:
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    assert all(abs(taken[source] - target) <= 400 for source, target in targets.items())
    assert source_mix.mix(spark.createDataFrame([], "doc_id long, source string, size long")).count() == 0


def test_documents_of_a_repeated_id_are_taken_as_the_mix_says(spark):
    rows = [(i % 2 or None, source, f"{source} {i} end") for source in "abc" for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    planned = source_mix.mix(docs.selectExpr("doc_id", "source", "3L as size")).where("epochs > 0")
    columns = ["doc_id", "source", "size", "target", "epochs", "taken"]
    taken = corpus_pipeline.mix_sources(spark, docs, "")
    assert Counter(taken.select(columns).collect()) == Counter(planned.select(columns).collect())
    assert taken.select("text").distinct().count() == taken.count() < len(rows)


@pytest.mark.parametrize("large_block", [64, 2])
def test_near_duplicate_groups(spark, monkeypatch, large_block):
    monkeypatch.setattr(near_duplicates, "LARGE_BLOCK", large_block)
    chance = random.Random(4)
    texts = []
    for _ in range(25):
        words = [str(chance.randrange(500)) for _ in range(chance.randrange(1, 80))]
        for _ in range(4):
            texts.append(" ".join(words))
            words[chance.randrange(len(words))] = str(chance.randrange(500))
    texts += [None, "", "a b", "A  B"]
    runs = [frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if (w := _words((t or "").lower())) else frozenset() for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if runs[a] and 100 * len(runs[a] & runs[b]) >= 80 * len(runs[a] | runs[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(runs[i]), group[i]) for i in range(len(texts))}


@pytest.mark.parametrize("large_anchor", [1 << 18, 0])
def test_suffix_array_and_repeated_passages(spark, monkeypatch, large_anchor):
    monkeypatch.setattr(repeated_passages, "LARGE_ANCHOR", large_anchor)
    chance = random.Random(5)
    for _ in range(100):
        text = bytes(chance.choice(b"ab\x00") for _ in range(chance.randrange(1, 60)))
        assert repeated_passages.suffix_array(text) == sorted(range(len(text)), key=lambda p: text[p:])
    filler = lambda n: "".join(chance.choice("abcdefgh é") for _ in range(n))
    shared, copy = filler(450), filler(700)
    texts = [filler(300) + shared + filler(90), shared + filler(500), copy, copy, filler(900), "x" * 900, None, "", shared[:399]]
    # A notice too short to be a repeat by itself, in surroundings that differ or go on alike for a while.
    notice, tail = filler(320), filler(200)
    texts += [filler(300) + notice + tail[:n] + filler(300) for n in (0, 0, 0, 60, 90, 117, 200)]
    raw = [(t or "").encode() for t in texts]
    starts = Counter(t[i : i + 400] for t in raw for i in range(len(t) - 399))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for got in repeated_passages.remove_repeats(docs).collect():
        text = raw[got.row.doc_id]
        covered = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            covered[i : i + 400] |= starts[text[i : i + 400]] > 1
        assert bytes(got.kept) == bytes(b for b, c in zip(text, covered, strict=True) if not c)


def test_repeated_passages_are_found_beside_frequent_ones(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "LARGE_ANCHOR", 4000)
    chance = random.Random(6)
    some = lambda letters, n: "".join(chance.choice(letters) for _ in range(n))
    # Notices too short to be repeats by themselves, which many texts share.
    texts = [some("abcdefgh", 300) + notice + some("abcdefgh", 300) for notice in [some("yz", 350) for _ in range(16)] for _ in range(20)]
    for _ in range(100):
        passage = some("qrstuvwx", 450)
        texts += [some("abcdefgh", 300) + passage + some("abcdefgh", 200), some("ijklmnop", 100) + passage + some("ijklmnop", 400)]
    # Tables between the steps get several files and count as large, as those of a large corpus do.
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "20k"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        got = {r.row.doc_id: bytes(r.kept).decode() for r in repeated_passages.remove_repeats(docs).collect()}
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert got == {i: re.sub("[q-x]+", "", text) for i, text in enumerate(texts)}


def test_strings_of_near_copies_are_compared_in_few_rows(spark):
    chance = random.Random(8)
    passage = bytes(chance.choice(b"abcdefgh ") for _ in range(700))
    # Each copy has one letter of its own, in a place of its own.
    contexts = [passage[:i] + b"%c" % chance.randrange(65, 91) + passage[i + 1 :] for i in [*range(300), *range(400, 700)]]
    anchor = int(repeated_passages._window_hashes(repeated_passages._sums(passage), 32).view(np.int64)[332])
    starts = Counter((i, c[i : i + 400]) for c in contexts for i in range(301))
    sizes = []

    def stored(rows):
        sizes.append(rows.cache().count())
        return rows

    rows = spark.createDataFrame([(anchor, i, bytearray(c)) for i, c in enumerate(contexts)], "anchor long, hash long, context binary")
    got = {r.hash: {i for part in r.repeats for i in range(part.first, part.last + 1)} for r in repeated_passages.repeats_by_hash(rows, stored).collect()}
    want = {k: {i for i in range(301) if starts[i, c[i : i + 400]] > 1} for k, c in enumerate(contexts)}
    assert got == {k: found for k, found in want.items() if found}
    assert sum(sizes) < 30 * len(contexts)


def test_phrases_are_the_longest_in_the_sample():
    start = language.automaton("abcabd")
    assert language.phrases("abcab", start) == 1
    assert language.phrases("abdabc", start) == 2
    assert language.detect("12 !", {"en": "abc"}) == {"lang": "und", "score": 0.0}
    assert language.detect("½ ² _ ٣", {"en": "abc"})["lang"] == "und"
    assert language.letters("Één² 3½ ЖУК_x") == "één жук x"
    assert language.detect("abcabc", {"xx": "zzzzzz", "yy": "abcabd"})["lang"] == "yy"


def test_letters_are_told_apart_by_character_in_little_time():
    every = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    lower = [c for c in every if c.lower() == c]
    assert [c for c in lower if language.letters(c)] == [c for c in lower if c.isalpha()]
    assert language.letters(" a𝟙𐄇b 𐐨 ½c ") == "a b 𐐨 c"
    begun = time.process_time()
    language.letters("some words and 12 numbers " * 40_000)
    assert time.process_time() - begun < 1


def test_classifier_separates_marked_texts():
    good, bad = [b"the cat sat on mat %d" % i for i in range(30)], [b"buy### now$$$ %d***" % i for i in range(30)]
    model = quality_classifier.fit([quality_classifier.indicators(t) for t in good + bad], [True] * 30 + [False] * 30)
    assert model.score(b"the dog sat") > 0.5 > model.score(b"cheap### pills$$$")
    assert 0 <= model.score(None) <= 1
    assert quality_classifier.fit([], []).score(b"") == 0.5


def test_main_text_without_furniture(spark):
    page = "<body><nav>Menu</nav><div class='ad'>Buy</div><article><h1>Title &amp; more</h1><p>One\n  two<br>three<p>Four</article><footer>End</footer>"
    notice = [(i, "http://h.example/", f"<div><p class='x'>Same words</p><p>Text {i}</p></div>") for i in range(10)]
    pages = spark.createDataFrame([(90, "u", page), (91, None, None), (92, "u", ""), *notice], "page_id long, url string, html string")
    got = {r.row.page_id: r.main_text for r in main_text.main_text(pages).collect()}
    assert got[90] == "Title & more\nOne two three\nFour"
    assert (got[91], got[92], got[3]) == ("", "", "Text 3")


def test_only_content_that_a_host_repeats_is_removed(spark):
    cells = "<table>" + "<tr><td>Same</td></tr>" * 9 + "</table>"
    # On one host: a notice on every page, and on one page an article's text; a page stored ten times is one.
    copies = [(i, "http://a.example/", f"<p>Notice</p><p>Page</p><i>{i}</i>") for i in range(60)]
    pages = [(100, "http://b.example/", cells), (101, "http://a.example/x", "<p>Notice</p><p>Unique</p>")]
    pages += [(i, "http://c.example/", "<p>One text</p>") for i in range(200, 210)]
    got = {r.row.page_id: r.main_text for r in main_text.main_text(spark.createDataFrame(copies + pages, "page_id long, url string, html string")).collect()}
    assert (got[100], got[101], got[205]) == ("\n".join(["Same"] * 9), "Unique", "One text")


def test_articles_keep_titles_and_repeated_headings(spark):
    article = "<article><header class='entry-header'><h1>Title {0}</h1></header><h2>Summary</h2><p>Text {0}</p><section id='related-work'><p>Work {0}</p></section>"
    article += "<div class='call'>Join us</div><div class='ad-slot'>Buy {0}</div><div class='comments'>Nice {0}</div></article>"
    rows = [(i, "http://h.example/", article.format(i), "r", "m") for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, row string, main_text string")
    for r in main_text.main_text(pages).collect():
        assert r.main_text == "Title {0}\nSummary\nText {0}\nWork {0}".format(r.row.page_id)
    assert main_text.main_text(pages.limit(0)).count() == 0


def test_importance_of_nodes_and_contents(spark):
    chance = random.Random(8)
    pages = [(chance.choice("ab"), sorted({(n, 10 * n + chance.randrange(1 + 4 * n), n == 2) for n in (0, 1, 1, 2, 2)})) for _ in range(50)]
    frame = spark.createDataFrame(pages, "host string, contents array<struct<node:bigint,content:bigint,inside:boolean>>")
    held, seen = Counter(), Counter()
    for host, contents in pages:
        held.update((host, node, content) for node, content, _ in contents)
        seen.update({(host, node) for node, _, _ in contents})
    own = {key: 1 - np.log(k) / np.log(seen[key[:2]] + main_text.UNSEEN_PAGES) for key, k in held.items()}
    rows = main_text.importance(frame).collect()
    assert len(rows) == len(own)
    for r in rows:
        others = [(held[key], value) for key, value in own.items() if key[:2] == (r.host, r.node)]
        assert r.importance == pytest.approx(own[r.host, r.node, r.content])
        assert r.node_importance == pytest.approx(sum(k * value for k, value in others) / sum(k for k, _ in others))


def test_one_row_of_each_group_is_kept_and_other_texts_of_its_id_stay(spark):
    text = lambda name, n=40: " ".join(f"{name}{k}" for k in range(n))
    rows = [(1, text("a")), (2, text("a", 39)), (2, text("b")), (2, text("c")), (2, text("c", 39)), (2, text("b")), (None, text("a")), (3, ""), (3, None)]
    kept = [(r.doc_id, (r.text or "")[:1]) for r in near_duplicates.keep_one_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(kept, key=str) == sorted([(1, "a"), (2, "b"), (2, "c"), (None, "a"), (3, ""), (3, "")], key=str)


def test_large_groups_of_near_copies_keep_every_link(spark):
    """Over a thousand variants of one text share their runs: chains of links join some, others stand alone."""
    chance = random.Random(11)
    base = [f"w{k}" for k in range(60)]
    texts = []
    for n in range(1300):
        words = list(base)
        for at in chance.sample(range(60), chance.choice([1, 1, 2, 3, 6])):
            words[at] = f"x{chance.randrange(400)}"
        texts.append((n, " ".join(words)))
    sets = [{tuple(text.split()[k : k + 5]) for k in range(56)} for _, text in texts]
    label = list(range(len(texts)))

    def root(n):
        while label[n] != n:
            n = label[n]
        return n

    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((root(a), root(b)))
                label[high] = low
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id int, text string"))
    assert {row.doc_id: row.component_id for row in found.collect()} == {n: root(n) for n in range(len(texts))}
