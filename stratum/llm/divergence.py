"""How far the sources of a language diverge in the words they use.

The words of a language that enough of its documents hold are its terms.  They are found in a first pass,
by exact document counts, and numbered by minimal perfect hashes: a cascade of tables, each of which
places the terms that no other term of the table collides with.  A second pass over the documents hashes
every word to its term's number, confirms it by the stored term, and adds it to its group's counts, which
are plain arrays.

The hashes are built in shards of bounded size, in Spark tasks.  A pass takes as many shards as fit
``PASS_BYTES``; were there more terms, each further set would take a pass of its own.

Words are runs of letters, with A-Z lower-cased; everything above ASCII is a letter.  A null text,
language or source is empty text.  Repeated rows count as often as they occur, and an empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.grams import LETTERS, Grams, intern, parts, same_bytes
from stratum.session import checkpoint_root

#: Bytes of terms in a shard, and in the shards that one pass over the documents looks for.
SHARD_BYTES, PASS_BYTES = 1 << 20, 1 << 25
#: Counts that a task holds before it hands them on.
HELD_COUNTS = 1 << 23
#: Spark's seed for ``xxhash64``.
SEED = 42
#: Tables of a perfect hash that place only terms without a collision.  Terms of equal hashes come after.
TABLES = 40
#: Terms whose shares are compared at once.
BLOCK = 1024
#: Shares are counted in units of one to this number, and so many occurrences are added to each count.
UNITS, ADDED = 1_000_000_000, 5


def document_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``term`` and ``n``: how many documents of a language hold a word.  ``docs`` has ``lang`` and ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            lang_of = langs.indices.to_numpy().astype(np.int64)
            for row, letters, row_starts in parts(batch["text"]):
                grams = Grams(letters, row_starts, LETTERS)
                distinct, which = intern(grams)
                once = np.unique(grams.rows * len(distinct) + which)
                row_of, term = np.divmod(once, max(len(distinct), 1))
                pairs, n = np.unique(lang_of[row + row_of] * len(distinct) + term, return_counts=True)
                lang, term = np.divmod(pairs, max(len(distinct), 1))
                words = pa.array([grams.text(at) for at in distinct.tolist()], pa.binary()).take(pa.array(term))
                yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang)), words, pa.array(n)], ["lang", "term", "n"])

    found = docs.select("lang", F.col("text").cast("binary").alias("text")).mapInArrow(count, "lang string, term binary, n bigint")
    return found.groupBy("lang", "term").agg(F.sum("n").alias("n"))


def _places(hashes: np.ndarray, table: int, size: int) -> np.ndarray:
    mixed = (hashes ^ np.uint64(table * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


def perfect_hash(hashes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Numbers for keys with these ``hashes``: the keys in the order of their numbers, and the tables that
    hold a number or -1 at each place."""
    order, tables, rest = [], [], np.arange(len(hashes))
    while len(rest):
        size = 2 * len(rest)
        at = _places(hashes[rest], len(tables), size)
        alone = np.bincount(at, minlength=size)[at] == 1
        if len(tables) >= TABLES:
            alone = np.isin(np.arange(len(at)), np.unique(at, return_index=True)[1])
        table = np.full(size, -1, np.int32)
        table[at[alone]] = sum(map(len, order)) + np.arange(alone.sum())
        tables.append(table)
        order.append(rest[alone])
        rest = rest[~alone]
    return np.concatenate([*order, np.zeros(0, np.int64)]).astype(np.int64), tables


_SHARD = "lang string, shard int, terms array<binary>, tables array<array<int>>"


def _build(shard: pa.Table) -> pa.Table:
    """One row: the terms of a shard by number, and the tables of their perfect hash."""
    order, tables = perfect_hash(shard["hash"].to_numpy().view(np.uint64))
    terms = shard["term"].take(pa.array(order)).combine_chunks()
    return pa.table(
        {
            "lang": shard["lang"][:1],
            "shard": shard["shard"][:1],
            "terms": pa.ListArray.from_arrays(pa.array([0, len(terms)], pa.int32()), terms),
            "tables": pa.array([tables], pa.list_(pa.list_(pa.int32()))),
        }
    )


def build_shards(terms: DataFrame) -> DataFrame:
    """Perfect hashes of ``terms`` (``lang``, ``term``), in as many shards as a language needs."""
    sizes = terms.groupBy("lang").agg(F.ceil(F.sum(F.octet_length("term")) / SHARD_BYTES).cast("int").alias("shards"))
    hashed = terms.join(sizes, "lang").withColumn("hash", F.xxhash64("term"))
    dealt = hashed.withColumn("shard", F.expr("cast(pmod(hash, shards) as int)"))
    return dealt.select("lang", "shard", "term", "hash", "shards").groupBy("lang", "shard").applyInArrow(_build, _SHARD)


class _Shard:
    """A shard's perfect hash and terms, as a task looks words up in them."""

    def __init__(self, row: pa.StructScalar) -> None:
        self.lang, self.number = row["lang"].as_py(), row["shard"].as_py()
        self.tables = [table.values.to_numpy() for table in row["tables"]]
        terms = row["terms"].values.cast(pa.large_binary())
        places = np.frombuffer(terms.buffers()[1], np.int64)[terms.offset : terms.offset + len(terms) + 1]
        self.starts, self.sizes = places[:-1] - places[0], np.diff(places)
        self.letters = np.append(np.frombuffer(terms.buffers()[2], np.uint8)[places[0] : places[-1]], np.zeros(8, np.uint8))

    def numbers(self, grams: Grams, hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The number of each ``wanted`` word, or -1 for those that are no term here."""
        numbers = np.full(len(wanted), -1, np.int64)
        open_ = np.arange(len(wanted))
        for k, table in enumerate(self.tables):
            number = table[_places(hashes[wanted[open_]], k, len(table))]
            met, number = open_[number >= 0], number[number >= 0]
            right = self.sizes[number] == grams.sizes[wanted[met]]
            there = wanted[met[right]]
            right[right] = same_bytes(grams.buffer, grams.starts[there], self.letters, self.starts[number[right]], grams.sizes[there])
            numbers[met[right]] = number[right]
            # Where a place is taken, its own term is the only one that could be found, but for terms of equal hashes.
            closed = np.zeros(len(wanted), bool)
            closed[met if len(self.tables) <= TABLES else met[right]] = True
            open_ = open_[~closed[open_]]
        return numbers


_COUNTS = "lang string, source string, shard int, number int, n bigint"


def _counter(shards: list[_Shard], shards_of: dict[str, int]):
    """A function for ``mapInArrow``: occurrences of the terms in ``shards`` by group."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str, int], np.ndarray] = {}

        def hand_on() -> pa.RecordBatch:
            used = [(key, np.flatnonzero(counts)) for key, counts in held.items()]
            lengths = [len(at) for _, at in used]
            columns = [np.repeat(np.array([key[k] for key, _ in used], object), lengths) for k in range(3)]
            number = np.concatenate([at for _, at in used] or [np.zeros(0, np.int64)])
            n = np.concatenate([held[key][at] for key, at in used] or [np.zeros(0, np.uint32)]).astype(np.int64)
            held.clear()
            types = (pa.string(), pa.string(), pa.int32())
            arrays = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
            return pa.RecordBatch.from_arrays([*arrays, pa.array(number.astype(np.int32)), pa.array(n)], ["lang", "source", "shard", "number", "n"])

        for batch in batches:
            groups = pa.StructArray.from_arrays([batch["lang"], batch["source"]], ["lang", "source"]).to_pylist()
            names = sorted({(group["lang"], group["source"]) for group in groups})
            place = {name: k for k, name in enumerate(names)}
            group_of = np.array([place[group["lang"], group["source"]] for group in groups], np.int64)
            for row, letters, row_starts in parts(batch["text"]):
                grams = Grams(letters, row_starts, LETTERS)
                hashes = grams.hashes(SEED)
                group = group_of[row + grams.rows]
                for shard in shards:
                    wanted = np.flatnonzero(np.array([lang == shard.lang for lang, _ in names], bool)[group])
                    wanted = wanted[hashes[wanted].view(np.int64) % shards_of[shard.lang] == shard.number]
                    numbers = shard.numbers(grams, hashes, wanted)
                    wanted, numbers = wanted[numbers >= 0], numbers[numbers >= 0]
                    found, n = np.unique(group[wanted] * len(shard.sizes) + numbers, return_counts=True)
                    of_group, number = np.divmod(found, max(len(shard.sizes), 1))
                    for k in np.unique(of_group).tolist():
                        here = of_group == k
                        key = (*names[k], shard.number)
                        if key not in held:
                            held[key] = np.zeros(len(shard.sizes), np.uint32)
                        held[key][number[here]] += n[here].astype(np.uint32)
                        if sum(map(len, held.values())) > HELD_COUNTS:
                            yield hand_on()
        yield hand_on()

    return count


def term_counts(docs: DataFrame, shards: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``shard``, ``number`` and ``n``: how often a group's documents hold each term."""
    sizes = shards.select("lang", "shard", F.expr("aggregate(terms, 0L, (n, t) -> n + octet_length(t) + 40)").alias("size")).collect()
    shards_of: dict[str, int] = {}
    passes: list[list[tuple[str, int]]] = []
    filled = PASS_BYTES
    for lang, number, size in sorted(sizes):
        shards_of[lang] = max(shards_of.get(lang, 0), number + 1)
        if filled + size > PASS_BYTES:
            passes.append([])
            filled = 0
        passes[-1].append((lang, number))
        filled += size
    counted = docs.sparkSession.createDataFrame([], _COUNTS)
    text = docs.select("lang", "source", F.col("text").cast("binary").alias("text"))
    for wanted in passes:
        keys = docs.sparkSession.createDataFrame(wanted, "lang string, shard int")
        rows = shards.join(keys, ["lang", "shard"]).toArrow().to_struct_array().combine_chunks()
        counted = counted.union(text.mapInArrow(_counter([_Shard(row) for row in rows], shards_of), _COUNTS))
    return counted.groupBy("lang", "source", "shard", "number").agg(F.sum("n").alias("n"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """A term's share of ``total`` occurrences, in whole units and never 0; exact at any size."""
    exact = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", exact(n + ADDED) * F.lit(UNITS).cast("decimal(10,0)"), exact(total + ADDED * terms)) + 1


def _differences(block: pa.Table) -> pa.Table:
    """For each two sources, the summed differences of their shares over a block of terms."""
    source, of = np.unique(block["source"].to_numpy(), return_inverse=True)
    number, at = np.unique(block["number"].to_numpy(), return_inverse=True)
    share, plain = block["share"].to_numpy(), number < 0
    shares = np.zeros((len(source), len(number)), np.int64)
    absent = block["number"].to_numpy() < 0
    shares[of[absent]] = share[absent][:, None]  # a source's share of a term that it doesn't hold
    shares[of[~absent], at[~absent]] = share[~absent]
    shares = shares[:, ~plain]
    sums = [np.abs(shares[k + 1 :] - shares[k]).sum(1) for k in range(len(source))]
    one = np.repeat(np.arange(len(source)), [len(s) for s in sums])
    other = np.concatenate([np.arange(k + 1, len(source)) for k in range(len(source))])
    lang = pa.array([block["lang"][0].as_py()] * len(one), pa.string())
    return pa.table({"lang": lang, "source": pa.array(source[one], pa.string()), "item": pa.array(source[other], pa.string()), "value": np.concatenate(sums)})


def audit(docs: DataFrame, least_documents: int = 30, top: int = 50) -> DataFrame:
    """How sources (``source``) of each language (``lang``) differ in the terms of their texts (``text``).

    Part ``pair`` ranks the other sources of the language by the summed difference of all terms' shares.
    Part ``term`` ranks the ``top`` terms that the source uses more than its language does.  Equal values
    are in the order of their items.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = document_counts(docs).where(F.col("n") >= least_documents).select("lang", "term")
    shards = build_shards(terms).checkpoint()
    counts = term_counts(docs, shards).checkpoint()

    kept = shards.groupBy("lang").agg(F.sum(F.size("terms")).alias("terms"))
    groups = docs.select("lang", "source").distinct().join(kept, "lang", "left").fillna(0, ["terms"])
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = groups.join(totals, ["lang", "source"], "left").fillna(0, ["total"]).checkpoint()
    shared = counts.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))

    block = F.floor(F.col("number") / BLOCK)
    blocks = shared.select("lang", "source", "shard", block.alias("block"), "number", "share")
    absent = groups.where("terms > 0").withColumn("share", _share(F.lit(0), F.col("total"), F.col("terms")))
    last = F.floor((F.size("terms") - 1) / BLOCK)
    absent = absent.join(shards.select("lang", "shard", F.explode(F.sequence(F.lit(0), last)).alias("block")), "lang")
    absent = absent.select("lang", "source", "shard", "block", F.lit(-1).alias("number"), "share")
    sums = blocks.union(absent).groupBy("lang", "shard", "block").applyInArrow(_differences, "lang string, source string, item string, value bigint")
    sums = sums.union(sums.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    sums = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source <> item")
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"])

    group = Window.partitionBy("lang", "source")
    in_lang = counts.groupBy("lang", "shard", "number").agg(F.sum("n").alias("lang_n"))
    lang_totals = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    known = in_lang.join(lang_totals, "lang")
    more = shared.join(known, ["lang", "shard", "number"])
    value = F.col("share") - _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    more = more.select("lang", "source", "shard", "number", value.alias("value")).where("value > 0")
    # Ties for the last rank are kept until the terms' texts are there to order them.
    more = more.withColumn("place", F.rank().over(group.orderBy(F.desc("value")))).where(F.col("place") <= top)
    texts = shards.select("lang", "shard", F.posexplode("terms").alias("number", "term"))
    named = more.join(texts, ["lang", "shard", "number"]).select("lang", "source", F.col("term").cast("string").alias("item"), "value")

    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value").withColumn(
        "rank", F.row_number().over(group.orderBy(F.desc("value"), "item"))
    )
    return ranked(pairs, "pair").union(ranked(named, "term").where(F.col("rank") <= top))
