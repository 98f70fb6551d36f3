"""Near duplicates by a blocked sparse product of the document by n-gram incidence matrix.

A document is the set of its five-word runs.  Two documents are linked when at least 80 % of all
runs of either are in both.  Documents with equal sets are one row of the matrix.  A row need only
take part with the first fifth of its runs, in an order common to all rows: two linked rows share a
run there.  The order puts frequent runs last, so passages that many documents share don't bring
them together.

Each run is a block of the product.  In small blocks every pair of rows of compatible sizes adds one
to its overlap; pairs that can't reach the least overlap for their sizes any more are discarded, and
whole sets confirm the others.  Large blocks are multiplied in tiles of bounded size, whole sets at once,
and a tile returns no more links than connect its rows.

Words are separated by white space, with A-Z lower-cased.  A text with fewer than five words is one
run; a text without words (null or empty, too) has an empty set and is linked with nothing.  Of a
repeated id the rows are documents like others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.llm.components import components
from stratum.session import checkpoint_root

WORDS = 5
PERCENT = 80
#: Rows above which a block is multiplied in tiles, not by a join.
LARGE_BLOCK = 64
#: About how many rows, and runs of all its rows, a side of a tile has; and the columns multiplied at once.
TILE_ROWS, TILE_RUNS, TILE_COLUMNS = 1024, 1 << 19, 2048
#: The most frequent runs, which come last in the order.  Any choice gives the same links.
FREQUENT = 200_000
#: Percentage of each set, from its smallest hashes, that is counted to find frequent runs.
COUNTED = 30
#: Bits of the map that says which sets may be compared.
FILTER_BITS = 1 << 26
#: About how many runs a batch of sets is made from.
BATCH_RUNS = 1 << 19


def runs_of(text: bytes | None) -> np.ndarray:
    """Hashes of the distinct runs of five words of a UTF-8 text, sorted.

    A word's hash is the difference of two running sums over the text, shifted to the word's place,
    so all words are hashed at once.
    """
    letters = np.frombuffer((text or b"").translate(_LOWER), np.uint8)
    gap = np.concatenate(([True], _WHITE[letters], [True]))
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.int64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_LETTER[letters] * _powers(_BASE, len(letters)), dtype=np.uint64)))
    hashes = _mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, len(letters))[starts])
    size = min(WORDS, len(hashes))
    runs = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        runs = _mixed(runs * _BASE + hashes[k : k + len(runs)])
    runs = np.sort(runs.view(np.int64))
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]


_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_LETTER = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


@lru_cache(maxsize=2)
def _known_powers(base: np.uint64, bits: int) -> np.ndarray:
    return np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full((1 << bits) - 1, base))), dtype=np.uint64)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return _known_powers(base, max(18, n.bit_length()))[:n]


def _node(runs: np.ndarray) -> int:
    return xxhash.xxh64_intdigest(runs.tobytes())


def sets_of(texts: DataFrame, part: Callable[[np.ndarray], np.ndarray] = lambda runs: runs) -> DataFrame:
    """The columns of ``texts``, but for each ``text`` its set: ``node`` (a hash of it), ``size``, and as
    ``runs`` that ``part`` of it that is wanted.

    Results leave in batches of bounded size, however many texts or how long ones come at once.
    """
    carried = [field for field in texts.schema.fields if field.name != "text"]
    found = [T.StructField("node", T.LongType()), T.StructField("size", T.IntegerType()), T.StructField("runs", T.ArrayType(T.LongType()))]
    result = T.StructType([*carried, *found])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, held, nodes, sizes, wanted = 0, 0, [], [], []
            for row, text in enumerate(batch["text"], 1):
                runs = runs_of(text.as_py())
                nodes.append(_node(runs))
                sizes.append(len(runs))
                wanted.append(part(runs))
                held += len(runs)
                if held > BATCH_RUNS or row == len(batch):
                    ends = np.cumsum([0, *map(len, wanted)]).astype(np.int32)
                    numbers = [np.array(nodes, np.uint64).view(np.int64), np.array(sizes, np.int32)]
                    arrays = [*map(pa.array, numbers), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(wanted)))]
                    others = [batch[field.name].slice(first, row - first) for field in carried]
                    yield pa.RecordBatch.from_arrays([*others, *arrays], result.names)
                    first, held, nodes, sizes, wanted = row, 0, [], [], []

    return texts.mapInArrow(cut, result)


def _prefix_length(size: Column) -> Column:
    return size - F.ceil(size * PERCENT / 100).cast("int") + 1


def _ordered_prefix(frequent: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """What part of a sorted set takes part in the product, frequent runs last.  ``frequent`` is sorted."""

    def prefix(runs: np.ndarray) -> np.ndarray:
        length = len(runs) - -(-len(runs) * PERCENT // 100) + 1
        last = frequent[np.searchsorted(frequent[:-1], runs)] == runs if len(frequent) else np.zeros(len(runs), bool)
        return np.concatenate([runs[~last], runs[last]])[: length if len(runs) else 0]

    return prefix


def bits_of(rows: DataFrame, number: Column) -> np.ndarray:
    """A map of fixed size, with the bits set that ``number`` has in ``rows``, modulo ``FILTER_BITS``.

    It tells which rows need not be sent to a join.  In a full map more pass than need to.
    """
    bit = F.pmod(number, F.lit(FILTER_BITS)) + 1
    maps = rows.groupBy(F.bitmap_bucket_number(bit).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    found = {row["at"] - 1: row["bits"] for row in maps.collect()}
    empty = bytes(1 << 12)
    return np.frombuffer(b"".join(bytes(found.get(k, empty)) for k in range(FILTER_BITS >> 15)), np.uint8)


def has_bit(bits: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Which numbers have their bit set in ``bits``.  The size is a power of two, so signs make no difference."""
    place = number & (FILTER_BITS - 1)
    return bits[place >> 3] >> (place & 7) & 1 > 0


def _among(nodes: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """The whole of a set that may be among ``nodes``, nothing of others."""
    bits = bits_of(nodes, F.col("node"))

    def chosen(runs: np.ndarray) -> np.ndarray:
        return runs if has_bit(bits, _node(runs)) else runs[:0]

    return chosen


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of rows (``a``, ``b``) that are linked, by their whole sets."""
    left, right = (sets.select(F.col("node").alias(k), F.col("runs").alias(f"{k}_runs")) for k in ("a", "b"))
    both = pairs.join(left, "a").join(right, "b").withColumn("common", F.size(F.array_intersect("a_runs", "b_runs")))
    union = F.size("a_runs") + F.size("b_runs") - F.col("common")
    return both.where(F.col("common") * 100 >= union * PERCENT).select("a", "b")


def _pairs(blocks: DataFrame) -> DataFrame:
    """Pairs of rows that share a small block and may be linked.

    A pair's overlap is summed over its blocks.  Runs that either row has outside these blocks
    (``hidden``, and the part of the set that takes no part) might all be common too.
    """
    side = lambda k: blocks.select("run", *[F.col(c).alias(f"{k}_{c}") for c in ("node", "size", "hidden")])
    sizes = F.least("a_size", "b_size") * 100 >= F.greatest("a_size", "b_size") * PERCENT
    met = side("a").join(side("b"), "run").where((F.col("a_node") < F.col("b_node")) & sizes)
    overlaps = met.groupBy(F.col("a_node").alias("a"), F.col("b_node").alias("b")).agg(
        F.count("*").alias("overlap"), *[F.first(c).alias(c) for c in ("a_size", "b_size", "a_hidden", "b_hidden")]
    )
    outside = lambda k: F.col(f"{k}_size") - _prefix_length(F.col(f"{k}_size")) + F.col(f"{k}_hidden")
    least = (F.col("a_size") + F.col("b_size")) * PERCENT / (100 + PERCENT)
    return overlaps.where(F.col("overlap") + F.greatest(outside("a"), outside("b")) >= least).select("a", "b")


def link_sets(texts: DataFrame) -> DataFrame:
    """``node`` and ``component`` for the sets of ``texts`` that are linked with a smaller one.
    Rows of one node have equal sets."""
    texts = texts.select("text")
    # Where up to a third of these runs is frequent, the others fill their set's part in the product.
    first = sets_of(texts, lambda runs: runs[: -(-len(runs) * COUNTED // 100)]).select(F.explode("runs").alias("run"))
    counts = first.groupBy("run").agg(F.count("*").alias("n")).where(F.col("n") > LARGE_BLOCK)
    frequent = counts.orderBy(F.desc("n"), "run").limit(FREQUENT).select("run").toArrow()["run"].to_numpy()
    frequent = np.sort(frequent)

    entries = sets_of(texts, _ordered_prefix(frequent)).select("node", "size", F.explode("runs").alias("run")).repartition("run").distinct()
    rows = entries.groupBy("run").agg(F.count("*").alias("rows")).where("rows > 1")
    blocks = entries.join(rows, "run").checkpoint()

    large = blocks.where(F.col("rows") > LARGE_BLOCK)
    hidden = large.groupBy("node").agg(F.count("*").cast("int").alias("hidden"))
    small = blocks.where(F.col("rows") <= LARGE_BLOCK).join(hidden, "node", "left").fillna(0, ["hidden"])
    pairs = _pairs(small).checkpoint()
    compared = large.select("node").union(pairs.select("a")).union(pairs.select("b")).distinct()
    compared = compared.checkpoint()
    sets = sets_of(texts, _among(compared)).where(F.size("runs") > 0).select("node", "runs")
    sets = sets.join(compared, "node", "left_semi").dropDuplicates(["node"]).checkpoint()
    return components(_confirmed(pairs, sets).union(_linked_in_tiles(large, sets)))


def _linked_in_tiles(large: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect the rows of large blocks as all their links do.

    Blocks with the same first row, by hash, are one.  Their rows are dealt to parts of bounded size,
    and each two parts are a tile of the product, so no task holds a whole block.
    """
    first = large.groupBy("run").agg(F.min_by("node", F.xxhash64("node")).alias("block"))
    rows = large.join(first, "run").select("block", "node", "size").distinct()
    parts = F.ceil(F.greatest(F.count("*") / TILE_ROWS, F.sum("size") / TILE_RUNS)).cast("int")
    dealt = rows.join(rows.groupBy("block").agg(parts.alias("parts")), "block").withColumn("part", F.expr("cast(pmod(xxhash64(node, 1), parts) as int)"))
    tiles = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tiles = tiles.select("block", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "node")
    return tiles.join(sets, "node").groupBy("block", "i", "j").applyInArrow(_tile_links, "a bigint, b bigint")


def _tile_links(tile: pa.Table) -> pa.Table:
    """A tile of the product: overlaps of the rows of two parts (or one), as a forest of their links."""
    part, node = tile["part"].to_numpy(), tile["node"].to_numpy()
    runs = tile["runs"].combine_chunks()
    sizes = pc.list_value_length(runs).to_numpy().astype(np.int64)
    row_of = np.repeat(np.arange(len(node)), sizes)
    _, column, held = np.unique(runs.flatten().to_numpy(), return_inverse=True, return_counts=True)
    # Runs that one row alone has add nothing to an overlap.
    common = held > 1
    row_of, column = row_of[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    row_of, column = row_of[order], column[order]

    left = np.flatnonzero(part == part.min())
    right = np.flatnonzero(part == part.max())
    overlap = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(common.sum()), TILE_COLUMNS):
        here = slice(*np.searchsorted(column, [start, start + TILE_COLUMNS]))
        incidence = np.zeros((len(node), TILE_COLUMNS), np.float32)
        incidence[row_of[here], column[here] - start] = 1
        overlap += incidence[left] @ incidence[right].T
    union = sizes[left][:, None] + sizes[right][None, :] - overlap
    linked = overlap * 100.0 >= union * float(PERCENT)

    label = np.arange(len(node))
    while True:
        before = label.copy()
        label[left] = np.minimum(label[left], np.where(linked, label[right][None, :], len(node)).min(1))
        label[right] = np.minimum(label[right], np.where(linked, label[left][:, None], len(node)).min(0))
        if (label == before).all():
            break
    moved = label != np.arange(len(node))
    return pa.table({"a": node[moved], "b": node[label[moved]]})


def _grouped(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_hash``, ``n_shingles``, ``group`` and
    ``component_id``."""
    checkpoint_root(docs.sparkSession)
    text = F.col(f"`{text_col}`")
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("text"))
    linked = link_sets(texts)
    named = sets_of(texts, lambda runs: runs[:0])
    members = named.select("doc_id", "text_hash", "node", F.col("size").cast("long").alias("n_shingles")).checkpoint()
    grouped = members.join(linked, "node", "left").select("doc_id", "text_hash", "n_shingles", F.coalesce("component", "node").alias("group"))
    smallest = grouped.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "group", "left").withColumn("component_id", F.coalesce("smallest", "doc_id")).drop("smallest")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` (the size of its set) and
    ``component_id``, the smallest id that links reach.  A null id is never the smallest, but for a
    group of such rows alone."""
    return _grouped(docs, id_col, text_col).select("doc_id", "n_shingles", "component_id")


def keep_one_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of near duplicates, with its own columns: one with the smallest id.

    Rows are told apart by id and text, so other texts of a copy's id stay.  Rows that repeat both
    are kept once.  Rows with a null id stay.
    """
    found = _grouped(docs.select(id_col, text_col), id_col, text_col).checkpoint()
    # Of several texts with the smallest id, the one with the smallest hash is kept.
    own = found.where("n_shingles > 0 and component_id = doc_id")
    several = own.groupBy("group").agg(F.min("text_hash").alias("kept"), F.max("text_hash").alias("last")).where("kept < last")
    others = own.join(several, "group").where("text_hash <> kept")
    copies = found.where("component_id < doc_id").select("doc_id", "text_hash").union(others.select("doc_id", "text_hash")).distinct()
    again = found.where("doc_id is not null").groupBy("doc_id", "text_hash").agg(F.count("*").alias("n")).where("n > 1")

    def matched(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        same = (F.col(f"d.`{id_col}`") == F.col("k.doc_id")) & (F.xxhash64(F.col(f"d.`{text_col}`")) == F.col("k.text_hash"))
        return rows.alias("d").join(keys.alias("k"), same, how)

    kept = matched(docs, copies, "left_anti")
    if again.isEmpty():  # then the texts needn't be exchanged twice more
        return kept
    return matched(kept, again, "left_anti").union(matched(kept, again, "left_semi").dropDuplicates([id_col, text_col]))
