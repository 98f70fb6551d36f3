"""Dealing rows to shards of nearly equal size, by a histogram sort.

Rows have a sort key; shards and the parts that they are written in are ranges of it.  To find the
boundaries, each task counts the exact bytes below candidate keys, and the candidates are drawn closer
around every boundary until its place is within the tolerance.  Only then are the rows exchanged, once.

The key is a hash of the chosen columns with random lowest bits.  Rows with equal columns (copies of a
text) lie side by side, so they share a shard unless a boundary falls among them; however many there are,
they can be cut anywhere.

A null size counts as 0.  Repeated rows are rows like others, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.session import checkpoint_root

#: A boundary may miss its place by this share of a shard's bytes.
TOLERANCE = 0.001
#: Candidate keys in a pass over the rows, shared out to the open boundaries; each gets four at least.
CANDIDATES = 1 << 14
#: Bytes of a part: what one task sorts.
PART_BYTES = 1 << 28
#: Lowest bits of the key that are random.
RANDOM_BITS = 24


class Boundaries(NamedTuple):
    """Keys at which parts begin (but the first), and the bytes and rows below each."""

    keys: np.ndarray
    size: np.ndarray
    rows: np.ndarray


def _below(keyed: DataFrame, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The exact bytes and rows below each of the sorted ``candidates``, and in all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, rows = (np.zeros(len(candidates) + 1, np.int64) for _ in range(2))
        for batch in batches:
            place = np.searchsorted(candidates, batch["key"].to_numpy(), "right")
            np.add.at(size, place, batch["size"].to_numpy())
            rows += np.bincount(place, minlength=len(rows))
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(size[used]), pa.array(rows[used])], ["place", "size", "rows"])

    counted = keyed.select("key", "size").mapInArrow(count, "place bigint, size bigint, rows bigint")
    found = counted.groupBy("place").agg(F.sum("size").alias("size"), F.sum("rows").alias("rows")).toArrow()
    between = np.zeros((2, len(candidates) + 1), np.int64)
    between[:, found["place"].to_numpy()] = found["size"].to_numpy(), found["rows"].to_numpy()
    size, rows = between.cumsum(1)
    return size, rows


def find_boundaries(keyed: DataFrame, shards: int) -> tuple[Boundaries, int]:
    """Boundaries that cut ``keyed`` (``key``, ``size``) into parts of equal bytes, and the parts a shard has."""
    size, rows = _below(keyed, np.zeros(0, np.int64))
    total, n_rows = int(size[-1]), int(rows[-1])
    parts = max(1, -(-total // (shards * PART_BYTES)))
    wanted = np.array([total * i // (shards * parts) for i in range(1, shards * parts)], np.int64)
    allowed = total / shards * TOLERANCE
    # Around each boundary: a key not above it and one not below it, with the bytes and rows under both.
    lowest, highest = -(1 << 62), 1 << 62
    low = np.array([(lowest, 0, 0)] * len(wanted), object).reshape(-1, 3)
    high = np.array([(highest, total, n_rows)] * len(wanted), object).reshape(-1, 3)

    def settled() -> np.ndarray:
        near = np.minimum(wanted - low[:, 1], high[:, 1] - wanted) <= allowed
        return (near | (high[:, 2] - low[:, 2] <= 1) | (high[:, 0] - low[:, 0] <= 1)).astype(bool)

    while not (done := settled()).all():
        open_ = np.flatnonzero(~done)
        spans = {(low[i, 0], high[i, 0]) for i in open_}
        steps = max(4, CANDIDATES // len(spans)) + 1
        candidates = np.unique(np.array([a + (b - a) * k // steps for a, b in spans for k in range(1, steps)], np.int64))
        size, rows = _below(keyed, candidates)
        for i in open_:
            for at in np.searchsorted(size[:-1], wanted[i], "right") + np.array([-1, 0]):
                if 0 <= at < len(candidates):
                    found = (int(candidates[at]), int(size[at]), int(rows[at]))
                    if size[at] <= wanted[i] and found[0] > low[i, 0]:
                        low[i] = found
                    elif size[at] > wanted[i] and found[0] < high[i, 0]:
                        high[i] = found
    nearer = np.where((wanted - low[:, 1] <= high[:, 1] - wanted)[:, None], low, high)
    return Boundaries(*(nearer[:, k].astype(np.int64) for k in range(3))), parts


def shard(rows: DataFrame, size: Column, together: Sequence[Column], shards: int = 16) -> DataFrame:
    """``row`` (the input row) with its ``shard`` and its ``slot`` there, both from 0.

    Shards have nearly equal sums of ``size``.  Rows that agree in ``together`` are neighbours.  The rows
    are stored once, as the boundaries must hold for exactly these keys; leave out columns that the
    result doesn't need.
    """
    checkpoint_root(rows.sparkSession)
    random = F.floor(F.rand(0) * (1 << RANDOM_BITS))
    key = F.shiftleft(F.shiftright(F.xxhash64(*together), RANDOM_BITS + 1), RANDOM_BITS).bitwiseOR(random)  # 63 bits
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
    keyed = rows.select(row, F.coalesce(size, F.lit(0)).cast("long").alias("size"), key.alias("key")).checkpoint()
    found, parts = find_boundaries(keyed, shards)
    firsts = np.append(0, found.rows)
    before = firsts - firsts[np.arange(len(firsts)) // parts * parts]  # rows of the shard in earlier parts

    @F.arrow_udf("struct<part:int,before:bigint>")
    def place(keys: pa.Array) -> pa.Array:
        part = np.searchsorted(found.keys, keys.to_numpy(), "right")
        return pa.StructArray.from_arrays([pa.array(part.astype(np.int32)), pa.array(before[part])], ["part", "before"])

    dealt = keyed.select("row", "key", place("key").alias("at")).select("row", "key", "at.*")
    dealt = dealt.repartitionById(shards * parts, F.col("part"))
    number = F.row_number().over(Window.partitionBy("part").orderBy("key"))
    return dealt.select("row", F.floor(F.col("part") / parts).cast("int").alias("shard"), (F.col("before") + number - 1).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 16, text_col: str = "text") -> None:
    """Write ``docs`` as one folder of Parquet files for each shard, with equal bytes of text; copies of a
    text are neighbours."""
    text = F.col(f"`{text_col}`")
    dealt = shard(docs, F.octet_length(text) + 1, [text], shards)
    named = dealt.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")], "shard", "slot")
    named.write.partitionBy("shard").parquet(path)
