"""Removal of repeated passages by suffix sorting.

A byte is removed when a string of 400 bytes that covers it also starts anywhere else, in the same
text or another.  Strings are judged on the input, not on what is left, and never cross texts.

Every string of 400 bytes has an anchor, the 32 bytes in it with the smallest hash, so equal strings
have equal anchors.  Strings whose anchor occurs once are unique.  The others are brought together
by anchor as contexts: the stretch of text that holds all strings of one anchor.  Contexts are first
compared by anchor, length and hash.  Equal ones are counted, which settles all their strings.  Only where
an anchor has different contexts, one of each is cut out of its text and goes into the anchor's suffix array,
which holds the suffixes that start a string of 400 bytes.  Neighbours with a common prefix of 400 bytes
are repeats.

A short passage that very many texts share gives its anchor a different context in each.  The strings
of such an anchor are compared by hash instead, spread over all tasks and 64 neighbours at a time.  Where
all that they cover occurs again, all are repeats; where not even what they have in common does, none is.
Only the rest is looked at more closely, 8 neighbours at a time and then string by string, and there one
context stands for all that cover the same.

A null text is empty; texts under 400 bytes lose nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.near_duplicates import _BASE, _INVERSE, _LETTER, _mixed, _powers
from stratum.session import checkpoint_root, new_location

LENGTH = 400
ANCHOR = 32
#: Bytes of contexts above which the strings of one anchor are compared by hash.
LARGE_ANCHOR = 1 << 18
#: Contexts with repeated strings that are handed on at once.
BATCH_ROWS = 4096
#: Neighbouring strings that are compared at once, in each pass over an anchor's strings.
NEIGHBOURS = (64, 8, 1)


def _sums(text: bytes) -> np.ndarray:
    """Running sums over the letters of ``text``, whose differences are hashes of what lies between."""
    letters = np.frombuffer(text, np.uint8)
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(_LETTER[letters] * _powers(_BASE, len(letters)), dtype=np.uint64)))


def _window_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all strings of ``size`` bytes, in order."""
    return _mixed((sums[size:] - sums[:-size]) * _powers(_INVERSE, len(sums))[: len(sums) - size])


def contexts_of(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each stretch of strings with one anchor: hashes of the anchor and of the whole stretch, first and
    last start."""
    if len(text) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    sums = _sums(text)
    hashes = _window_hashes(sums, ANCHOR)
    # The position below half of the hash: the least value of a window says where it is.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    window, done = LENGTH - ANCHOR + 1, 1
    while done < window:
        step = min(done, window - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    firsts = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    lasts = np.append(firsts[1:], len(at)) - 1
    whole = _mixed((sums[lasts + LENGTH] - sums[firsts]) * _powers(_INVERSE, len(sums))[firsts])
    return hashes[at[firsts]].view(np.int64), whole.view(np.int64), firsts, lasts


def suffix_array(text: bytes, starts: Iterable[int] | None = None) -> list[int]:
    """The suffixes of ``text``, or only those at ``starts``, in order of their first ``LENGTH`` bytes."""
    return sorted(range(len(text)) if starts is None else starts, key=lambda p: text[p : p + LENGTH])


def repeated_starts(contexts: Sequence[bytes]) -> list[np.ndarray]:
    """For each context, which of its strings also start elsewhere in ``contexts``."""
    text = b"".join(contexts)
    ends = np.cumsum([len(context) for context in contexts]).tolist()
    strings = [range(end - len(context), end - LENGTH + 1) for end, context in zip(ends, contexts, strict=True)]
    order = suffix_array(text, chain.from_iterable(strings))
    repeated = np.zeros(len(text), bool)
    for one, other in pairwise(order):
        if text[one : one + LENGTH] == text[other : other + LENGTH]:
            repeated[one] = repeated[other] = True
    return [repeated[part.start : part.stop] for part in strings]


def _ranges(flags: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return [{"first": int(a), "last": int(b) - 1} for a, b in zip(edges[::2], edges[1::2], strict=True)]


_SORTED = pa.schema([("anchor", pa.int64()), ("hash", pa.int64()), ("repeats", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))])


def _sort_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings of contexts, of which each row has all of one anchor."""
    rows: list[dict] = []
    for anchor, contexts in chain.from_iterable(zip(batch["anchor"], batch["contexts"], strict=True) for batch in batches):
        hashes, texts = zip(*map(itemgetter("hash", "context"), contexts.as_py()), strict=True)
        found = zip(hashes, repeated_starts(texts), strict=True)
        rows += [{"anchor": anchor.as_py(), "hash": h, "repeats": _ranges(flags)} for h, flags in found if flags.any()]
        if len(rows) >= BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(rows, schema=_SORTED)
            rows = []
    yield pa.RecordBatch.from_pylist(rows, schema=_SORTED)


def hashed_strings(anchor: int, context: bytes, together: int, wanted: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """For each ``together`` neighbouring strings of a context: place, first and last start, and hashes of
    what they have in common and of all they cover.

    Places count from the anchor, so equal strings have equal places.  ``wanted`` are the places to look at.
    """
    last, sums = len(context) - LENGTH, _sums(context)
    # All strings of a context hold its anchor; of equal ones it is the first.
    at = last + int(np.argmax(_window_hashes(sums, ANCHOR)[last:].view(np.int64) == anchor))
    places = np.arange((at - last) // together, at // together + 1)
    if wanted is not None:
        places = places[np.isin(places, wanted)]
    nearest = at - places * together
    firsts, lasts = np.maximum(nearest - together + 1, 0), np.minimum(nearest, last)
    covered = _mixed((sums[lasts + LENGTH] - sums[firsts]) * _powers(_INVERSE, len(sums))[firsts])
    return places, firsts, lasts, _window_hashes(sums, LENGTH - together + 1)[nearest].view(np.int64), covered.view(np.int64)


_HASHED = ["place", "first", "last", "common", "covered"]


def repeats_by_hash(contexts: DataFrame, stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``anchor``, ``hash`` and ``repeats`` for the distinct ``contexts`` with repeated strings.

    ``stored`` keeps the hashed strings of each pass, which are read more than once.
    """

    def hashed(together: int, before: int):
        @F.arrow_udf(f"array<struct<{','.join(f'{c}:bigint' for c in _HASHED)}>>")
        def strings(anchors: pa.Array, texts: pa.Array, wanted: pa.Array) -> pa.Array:
            found = []
            for anchor, text, places in zip(anchors, texts, wanted.to_pylist(), strict=True):
                inside = None if places is None else np.add.outer(np.array(places) * (before // together), np.arange(before // together))
                found.append(hashed_strings(anchor.as_py(), text.as_py(), together, inside))
            ends = np.cumsum([0, *(len(places) for places, *_ in found)])
            columns = [np.concatenate(column) for column in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * len(_HASHED)
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], _HASHED))

        return strings

    keyed = contexts.select("anchor", F.col("hash").alias("key"), "context")
    rows, found = keyed.withColumn("wanted", F.lit(None).cast("array<bigint>")), []
    for before, together in zip((NEIGHBOURS[0], *NEIGHBOURS), NEIGHBOURS, strict=False):
        exploded = rows.select("anchor", "key", F.explode(hashed(together, before)("anchor", "context", "wanted")).alias("s"))
        strings = stored(exploded.select("anchor", "key", "s.*"))
        alike = ["anchor", "place", "common"]
        kinds = strings.groupBy(*alike, "covered").agg(F.count("*").alias("n"), F.min("key").alias("key"))
        again = kinds.where("n > 1").select(*alike, "covered")
        found.append(strings.join(again, [*alike, "covered"]).select("anchor", "key", F.col("first").cast("int"), F.col("last").cast("int")))
        # Strings that are alike in part: one context of each kind shows which of them are repeats.
        partly = kinds.groupBy(*alike).agg(F.count("*").alias("kinds")).where("kinds > 1").drop("kinds")
        wanted = kinds.join(partly, alike).groupBy("anchor", "key").agg(F.collect_list("place").alias("wanted"))
        rows = keyed.join(wanted, ["anchor", "key"])
    ranges = reduce(DataFrame.union, found).groupBy("anchor", "key").agg(F.collect_list(F.struct("first", "last")).alias("repeats"))
    return ranges.select("anchor", F.col("key").alias("hash"), "repeats")


def cut_repeats(text: bytes, repeats: list[dict[str, int]]) -> tuple[bytes, int]:
    """What is left of ``text`` without its repeated strings, and the number of removed stretches."""
    kept, at, stretches = [], 0, 0
    for first, last in sorted((r["first"], r["last"] + LENGTH) for r in repeats):
        if first > at or not stretches:
            kept.append(text[at:first])
            stretches += 1
        at = max(at, last)
    return b"".join([*kept, text[at:]]), stretches


def remove_repeats(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row`` (the input row), ``n_bytes``, ``kept`` (the text without its repeated passages, as
    bytes) and ``n_spans`` (removed stretches)."""
    spark = docs.sparkSession
    checkpoint_root(spark)

    def stored(rows: DataFrame) -> DataFrame:
        """``rows`` as a table: as lasting as a checkpoint, and compressed."""
        path = new_location(spark, "passages")
        rows.write.parquet(path)
        return spark.read.parquet(path)

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [contexts_of(text.as_py()) for text in batch["text"]]
            row = np.repeat(np.arange(len(found)), [len(anchors) for anchors, *_ in found])
            columns = [pa.array(np.concatenate(column)) for column in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["key"].take(pa.array(row)), *columns], ["key", "anchor", "hash", "first", "last"])

    @F.arrow_udf("struct<kept:binary,n_spans:bigint>")
    def cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        pairs = [cut_repeats(text.as_py(), found.as_py() or []) for text, found in zip(texts, repeats, strict=True)]
        return pa.array([{"kept": kept, "n_spans": n} for kept, n in pairs], pa.struct([("kept", pa.binary()), ("n_spans", pa.int64())]))

    text = F.coalesce(F.col(f"`{text_col}`").cast("binary"), F.lit(b""))
    key = F.struct(F.xxhash64(text).alias("hash"), F.crc32(text).alias("sum"))
    texts = docs.select(key.alias("key"), text.alias("text"))
    found = texts.mapInArrow(contexts, "key struct<hash:bigint,sum:bigint>, anchor bigint, hash bigint, first bigint, last bigint")
    found = stored(found.select("key", "anchor", "hash", F.col("first").cast("int"), F.col("last").cast("int")))
    same = ["anchor", "hash", "length"]
    length = (F.col("last") - F.col("first")).alias("length")
    distinct = found.select("key", "anchor", "hash", length, "first").groupBy(*same).agg(F.count("*").alias("copies"), F.min(F.struct("key", "first")).alias("at"))
    variants = distinct.groupBy("anchor").agg(F.count("*").alias("variants"), F.sum("copies").alias("n")).where("n > 1").drop("n")
    distinct = stored(distinct.join(variants, "anchor"))

    # One of each context that an anchor's other contexts may share strings with is cut out of its text.
    cut_from = distinct.where("variants > 1").select("at.key", F.struct("anchor", "hash", "length", "at.first").alias("s"))
    stretches = cut_from.groupBy("key").agg(F.collect_list("s").alias("stretches"))
    cut_out = texts.join(stretches, "key").dropDuplicates(["key"]).select(F.explode("stretches").alias("s"), "text")
    context = F.substring("text", F.col("s.first") + 1, F.col("s.length") + LENGTH)
    placed = cut_out.select("s.anchor", "s.hash", context.alias("context"))
    placed = stored(placed)
    large = placed.groupBy("anchor").agg(F.sum(F.length("context")).alias("n_bytes")).where(F.col("n_bytes") > LARGE_ANCHOR).select("anchor").checkpoint()
    # Grouping keeps an anchor's contexts together however Spark carries out the join.
    compared = placed.join(large, "anchor", "left_anti").groupBy("anchor").agg(F.collect_list(F.struct("hash", "context")).alias("contexts"))
    by_hash = repeats_by_hash(placed.join(large, "anchor", "left_semi"), stored)
    schema = "anchor bigint, hash bigint, repeats array<struct<first:int,last:int>>"
    found_repeats = compared.mapInArrow(_sort_contexts, schema).union(by_hash)
    everything = F.array(F.struct(F.lit(0).alias("first"), F.col("length").alias("last")))
    copied = distinct.where("copies > 1").select("anchor", "hash", everything.alias("repeats"))
    repeats = copied.union(found_repeats.join(distinct.where("copies > 1"), ["anchor", "hash"], "left_anti"))
    moved = F.transform("repeats", lambda r: F.struct((r["first"] + F.col("first")).alias("first"), (r["last"] + F.col("first")).alias("last")))
    in_texts = found.select("key", "anchor", "hash", "first").distinct().join(repeats, ["anchor", "hash"])
    by_text = in_texts.select("key", moved.alias("repeats")).groupBy("key").agg(F.flatten(F.collect_list("repeats")).alias("repeats"))

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key.alias("key"))
    # The text is taken from the row after the join, which so moves it once.
    text = F.coalesce(F.col("row").getField(text_col).cast("binary"), F.lit(b""))
    cleaned = rows.join(by_text, "key", "left").select("row", F.length(text).cast("long").alias("n_bytes"), cut(text, "repeats").alias("cut"))
    return cleaned.select("row", "n_bytes", "cut.kept", "cut.n_spans")
