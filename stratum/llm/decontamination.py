"""Benchmark decontamination by Wu-Manber multi-pattern search over words.

A benchmark item is cut into windows of 13 consecutive words (an item with fewer words is one
window), and each window is a pattern.  The search reads a text through a window as long as the
shortest pattern.  The block of words at its end says how far no pattern can end (the shift table);
where the shift is zero, that block selects the bucket of patterns to compare directly.

Words are runs of digits, letters and characters beyond ASCII, with A-Z lower-cased.  A text without
words (null or empty, too) is never hit, and an item without words has no window.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.session import checkpoint_root

WINDOW = 13
#: Bytes of benchmark text searched for in one pass over the documents; more take further passes.
PASS_BYTES = 32 << 20

#: Lower-cases A-Z and turns every other ASCII character that is no digit or letter into a space.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)

FOUND = "struct<n_words:bigint,spans:array<struct<start:int,end:int>>,items:array<string>>"
_FOUND_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("items", pa.list_(pa.string())),
    ]
)


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text."""
    return (text or b"").translate(_WORD_BYTES).split()


class Searcher:
    """Patterns (tuples of words) that are at least ``shortest`` words long."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str]]):
        self.patterns = patterns
        self.shortest = min(map(len, patterns))
        self.block = min(2, self.shortest)
        self.free = self.shortest - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list[tuple[bytes, ...]]] = defaultdict(list)
        for pattern in patterns:
            for end in range(self.block, self.shortest + 1):
                block = pattern[end - self.block : end]
                self.shifts[block] = min(self.shifts.get(block, self.free), self.shortest - end)
            self.buckets[pattern[self.shortest - self.block : self.shortest]].append(pattern)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        """Start and pattern of every occurrence."""
        shift_of, free, size, shortest = self.shifts.get, self.free, self.block, self.shortest
        blocks = list(zip(*(words[k:] for k in range(size)), strict=False))
        at, last = shortest - size, len(blocks)
        while at < last:
            shift = shift_of(blocks[at], free)
            if shift:
                at += shift
                continue
            start = at + size - shortest
            for pattern in self.buckets[blocks[at]]:
                if tuple(words[start : start + len(pattern)]) == pattern:
                    yield start, pattern
            at += 1


def searchers(items: list[tuple[str, bytes]]) -> list[Searcher]:
    """One searcher for whole windows, one for shorter items, which would shorten every shift."""
    windows: dict[bool, dict[tuple[bytes, ...], set[str]]] = {True: defaultdict(set), False: defaultdict(set)}
    for item, text in items:
        words = words_of(text)
        for start in range(max(1, len(words) - WINDOW + 1) if words else 0):
            window = tuple(words[start : start + WINDOW])
            windows[len(window) == WINDOW][window].add(item)
    return [Searcher(patterns) for patterns in windows.values() if patterns]


def _found(text: bytes | None, benchmark: list[Searcher]) -> dict:
    """The text's number of words, the spans of words hit, and the items that hit them."""
    words = words_of(text)
    spans: list[dict[str, int]] = []
    items: set[str] = set()
    for start, pattern, k in sorted(
        (start, pattern, k) for k, searcher in enumerate(benchmark) for start, pattern in searcher.search(words)
    ):
        items |= benchmark[k].patterns[pattern]
        end = start + len(pattern)
        if spans and start <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], end)
        else:
            spans.append({"start": start, "end": end})
    return {"n_words": len(words), "spans": spans, "items": sorted(items)}


def _passes(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[str, bytes]]]:
    """The items in parts of at most ``PASS_BYTES``, or of one item; null ids are left out."""
    part, size = [], 0
    named = benchmark.where(F.col(item_col).isNotNull() & F.col(text_col).isNotNull())
    for item, text in named.select(F.col(item_col).cast("string"), F.col(text_col).cast("binary")).toLocalIterator():
        if part and size + len(text) > PASS_BYTES:
            yield part
            part, size = [], 0
        part.append((item, bytes(text)))
        size += len(text)
    yield part


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``row`` (the input row), ``n_words``, ``n_hit`` (words inside any occurrence), ``items`` (ids
    of the items found, as sorted strings) and ``contaminated`` (a twentieth of the words is hit)."""
    text = F.col("row")[text_col].cast("binary")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.array().cast(f"array<{FOUND}>").alias("found"))
    for k, items in enumerate(_passes(benchmark, item_col, item_text_col)):
        rows = rows.withColumn("found", F.concat("found", F.array(_searching(items)(text))))
        if k:
            checkpoint_root(docs.sparkSession)
            rows = rows.checkpoint()  # so that one pass's patterns are in memory at a time
    hit = F.aggregate(
        F.sort_array(F.flatten(F.transform("found", lambda f: f["spans"]))),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda state, span: F.struct(
            F.greatest(state["end"], span["end"]).alias("end"),
            (state["n"] + F.greatest(span["end"] - F.greatest(state["end"], span["start"]), F.lit(0))).alias("n"),
        ),
        lambda state: state["n"],
    )
    counted = rows.select("row", F.col("found")[0]["n_words"].alias("n_words"), hit.alias("n_hit"), F.flatten(F.transform("found", lambda f: f["items"])).alias("items"))
    return counted.select(
        "row", "n_words", "n_hit", F.sort_array(F.array_distinct("items")).alias("items"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))).alias("contaminated"),
    )


def _searching(items: list[tuple[str, bytes]]):
    """A column function that searches texts for ``items``; each task builds its tables once."""

    @F.arrow_udf(FOUND)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        benchmark = searchers(items)
        for texts in batches:
            yield pa.array([_found(text.as_py(), benchmark) for text in texts], _FOUND_ARROW)

    return search


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that aren't contaminated, with their own columns."""
    return find_benchmark(docs, benchmark, text_col).where("not contaminated").select("row.*")
