"""Drawing documents that resemble a target, by importance resampling on hashed n-grams.

Every n-gram falls into one of a fixed number of buckets.  A bucket's gain is the logarithm of how much
likelier it is in the target than in the documents; a document's weight is the sum of the gains of its
n-grams.  Adding Gumbel noise to the weights and taking the highest scores draws documents without
replacement, in proportion to their importance.

The n-grams of a batch of texts are interned in an open-addressed table (``stratum.llm.grams``), so a
distinct n-gram is put into its bucket once a batch, and each occurrence looks its gain up by its place
in the table.

A null or empty text has no n-grams and weighs 0.  Noise depends on the id and the seed alone, so reruns
draw the same documents; of equal scores the smaller id comes first, a null id last.  Rows that repeat
an id and a text are drawn one by one, in any order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.grams import LETTERS_AND_DIGITS, Grams, intern, parts
from stratum.session import checkpoint_root

BUCKETS = 10_000
#: Gains, noise and scores are whole thousandths.
SCALE = 1000


def _bucketed(letters: np.ndarray, row_starts: np.ndarray, buckets: int, most: int) -> tuple[Grams, np.ndarray, np.ndarray]:
    """The n-grams of some texts, which distinct one each is, and the buckets of the distinct ones."""
    grams = Grams(letters, row_starts, LETTERS_AND_DIGITS, 1, most)
    distinct, which = intern(grams)
    bucket = np.fromiter((zlib.crc32(grams.text(at)) % buckets for at in distinct.tolist()), np.int64, len(distinct))
    return grams, which, bucket


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, most: int = 1) -> np.ndarray:
    """How many n-grams of one to ``most`` words fall into each bucket, over the one column of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, letters, row_starts in parts(batch.column(0)):
                _, which, bucket = _bucketed(letters, row_starts, buckets, most)
                np.add.at(total, bucket, np.bincount(which, minlength=len(bucket)))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain from its counts in the documents and the target, one added to every count."""
    of_source, of_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    ratios = ((t + 1.0) * of_source / ((s + 1.0) * of_target) for s, t in zip(source.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios], np.int64)


def weigher(gain: np.ndarray, most: int = 1):
    """A column function: ``n_words``, ``n_features`` and ``weight`` of texts."""

    @F.arrow_udf("struct<n_words:bigint,n_features:bigint,weight:bigint>")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sums = np.zeros((3, len(texts)), np.int64)
            for row, letters, row_starts in parts(texts):
                grams, which, bucket = _bucketed(letters, row_starts, len(gain), most)
                here, n = slice(row, row + len(row_starts)), len(row_starts)
                sums[0, here] = np.bincount(grams.word_rows, minlength=n)
                sums[1, here] = np.bincount(grams.rows, minlength=n)
                sums[2, here] = np.bincount(grams.rows, gain[bucket][which], n)  # whole numbers stay exact
            yield pa.StructArray.from_arrays([pa.array(s) for s in sums], ["n_words", "n_features", "weight"])

    return weigh


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise, fixed by the id and the seed.  A null id is an empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-SCALE * F.log(-F.log(chance)))


def ranked(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``rows`` with ``position``, from 1 in the given order.

    Rows are sorted over all tasks; a row's position is its place in its task, after the rows of
    earlier tasks.  The sorted rows are stored, so a lost executor doesn't move a row.
    """
    spread = rows.withColumn("tie", F.rand(0)).checkpoint()
    placed = spread.repartitionByRange(*order, "tie").sortWithinPartitions(*order, "tie").drop("tie")
    placed = placed.withColumn("place", F.monotonically_increasing_id()).withColumn("task", F.shiftright("place", 33)).checkpoint()
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)  # over one row a task
    starts = placed.groupBy("task").agg(F.count("*").alias("n")).select("task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    position = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(F.broadcast(starts), "task").withColumn("position", position).drop("task", "place", "before")


def importance(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    seed: int = 2024,
    most: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    carried: Sequence[str] = (),
) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``, and its
    ``carried`` columns as ``row``.

    Of the documents with at least ``least_words`` words, ``percent`` % are drawn and ranked; the others'
    rank is null.  ``target`` is a table with ``text_col``.
    """
    checkpoint_root(docs.sparkSession)
    text = F.col(f"`{text_col}`").cast("binary")
    gain = gains(bucket_counts(docs.select(text), most=most), bucket_counts(target.select(text), most=most))
    doc_id = F.col(f"`{id_col}`")
    row = F.struct(*[F.col(f"`{c}`") for c in carried]) if carried else F.lit(None)
    scored = docs.select(doc_id.alias("doc_id"), weigher(gain, most)(text).alias("found"), row.alias("row"))
    enough = F.col("found.n_words") >= least_words
    score = F.col("found.weight") + noise(F.col("doc_id"), seed)
    scored = scored.select("doc_id", "found.n_features", "found.weight", score.alias("score"), "row", enough.alias("enough"))
    placed = ranked(scored, [F.desc("enough"), F.desc("score"), F.asc_nulls_last("doc_id")])
    drawn = placed.agg(F.count_if("enough")).first()[0] * percent // 100
    return placed.withColumn("rank", F.when(F.col("position") <= drawn, F.col("position"))).drop("position", "enough")


def resample(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that importance resampling draws."""
    return importance(docs, target, carried=docs.columns, **options).where("rank is not null").select("row.*")
