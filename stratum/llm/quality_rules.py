"""Quality rules as a ledger of failure bits.

Every rule is evaluated once for each document.  The ledger keeps the measurements and one
bitmask with a bit for each rule that failed, so a policy (a set of rules that reject) can be
changed, versioned or ablated later by bit arithmetic on the masks, without reading texts again.

Documents without text (null, empty or white space alone) have zero words and fail
``too_few_words``; repeated rows are judged one by one, each alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.text import WORD_START, words

SYMBOLS = r"[#*$%&|<>]"


def _share_over(part: str, whole: str, percent: int) -> Column:
    """``part`` is over ``percent`` % of ``whole``, in whole numbers."""
    return F.col(part) * 100 > F.col(whole) * percent


def rules() -> dict[str, Column]:
    """Conditions under which a document fails, by rule; a rule's position is its bit.

    New rules go to the end, so that stored masks keep their meaning.
    """
    return {
        "too_few_words": F.col("n_words") < 50,
        "repeated_words": _share_over("n_repeat_words", "n_words", 50),
        "short_words": F.col("word_chars") < F.col("n_words") * 2,
        "long_words": F.col("word_chars") > F.col("n_words") * 20,
        "many_symbols": _share_over("n_symbols", "n_words", 25),
        "repeated_lines": _share_over("n_dup_lines", "n_lines", 50),
    }


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that reject a document."""

    version: str
    rejects: tuple[str, ...]

    def mask(self) -> int:
        names = list(rules())
        return sum(1 << names.index(rule) for rule in self.rejects)


#: The two rules every corpus applies, and the default policy with all of them.
BASE = Policy("base-1", ("too_few_words", "repeated_words"))
STANDARD = Policy("standard-1", ("too_few_words", "repeated_words", "short_words", "long_words", "many_symbols", "repeated_lines"))


def _measured(docs: DataFrame, text_col: str) -> DataFrame:
    """``row`` and the measurements of its text."""
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    split = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_START)).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
    )
    # One bigint per three-word window: half of its hash above its position.  Sorted, windows that
    # may be equal stand side by side; only those are compared by their whole hashes.
    window_hash = lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))
    keyed = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda word, i: F.shiftleft(F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)), 32).bitwiseOR(i.cast("long")),
    )
    hashed = split.withColumn("windows", F.sort_array(keyed))
    half = lambda window: F.shiftright(window, 32)
    alike = F.filter("windows", lambda w, i: (half(w) == half(F.get("windows", i + 1))) | (half(w) == half(F.get("windows", i - 1))))
    position = lambda window: window.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")
    compared = hashed.withColumn("windows", alike).withColumn(
        "windows",
        F.sort_array(F.transform("windows", lambda w: F.struct(window_hash(position(w)).alias("hash"), position(w).alias("at")))),
    )
    same = lambda w, i: w["hash"] == F.get("windows", i)["hash"]
    repeated = F.filter("windows", lambda w, i: same(w, i + 1) | same(w, i - 1))
    starts = compared.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(F.transform(repeated, lambda w: w["at"])).alias("starts"),
    )
    # Each repeated window adds its words up to the next one's start.
    covered = F.aggregate(
        F.transform("starts", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("starts", i + 1) - at, F.lit(3)))),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("starts")


def rule_ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per document: ``row`` (the input row), the measurements, and ``failures``, the
    bitmask of the failed rules."""
    measured = _measured(docs, text_col)
    bits = [F.when(failed, F.lit(1 << bit)).otherwise(F.lit(0)) for bit, failed in enumerate(rules().values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def passes(policy: Policy, failures: str = "failures") -> Column:
    """Whether a ledger row is kept under ``policy``."""
    return F.col(failures).bitwiseAND(F.lit(policy.mask())) == 0


def keep_passing(docs: DataFrame, policy: Policy = STANDARD, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``policy`` keeps, with their own columns."""
    # Exploding no row or one keeps the rules where they are; a filter would be pushed below the
    # measurements and take them anew for every word.
    kept = F.when(passes(policy), F.array("row"))
    return rule_ledger(docs, text_col).select(F.explode(kept).alias("row")).select("row.*")


def ablation(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """What each rule of ``policy`` does: documents that fail it, and documents that only it
    rejects, which would come back without it.

    The masks are counted first, so one small row per distinct mask is all that is compared.
    """
    masks = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask())).alias("mask")).agg(F.count("*").alias("n"))
    names = list(rules())
    bits = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << names.index(rule)).alias("bit")) for rule in policy.rejects])
    return (
        masks.select("mask", "n", F.explode(bits).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("mask").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("mask") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_failed_alone"),
        )
    )
