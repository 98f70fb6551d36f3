"""The text operators applied to the stored tables, with the settings used in production.

Each function takes ``(spark, root)`` and returns one row per document, page or stated key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import (
    decontamination,
    divergence,
    language,
    main_text,
    near_duplicates,
    personal_data,
    quality_classifier,
    quality_rules,
    repeated_passages,
    resampling,
    secrets,
    shards,
    source_mix,
)
from stratum.llm.text import count_of, listed, word_count
from stratum.sources.tables import read_table


def quality_rule_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failure bits and the standard policy's verdict for every document."""
    ledger = quality_rules.rule_ledger(read_table(spark, root, "documents").select("doc_id", "text"))
    return ledger.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(quality_rules.BASE)).alias("base_failed"),
        quality_rules.passes(quality_rules.STANDARD).alias("kept"),
        "failures",
    )


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document the mix takes: sources weigh 5, 2, 1 in turn and share one and a
    half times all words, none more than twice its own."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return source_mix.mix(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "epochs")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document: counts and digest of the strong matches, and all spans."""
    found = secrets.find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select(
        "row.doc_id",
        *[count_of(F.col("strong"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(F.col("strong")), 256).alias("base_sha256"),
        listed(F.sort_array(F.concat("strong", "linked"))).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and digest of the fixed patterns, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select(
        "row.doc_id",
        *[count_of(F.col("fixed"), kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        F.sha2(listed(F.col("fixed")), 256).alias("base_sha256"),
        listed(F.concat("fixed", "discovered")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document occurs in benchmark items, and in which."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark(docs, read_table(spark, root, "benchmark"))
    return found.select(
        "row.doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document.  A third of the ids, by hash, is held out of training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = quality_classifier.train(docs.where(~held_out), read_table(spark, root, "labels").where(~held_out))
    scored = quality_classifier.with_score(docs.withColumn("held_out", held_out), model)
    return scored.select("row.doc_id", "row.held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document.  A fifth of the ids, by hash, is held out of the samples."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    detected = language.detector(language.learn(docs.where(~held_out)))("text")
    return docs.select("doc_id", held_out.alias("held_out"), detected.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents").select("doc_id", "text"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    found = main_text.main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("row.page_id", "row.url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def repeated_passage_cuts(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages that occur more than once."""
    cut = repeated_passages.remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return cut.select(
        "row.doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document and its place there: sixteen shards with equal bytes of text."""
    text = F.col("text").cast("binary")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    docs = read_table(spark, root, "documents").select("doc_id", size.alias("size"), F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"))
    dealt = shards.shard(docs, F.col("size"), [F.col("text_crc32"), F.col("size")])
    return dealt.select("row.*", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_resample(spark: SparkSession, root: str) -> DataFrame:
    """The importance of every document for the benchmark, and the rank of the tenth that is drawn."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = resampling.importance(docs, read_table(spark, root, "benchmark").select("text"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of each language differ from each other, and the words each uses most beyond its language."""
    return divergence.audit(read_table(spark, root, "documents").select("lang", "source", "text"))
