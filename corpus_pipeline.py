"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, root)``, works on every document that the stage before it kept, and
returns a DataFrame.  Between stages the documents are stored as Parquet under the cluster's shared
folder, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm import decontamination, near_duplicates, personal_data, quality_rules, source_mix
from stratum.llm.text import word_count
from stratum.session import new_location
from stratum.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the standard quality rules."""
    return quality_rules.keep_passing(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without much benchmark text."""
    return decontamination.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the mix takes, with ``size`` in words, their source's ``target``,
    ``epochs`` (how often each is read) and ``taken``.  They replace columns of the same names."""
    key = ["doc_id", "source", "size"]
    mixed = source_mix.mix(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    # Rows that agree in all three share out the epochs that the mix gives them.
    plan = mixed.groupBy(*key).agg(F.first("target").alias("target"), F.sort_array(F.collect_list("epochs"), asc=False).alias("epochs"))
    own = docs.select(*[c for c in docs.columns if c not in ("target", "epochs", "taken")]).withColumn("size", word_count(F.col("text")))
    same = F.expr("d.doc_id <=> p.doc_id and d.source <=> p.source and d.size = p.size")
    planned = own.alias("d").join(plan.where("epochs[0] > 0").alias("p"), same).select("d.*", "target", "epochs")
    number = F.row_number().over(Window.partitionBy(*key).orderBy(F.xxhash64("text")))
    single = planned.where(F.size("epochs") == 1).withColumn("epochs", F.col("epochs")[0])
    several = planned.where(F.size("epochs") > 1).withColumn("epochs", F.element_at("epochs", number))
    return single.union(several).where("epochs > 0").withColumn("taken", F.col("epochs") * F.col("size"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        stored = new_location(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
