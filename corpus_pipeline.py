"""From raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

Each stage takes (spark, docs, sf_dir) and works on all rows that the stage
before it kept.  All but the last return the columns of ``docs``.  :func:`run`
writes each stage's result to the shared checkpoint folder and reads it back, so
a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm import decontaminate, mixing, quality, queries, simhash
from countwise.llm.storage import written
from countwise.session import table_path


READ = ("doc_id", "text", "source")


def _aside(docs: DataFrame) -> DataFrame:
    """The documents with all columns that no stage reads renamed, so that no result replaces them."""
    return docs.toDF(*(name if name in READ else f"__column{at}" for at, name in enumerate(docs.columns)))


def _back(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from an operator's result on ``_aside(docs)``."""
    return found.select(_aside(docs).columns).toDF(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; the trees learn from ``labels``."""
    trees = quality.fit_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return _back(quality.assess_quality(_aside(docs), trees, keep_text=True).where("kept"), docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each SimHash group: the smallest doc_id.

    Documents are told apart by id and text, so those without id are kept too;
    of rows repeated exactly, one stays.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    groups = written(simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle=3, distance=2), "groups")
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("__key")).distinct()
    repeated = groups.groupBy(F.col("doc_id").alias("__key")).count().where("count > 1").select("__key")
    kept = docs.withColumn("__key", key).join(others, "__key", "left_anti")
    # only the texts of repeated rows are grouped
    once = kept.join(repeated, "__key", "left_anti")
    return once.union(kept.join(repeated, "__key", "left_semi").dropDuplicates(["__key"])).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    found = decontaminate.find_passages(_aside(docs), spark.read.parquet(table_path(sf_dir, "benchmark")), length=10)
    return _back(found.where(F.size("hit_words") == 0), docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every document as often as the mix of sources wants it; repeats become rows."""
    mixed = mixing.mix_sources(_aside(docs), queries.SOURCE_WEIGHTS)
    copies = F.explode(F.array_repeat(F.lit(1), F.col("times").cast("int")))
    return _back(mixed.select("*", copies.alias("__copy")), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return where each document lies in them."""
    return queries.encode_and_read(spark, docs)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_by_source),
    ("token files", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
