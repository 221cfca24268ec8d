"""Ready-made queries ``(spark, tables_dir) -> DataFrame`` over the document tables.

Each applies one operator of this package with production settings to a whole
table and returns one row per document (page, conversation).
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm import (
    byte_pairs, decontaminate, divergence, language_model, licenses, manifest, mixing, quality, repeats, simhash, token_files, warc,
)
from countwise.session import run_folder, table_path

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document, and whether fixed rules and fitted trees keep it."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    trees = quality.fit_quality(docs, _table(spark, tables_dir, "labels"))
    return quality.assess_quality(docs, trees)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, distance=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, _table(spark, tables_dir, "benchmark"), length=10)
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("bigint").alias("n_hit"), F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources with weights 5, 2, 1 takes from every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs, SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def encode_and_read(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write documents as token files under the checkpoint folder and read them back.

    The tokenizer file lies in the folder that TOKENIZER_DIR names.
    """
    folder = run_folder(spark, "token-files")
    token_files.write_token_files(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), end_id=1)
    return token_files.read_token_files(spark, folder)


def token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's token ids start in the written files, how many they are, and their checksum."""
    return encode_and_read(spark, _table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back: its payload's size and digest, and what it revisits."""
    folder = run_folder(spark, "archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), folder)
    page = lambda column: F.nullif(F.regexp_extract(column, "^urn:page:(.*)$", 1), F.lit("")).cast("bigint")
    return warc.read_archives(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier ones hold."""
    cut = repeats.remove_repeats(_table(spark, tables_dir, "documents"), length=50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document; a seventh of them is held out of training."""
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(7)) == 2
    scored = language_model.score_texts(_table(spark, tables_dir, "documents"), learn=~held_out)
    return scored.withColumn("learned", ~F.col("learned")).withColumnRenamed("learned", "held_out")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every document names, with the share of the notice that it holds."""
    return licenses.find_licenses(_table(spark, tables_dir, "documents"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a Merkle tree of all, and whether its proof holds after a trial change.

    The trial puts the text of a third of the documents into lower case; their proofs must then fail.
    """
    docs = _table(spark, tables_dir, "documents")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaf = manifest.record_digest(*fields, F.col("text"))
    changed = manifest.record_digest(*fields, F.translate("text", string.ascii_uppercase, string.ascii_lowercase))
    tried = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, changed).otherwise(leaf)
    records = docs.select("doc_id", "lang", leaf.alias("leaf"), tried.alias("tried"))
    proven = manifest.build_manifest(records, F.col("leaf"), part=F.col("lang"), key=F.col("doc_id"))
    folded = proven.withColumn("folded_root", manifest.fold(F.col("record.tried"), F.col("proof")))
    return folded.select(
        "record.doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def byte_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text as byte-level token ids and decoded again: their number and the digests of both.

    The vocabulary lies in the folder that TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    encoded = _table(spark, tables_dir, "documents").select("doc_id", byte_pairs.encoder(vocabulary)("text").alias("ids"))
    decoded = encoded.withColumn("text", byte_pairs.decoder(vocabulary)("ids"))
    return decoded.select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ from each other, and the terms that mark each of them."""
    return divergence.audit_sources(_table(spark, tables_dir, "documents"), min_docs=3, top_terms=200)
