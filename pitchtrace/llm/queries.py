"""The text operators applied to whole tables: each function takes the session and a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchtrace.llm import (exact_dedup, importance, language, mixing, packing, sharding, simhash, token_counts, token_files,
                            vectors, warc)
from pitchtrace.llm.common import broadcast_if_small, checkpointed, new_folder
from pitchtrace.llm.tokens import tokenizer_json

END_ID = 2
SHARDS = 16


def _documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet").select(*columns)


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, A-Z and a-z being equal."""
    return exact_dedup.exact_duplicates(_documents(spark, tables_dir, "doc_id", "text"))


def held_out() -> Column:
    """True for the fifth of the documents that language models are not trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document, by a model of the documents that aren't held out."""
    docs = _documents(spark, tables_dir, "doc_id", "text", "lang")
    model = language.train(docs.filter(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language.detect_language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.shares")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its record in freshly written archives says."""
    folder = new_folder(spark, "archives")
    warc.write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return warc.read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(_documents(spark, tables_dir, "doc_id", "text"), shingle_words=4, distance=4)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from each document."""
    return mixing.mix_sources(_documents(spark, tables_dir, "doc_id", "text", "source")).drop("source", "copies")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences, with a checksum of each piece's ids."""
    docs = _documents(spark, tables_dir, "doc_id", "text", "source")
    return (packing.pack(docs, tokenizer_json("word_bpe_49k.json"), END_ID)
            .withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(_documents(spark, tables_dir, "doc_id", "text"), tokenizer_json("byte_bpe_50k.json"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document in freshly written token files, as read back from them."""
    folder = new_folder(spark, "token-files")
    token_files.write_token_files(_documents(spark, tables_dir, "doc_id", "text"), folder,
                                  tokenizer_json("byte_bpe_50k.json"), END_ID)
    read = checkpointed(token_files.read_token_files(spark, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (read.groupBy("file").agg(F.sum("tokens").alias("tokens"))
             .select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base")))
    return read.join(broadcast_if_small(files), "file").select(
        "doc_id", (F.col("base") + F.col("before")).alias("start"), F.col("tokens").alias("n_tokens"), "ids_crc32")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard and a slot for every document; shards differ by one document at most."""
    docs = _documents(spark, tables_dir, "doc_id", "text", "source").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return sharding.interleaved_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn so that their word pairs resemble the benchmark's; all documents are scored."""
    target = spark.read.parquet(f"{tables_dir}/benchmark.parquet").select("text")
    return importance.resample(_documents(spark, tables_dir, "doc_id", "text"), target, percent=25, least_words=20, seed=7)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with the number of others at a cosine of 0.95 or more, and the group that such links connect."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    return vectors.near_duplicates(rows, "vec_id", "embedding", least_cosine=0.95)
