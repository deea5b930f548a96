"""From raw documents to packed training sequences, one stage after the other.

Every stage takes what the stage before it kept. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchtrace.llm import exact_dedup, language, mixing, packing, simhash
from pitchtrace.llm.common import broadcast_if_small, checkpointed
from pitchtrace.llm.tokens import tokenizer_json

LEAST_SHARE = 0.5
JUDGED_BYTES = 200
CACHED_WORDS = 300_000  # workers still hold memory from the stages before
END_ID = 2


def _keyed(docs: DataFrame) -> DataFrame:
    """What the operators need of each document, with a hash of its text that tells apart rows of one id."""
    return docs.select("doc_id", "text", "source", F.xxhash64("text").alias("text_key"))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id and text hash are in ``dropped``."""
    keys = dropped.select(F.col("doc_id").alias("dropped_id"), "text_key").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"))
    same = rows.text_key.eqNullSafe(keys.text_key) & F.col("row.doc_id").eqNullSafe(F.col("dropped_id"))
    return rows.join(broadcast_if_small(keys), same, "left_anti").select("row.*")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the languages that the labelled documents have, in one of them or in several.

    A document goes if it has no letter, or if known languages explain less than half of it and leave 200 bytes or more
    unexplained: a shorter stretch, such as a name or a line of code, is too little to judge by. If no document has a
    label, all stay.
    """
    model = language.train(docs)
    if not model.languages:
        return docs
    found = docs.select(F.struct("*").alias("row"), language.detect_known_share(model, F.col("text")).alias("known"))
    unexplained = (1 - F.col("known")) * F.octet_length("row.text")
    return found.filter((F.col("known") >= LEAST_SHARE) | (unexplained < JUDGED_BYTES)).select("row.*")


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text. Rows that repeat id and text are one document."""
    groups = checkpointed(exact_dedup.exact_duplicates(_keyed(docs).drop("source")).select("doc_id", "text_key", "kept"))
    by_row = groups.groupBy("doc_id", "text_key").agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
    single = _without(docs, by_row.filter("not kept"))
    if by_row.filter("kept and rows > 1").isEmpty():
        return single
    return single.dropDuplicates(["doc_id", "text"])


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near duplicates. Null texts and texts without words are alike."""
    groups = checkpointed(simhash.near_duplicates(_keyed(docs).drop("source"), shingle_words=4, distance=4)
                          .select("component", F.struct("doc_id", "text_key").alias("key")))
    first = checkpointed(groups.groupBy("component").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("rows")).filter("rows > 1"))
    dropped = groups.join(first, "component").filter(~F.col("key").eqNullSafe(F.col("first")))
    return _without(docs, dropped.select("key.*"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, once or twice. Texts without words are taken like others."""
    mix = mixing.mix_sources(_keyed(docs)).groupBy("doc_id", "text_key").agg(F.max("copies").alias("copies"))
    taken = mix.filter("copies > 0").select(F.col("doc_id").alias("taken_id"), "text_key", "copies")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"))
    same = (rows.text_key == taken.text_key) & F.col("row.doc_id").eqNullSafe(F.col("taken_id"))
    return (rows.join(taken, same)
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select("row.*"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 4096, each stretch of them holding the sources in proportion."""
    return packing.pack(docs, tokenizer_json("word_bpe_49k.json"), END_ID, cached_words=CACHED_WORDS)


STAGES = [
    ("language", known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("mix", mixed_sources),
    ("pack", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of Parquet tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if i + 1 < len(STAGES):
            docs = checkpointed(docs)
    return docs
