"""Exact duplicates by content-defined chunk recipes.

A text is cut into chunks at places its own content decides. Chunks are deduplicated into a store that
compares their bytes, which proves that each chunk identifier stands for one content. A document is then
the ordered list of its chunk identifiers, its recipe, and equal texts are equal recipes: long texts are
never moved or compared again. Only DataFrame functions run here.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchtrace.llm.common import checkpointed, lower_ascii

# A chunk ends at the first sentence or line end after 1024 characters, or else after 8192.
CHUNK = r"(?s).{1023,8191}?[.!?\n]|.{1,8192}"


def chunks(text: Column) -> Column:
    """The chunks of ``text`` in order; together they are the whole text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def chunk_id(chunk: Column, salt: int) -> Column:
    """A 16-byte identifier of a chunk's content."""
    return F.unhex(F.md5(F.concat(F.lit(str(salt)), chunk)))


def chunk_store(texts: DataFrame, salt: int = 0) -> DataFrame:
    """Each distinct chunk of column ``text`` once: ``chunk_id, chunk, uses``.

    Copies are counted where they are read, so a chunk that very many documents share costs one row a task.
    """
    each = texts.select(F.explode(chunks(F.col("text"))).alias("chunk"))
    return (each.groupBy(chunk_id(F.col("chunk"), salt).alias("chunk_id"), "chunk")
            .agg(F.count(F.lit(1)).alias("uses")))


def verified_salt(texts: DataFrame) -> int:
    """The first salt under which no two different chunks of ``texts`` have the same identifier."""
    for salt in count():
        contents = chunk_store(texts, salt).groupBy("chunk_id").count()
        if contents.filter("count > 1").isEmpty():
            return salt


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal when A-Z are lower-cased.

    Needs ``doc_id`` and ``text``; other columns pass through unless they have the name of a result column.
    Adds ``keep_id`` (the largest doc_id of the group), ``group_size``, ``kept`` (true for exactly one row of
    a group, also if rows repeat) and ``text_sha256`` of the lower-cased text. A null text counts as empty,
    and null ids rank below all others. An empty table gives an empty result.
    """
    results = ("keep_id", "group_size", "kept", "text_sha256")
    others = [c for c in docs.columns if c not in ("text", *results)]
    texts = docs.select(*others, lower_ascii(F.coalesce("text", F.lit(""))).alias("text"))
    salt = verified_salt(texts.select("text"))
    recipes = checkpointed(texts.select(
        F.struct(*others).alias("row"), F.col("doc_id").alias("id"),
        F.monotonically_increasing_id().alias("row_no"),
        F.transform(chunks(F.col("text")), lambda c: chunk_id(c, salt)).alias("recipe"),
        F.sha2("text", 256).alias("text_sha256")))
    # A text that occurs once needs no partner in the join. The groups are kept first, so that the join gets both
    # sides as plain shuffles and Spark can split the rows of a very large group.
    groups = checkpointed(recipes.groupBy("recipe")
                          .agg(F.count(F.lit(1)).alias("group_size"), F.max(F.struct("id", "row_no")).alias("last"))
                          .filter("group_size > 1"))
    return recipes.join(groups, "recipe", "left").select(
        "row.*",
        F.when(F.col("last").isNull(), F.col("id")).otherwise(F.col("last.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row_no") == F.col("last.row_no"), F.lit(True)).alias("kept"),
        "text_sha256")
