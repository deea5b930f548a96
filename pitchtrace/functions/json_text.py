"""Reading text that must be exactly one JSON object.

JSON readers stop after the first value of a text, so what follows it would go unnoticed. The text is therefore read as
the middle element of a list between two hashes of the text: if anything follows the object, they aren't where they
should be.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
STRICT = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE",
          "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _hash(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _listed(text: Column) -> Column:
    mark = F.concat(F.lit('{"text_hash":"'), _hash(text), F.lit('"}'))
    return F.concat(F.lit('{"list":['), mark, F.lit(","), text, F.lit(","), mark, F.lit("]}"))


def read_listed(text: Column, schema: T.StructType) -> Column:
    """``text`` read with ``schema`` in its list; see ``object_of``. This is the only parse."""
    element = T.StructType([*schema.fields, T.StructField("text_hash", T.StringType())])
    return F.from_json(_listed(text), T.StructType([
        T.StructField("list", T.ArrayType(element)), T.StructField(CORRUPT, T.StringType())]), STRICT)


def object_of(listed: Column, text: Column) -> tuple[Column, Column]:
    """The object that ``read_listed`` found, and whether ``text`` is that object and fits the schema."""
    found = listed["list"]
    first, middle, last = (F.get(found, F.lit(i)) for i in range(3))
    whole = (listed[CORRUPT].isNull() & (F.size(found) == 3) & middle.isNotNull()
             & (first["text_hash"] == _hash(text)) & (last["text_hash"] == _hash(text)))
    return middle, F.coalesce(whole, F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object and nothing else, false otherwise (also for null text)."""
    listed = F.try_parse_json(_listed(text))
    return F.coalesce(
        F.schema_of_variant(F.try_variant_get(listed, "$.list[1]", "variant")).startswith("OBJECT")
        & (F.try_variant_get(listed, "$.list[0].text_hash", "string") == _hash(text))
        & (F.try_variant_get(listed, "$.list[2].text_hash", "string") == _hash(text)), F.lit(False))
