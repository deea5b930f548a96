"""Match documents read by Spark equal the documents as Python's JSON reader sees them."""

from __future__ import annotations

import json

import pytest

from pitchtrace.functions.structs import variant_schema_to_type
from pitchtrace.plans import jobs
from pitchtrace.sources.tables import read_table


def _plain(value):
    if hasattr(value, "asDict"):
        return {k: _plain(v) for k, v in value.asDict(recursive=False).items()}
    if isinstance(value, list):
        return [_plain(v) for v in value]
    return value


def _matches(spark_value, json_value) -> bool:
    """Spark's row equals the JSON value; fields Spark knows from other documents may be null."""
    if isinstance(json_value, dict):
        if spark_value is None:
            return False
        return all(_matches(spark_value.get(k), v) for k, v in json_value.items()) and all(
            v is None for k, v in spark_value.items() if k not in json_value)
    if isinstance(json_value, list):
        return (isinstance(spark_value, list) and len(spark_value) == len(json_value)
                and all(_matches(a, b) for a, b in zip(spark_value, json_value)))
    if isinstance(json_value, (int, float)) and not isinstance(json_value, bool) and isinstance(spark_value, str):
        return spark_value == json.dumps(json_value)
    return spark_value == json_value


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_metadata_scan_round_trips(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    scanned = {r["file_name"]: _plain(r) for r in jobs.metadata_scan(spark, tables).collect()}
    raw = {r["file_name"]: json.loads(r["document"]) for r in read_table(spark, tables, "match_documents").collect()}
    assert set(scanned) == set(raw)
    for name, doc in raw.items():
        row = dict(scanned[name])
        row.pop("file_name")
        assert _matches(row, doc), name


def test_variant_schema_text_reads_quoted_names():
    typ = variant_schema_to_type("OBJECT<```tick```: BIGINT, `a,b`: OBJECT<`c:d`: BOOLEAN>, e: ARRAY<VARIANT>, "
                                 "f: DECIMAL(21,1), n: VOID>")
    assert [f.name for f in typ.fields] == ["`tick`", "a,b", "e", "f", "n"]
    assert typ["f"].dataType.typeName() == "double"
    assert typ["e"].dataType.elementType.typeName() == "string"
    assert typ["n"].dataType.typeName() == "void"
