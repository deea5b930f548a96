"""Nested-schema helpers: reading an inferred JSON schema, merging, flattening."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import types as T

_TOKEN = re.compile(r"\s*(`(?:[^`]|``)*`|[A-Za-z_][A-Za-z0-9_]*|\d+|[<>(),:])")

_ATOMIC = {
    "BIGINT": T.LongType(), "INT": T.LongType(), "SMALLINT": T.LongType(), "TINYINT": T.LongType(),
    "DOUBLE": T.DoubleType(), "FLOAT": T.DoubleType(), "DECIMAL": T.DoubleType(),
    "BOOLEAN": T.BooleanType(), "STRING": T.StringType(),
    # A value whose type differs between documents is kept as text.
    "VARIANT": T.StringType(),
    # Always null: no type is known yet.
    "VOID": T.NullType(),
}


def _tokens(text: str) -> list[str]:
    out, pos = [], 0
    text = text.strip()
    while pos < len(text):
        m = _TOKEN.match(text, pos)
        if not m:
            raise ValueError(f"cannot read schema near: {text[pos:pos + 40]!r}")
        out.append(m.group(1))
        pos = m.end()
    return out


def variant_schema_to_type(text: str) -> T.DataType:
    """Turn the text of ``schema_of_variant(_agg)`` into a Spark type.

    Objects become structs, numbers with a fraction doubles, conflicting
    types text, and always-null values ``NullType`` (see ``merge_types``).
    """
    tokens = _tokens(text)
    pos = 0

    def take(expected: str | None = None) -> str:
        nonlocal pos
        tok = tokens[pos]
        if expected is not None and tok.upper() != expected:
            raise ValueError(f"expected {expected}, got {tok!r}")
        pos += 1
        return tok

    def name() -> str:
        tok = take()
        if tok.startswith("`"):
            return tok[1:-1].replace("``", "`")
        return tok

    def parse() -> T.DataType:
        word = take().upper()
        if word == "OBJECT":
            take("<")
            fields = []
            while tokens[pos] != ">":
                field_name = name()
                take(":")
                fields.append(T.StructField(field_name, parse()))
                if tokens[pos] == ",":
                    take(",")
            take(">")
            return T.StructType(fields)
        if word == "ARRAY":
            take("<")
            element = parse()
            take(">")
            return T.ArrayType(element)
        if word == "DECIMAL" and pos < len(tokens) and tokens[pos] == "(":
            take("(")
            take()
            take(",")
            take()
            take(")")
        return _ATOMIC.get(word, T.StringType())

    result = parse()
    if pos != len(tokens):
        raise ValueError(f"unexpected trailing schema text: {tokens[pos:]}")
    return result


def merge_types(declared: T.DataType | None, inferred: T.DataType | None) -> T.DataType:
    """Declared fields keep their order and type; inferred fields are appended.

    A declared leaf that is text in any document becomes text, and a whole
    number that has a fraction in any document becomes a double. Types still
    unknown (always null) become text.
    """
    if declared is None:
        return _fill_null(inferred)
    if inferred is None or isinstance(inferred, T.NullType):
        return declared
    if isinstance(declared, T.StructType) and isinstance(inferred, T.StructType):
        known = {f.name: f.dataType for f in inferred.fields}
        fields = [T.StructField(f.name, merge_types(f.dataType, known.get(f.name))) for f in declared.fields]
        extras = [T.StructField(f.name, _fill_null(f.dataType)) for f in inferred.fields
                  if f.name not in declared.names]
        return T.StructType(fields + extras)
    if isinstance(declared, T.ArrayType) and isinstance(inferred, T.ArrayType):
        return T.ArrayType(merge_types(declared.elementType, inferred.elementType))
    if isinstance(inferred, T.StringType) and not isinstance(declared, (T.StructType, T.ArrayType)):
        return T.StringType()
    if isinstance(declared, T.LongType) and isinstance(inferred, (T.DoubleType, T.DecimalType)):
        return T.DoubleType()
    return declared


def _fill_null(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.NullType):
        return T.StringType()
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _fill_null(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_fill_null(dtype.elementType))
    return dtype


def flatten(column: Column, dtype: T.DataType, prefix: str = "", skip: tuple[str, ...] = ()) -> list[Column]:
    """Leaf columns of a struct, named by their path joined with ``_``.

    Arrays and scalars are leaves; the leaves of a null struct are null.
    Raises when two paths flatten to the same name.
    """
    out: list[tuple[str, Column]] = []

    def walk(col: Column, typ: T.DataType, path: str) -> None:
        if isinstance(typ, T.StructType):
            for field in typ.fields:
                if not path and field.name in skip:
                    continue
                walk(col[field.name], field.dataType, f"{path}_{field.name}" if path else field.name)
        else:
            out.append((path, col))

    walk(column, dtype, prefix)
    names = [n for n, _ in out]
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise ValueError(f"flattened names collide: {clashes}")
    return [c.alias(n) for n, c in out]
