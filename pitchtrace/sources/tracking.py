"""Parsing and validating raw tracking lines.

Each non-blank line of a tracking file is one JSON frame record, and nothing
else. Lines are parsed once against the declared record schema, which also
tells whether a line is good; only bad lines are looked at again for the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchtrace import schemas
from pitchtrace.functions.json_text import is_json_object, object_of, read_listed

# Reasons a line is rejected, in the order they are checked.
REASONS = ("not_json", "bad_type", "null_frame", "null_possession", "null_corners",
           "corner_count", "null_data")


def _retyped(dtype: T.DataType, types: dict[type, T.DataType]) -> T.DataType:
    """``dtype`` with every field of a type in ``types`` replaced."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _retyped(f.dataType, types)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_retyped(dtype.elementType, types))
    return types.get(type(dtype), dtype)


# Read as text, a number or an object would pass for one. A variant remembers what it was.
TYPED_RECORD = _retyped(schemas.FRAME_RECORD, {T.StringType: T.VariantType()})
# Whole numbers written with a fraction or an exponent (1.0, 1e0): decimals keep all digits, but also take
# numbers in quotes, which doubles reject.
EXACT_RECORD = _retyped(TYPED_RECORD, {T.LongType: T.DecimalType(38, 18)})
ROUGH_RECORD = _retyped(TYPED_RECORD, {T.LongType: T.DoubleType()})


def is_blank(line: Column) -> Column:
    """Empty or only white space (space, tab, CR, LF, FF, VT)."""
    return F.regexp_like(line, F.lit(r"^\s*$"))


def parse_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Drop blank lines and add ``record``, the struct parsed from the line, and ``readable``.

    ``readable`` is false if the line is not one JSON object that fits the record schema. Only lines that hold
    a whole number with a fraction or exponent are parsed more than once. The results are outputs of generators: the
    optimizer moves plain expressions into every filter and join condition that reads them, and would parse a
    line once for each.
    """
    line = F.col(line_col)
    listed = (lines.where(~is_blank(line))
              .withColumn("listed", F.explode(F.array(read_listed(line, TYPED_RECORD)))))
    record, readable = object_of(F.col("listed"), line)
    found = F.when(readable, _parsed(record, _fits(record))).otherwise(_parsed(*_with_fractions(line)))
    return (listed.withColumn("parsed", F.explode(F.array(found)))
            .withColumns({"record": F.col("parsed.record"), "readable": F.col("parsed.readable")}).drop("listed", "parsed"))


def _parsed(record: Column, readable: Column) -> Column:
    fields = F.struct(*(record[f.name].try_cast(f.dataType).alias(f.name) for f in schemas.FRAME_RECORD.fields))
    return F.struct(fields.alias("record"), F.coalesce(readable, F.lit(False)).alias("readable"))


def _fits(record: Column) -> Column:
    """Whether text fields hold text or null, and no element of ``data`` is null."""
    texts = [record["timestamp"], record["possession"]["group"]]
    checks = [F.coalesce(F.schema_of_variant(t).isin("STRING", "VOID"), F.lit(True)) for t in texts]
    return checks[0] & checks[1] & ~F.coalesce(F.exists(record["data"], lambda o: o.isNull()), F.lit(False))


def _with_fractions(line: Column) -> tuple[Column, Column]:
    """As ``object_of``, for lines whose whole numbers may have a fraction of zero or an exponent."""
    record, readable = object_of(read_listed(line, EXACT_RECORD), line)
    _, numbers = object_of(read_listed(line, ROUGH_RECORD), line)
    values = F.concat(F.array(record["frame"], record["period"], record["possession"]["trackable_object"]),
                      *(F.coalesce(record["data"][name], F.array()) for name in ("track_id", "trackable_object")))
    whole = F.forall(values, lambda v: F.coalesce(v.try_cast("bigint") == v, v.isNull()))
    return record, readable & numbers & whole & _fits(record)


def rejection_reason(record: Column, line: Column, checks: tuple[str, ...] = REASONS) -> Column:
    """The first failing check of a parsed line, or null for a good line.

    ``not_json``: not a complete JSON object. ``bad_type``: an object whose
    fields do not fit the record schema (for example a text frame number).
    Then null frame, possession, corner list, a list of 1 to 7 corners, and
    null data. The JSON check runs only on lines that failed to parse; the
    others run only when named in ``checks``.
    """
    corners = record["image_corners_projection"]
    n_corners = F.size(corners)
    tests = {
        "null_frame": record["frame"].isNull(),
        "null_possession": record["possession"].isNull(),
        "null_corners": corners.isNull(),
        "corner_count": (n_corners >= 1) & (n_corners <= 7),
        "null_data": record["data"].isNull(),
    }
    reason = parse_failure(line)
    for name in REASONS[2:]:
        if name in checks:
            reason = reason.when(tests[name], F.lit(name))
    return reason


def parse_failure(line: Column) -> Column:
    """Reason a line of ``parse_records`` could not be read at all (not JSON / wrong types), else null."""
    return F.when(~F.col("readable"), F.when(is_json_object(line), F.lit("bad_type")).otherwise(F.lit("not_json")))


def fail_on(df: DataFrame, reason: Column, what: str) -> DataFrame:
    """Keep every row but raise as soon as a row has a non-null ``reason``.

    Written as a filter so column pruning cannot remove the check. The
    condition also reads ``match_id``, which comes from the manifest side of
    the line selection, so the optimizer cannot push the check below that
    join onto lines of files nobody listed.
    """
    message = F.concat(F.lit(f"{what}: "), reason, F.lit(" in "),
                       F.coalesce(F.col("file_name"), F.lit("?")), F.lit(" line "),
                       F.coalesce(F.col("line_no").cast("string"), F.lit("?")))
    ok = reason.isNull() | F.col("match_id").isNull()
    return df.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))


def tracking_scan(selected: DataFrame, strict: bool = True) -> DataFrame:
    """Nested frame records of selected lines (match_id, file_name, line_no, line).

    One row per non-blank line, repeats included, with the listed match id
    and the record's fields. With ``strict`` a line that is not a JSON object
    (or does not fit the schema) fails the query.
    """
    parsed = parse_records(selected)
    if strict:
        parsed = fail_on(parsed, parse_failure(F.col("line")), "malformed tracking line")
    return parsed.select(
        "match_id",
        *[F.col("record")[f.name].alias(f.name) for f in schemas.FRAME_RECORD.fields],
    )


# Checks that make a frame row impossible to build, and those a corner projection needs.
FRAME_CHECKS = ("null_possession", "null_corners", "corner_count")
CORNER_CHECKS = ("null_corners", "corner_count")


def validated_scan(selected: DataFrame, checks: tuple[str, ...] = REASONS) -> DataFrame:
    """As ``tracking_scan`` but the named checks (all ingest checks by default) must pass, or the query fails."""
    parsed = parse_records(selected)
    parsed = fail_on(parsed, rejection_reason(F.col("record"), F.col("line"), checks), "rejected tracking line")
    return parsed.select(
        "match_id", "file_name", "line_no",
        *[F.col("record")[f.name].alias(f.name) for f in schemas.FRAME_RECORD.fields],
    )


def line_rejections(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, reason) for every non-blank line ingest would reject."""
    parsed = parse_records(lines)
    reason = rejection_reason(F.col("record"), F.col("line"))
    return (parsed.select("file_name", "line_no", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
