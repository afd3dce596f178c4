"""Schema-on-read with rescue.

A landed document is parsed against a fixed nested schema. A document that does not fit is
not dropped and does not fail the job: it gets a reason and, for unknown keys, the offending
paths, so that it can be quarantined and replayed later.

Reasons, checked in this order:

* ``malformed``      the text is not JSON, or an object repeats a key;
* ``type_mismatch``  a value has the wrong JSON type for its field (text or a fraction where a
                     bigint is due, an object where an array is due, a top level that is not an
                     object). Only a number may stand where text is due; it is read as its text;
* ``unknown_field``  a key that the schema does not name, compared case-sensitively.

Everything is built from Spark expressions: ``try_parse_json`` finds malformed text,
trailing values and repeated keys,
``from_json`` with a corrupt-record column finds type mismatches, and the unknown-key walk
casts the parsed variant to maps level by level while the plan is built from the schema.

Nearly all documents fit, and one look at the type of the whole document (``schema_of_variant``)
proves it. Only the others are walked field by field.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The fixed schema of one race document. Every field is nullable.
# `races` is a single struct; `circuit` is an array of which element 0 is used; the team key
# `firstAppareance` is spelled as the source API spells it.
RACE_DOCUMENT_DDL = """
api string, url string, limit bigint, offset bigint, total bigint, season bigint,
races struct<
  raceId: string, raceName: string, round: string, date: string, time: string, url: string,
  circuit: array<struct<
    circuitId: string, circuitName: string, city: string, country: string, circuitLength: string,
    corners: bigint, firstParticipationYear: bigint, lapRecord: string, fastestLapDriverId: string,
    fastestLapTeamId: string, fastestLapYear: bigint, url: string>>,
  results: array<struct<
    position: string, grid: string, points: bigint, time: string, fastLap: string, retired: string,
    driver: struct<
      driverId: string, name: string, surname: string, shortName: string, nationality: string,
      birthday: string, number: bigint, url: string>,
    team: struct<
      teamId: string, teamName: string, nationality: string, firstAppareance: bigint,
      constructorsChampionships: bigint, driversChampionships: bigint, url: string>>>>
"""

_CORRUPT = "_corrupt_record"

REASON_MALFORMED = "malformed"
REASON_TYPE_MISMATCH = "type_mismatch"
REASON_UNKNOWN_FIELD = "unknown_field"


def race_document_schema(points_type: str = "bigint") -> T.StructType:
    """The race document schema; ``points_type='double'`` widens result points to allow fractions."""
    schema = T.StructType.fromDDL(RACE_DOCUMENT_DDL.replace("\n", " "))
    if points_type == "bigint":
        return schema
    return _replace_type(schema, ("races", "results", "points"), T._parse_datatype_string(points_type))


def _replace_type(dt: T.DataType, path: tuple[str, ...], new: T.DataType) -> T.DataType:
    if not path:
        return new
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_replace_type(dt.elementType, path, new), dt.containsNull)
    assert isinstance(dt, T.StructType)
    fields = [
        T.StructField(f.name, _replace_type(f.dataType, path[1:], new), f.nullable) if f.name == path[0] else f
        for f in dt.fields
    ]
    return T.StructType(fields)


_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _unknown_paths(obj: Column, st: T.StructType, prefix: str, new_keys: bool) -> Column:
    """Outermost unknown keys of ``obj`` (a variant object cast to a map; type ``st``) as paths.

    Arrays of objects are cast straight to arrays of maps, so each element is copied once.
    """
    expected = F.array(*[F.lit(f.name) for f in st.fields])
    keys = F.array_except(F.coalesce(F.map_keys(obj), F.array().cast("array<string>")), expected)
    if new_keys:
        spelt_alike = [f.name.translate(str.maketrans(_UPPER, _LOWER)) for f in st.fields]
        keys = F.filter(keys, lambda k: F.translate(k, _UPPER, _LOWER).isin(spelt_alike))
    own = F.transform(keys, lambda k: F.concat(F.lit(prefix), k))
    parts = [own]
    for f in st.fields:
        dt = f.dataType
        if isinstance(dt, T.StructType):
            child = obj.getItem(f.name).try_cast("map<string,variant>")
            parts.append(_unknown_paths(child, dt, f"{prefix}{f.name}.", new_keys))
        elif isinstance(dt, T.ArrayType) and isinstance(dt.elementType, T.StructType):
            items = obj.getItem(f.name).try_cast("array<map<string,variant>>")
            nested = F.flatten(F.transform(items, _element_walker(dt.elementType, f"{prefix}{f.name}[].", new_keys)))
            parts.append(F.coalesce(nested, F.array().cast("array<string>")))
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def _element_walker(st: T.StructType, prefix: str, new_keys: bool):
    def walk(e: Column) -> Column:
        return _unknown_paths(e, st, prefix, new_keys)
    return walk


def _wrong_type(obj: Column, st: T.StructType) -> Column:
    """Whether a field of ``obj`` (as in ``_unknown_paths``) has a JSON type that ``from_json`` would let pass:
    a boolean, object or array where text is due, or text where a number is due."""
    checks = []
    for f in st.fields:
        dt = f.dataType
        value = obj.getItem(f.name)
        if isinstance(dt, T.StructType):
            checks.append(_wrong_type(value.try_cast("map<string,variant>"), dt))
        elif isinstance(dt, T.ArrayType):
            checks.append(F.exists(value.try_cast("array<map<string,variant>>"), _type_checker(dt.elementType)))
        else:
            wrong = "^(BOOLEAN|OBJECT|ARRAY)" if isinstance(dt, T.StringType) else "^STRING"
            checks.append(F.schema_of_variant(value).rlike(wrong))
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in checks])


def _type_checker(st: T.StructType):
    def check(e: Column) -> Column:
        return _wrong_type(e, st)
    return check


_NUMBER = r"BIGINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\)"


def _plain_type(dt: T.DataType) -> str:
    """A pattern of the ``schema_of_variant`` texts of values that fit ``dt`` beyond doubt.

    Those texts list the keys of an object in code-point order and quote unusual ones.
    """
    if isinstance(dt, T.StructType):
        fields = sorted(dt.fields, key=lambda f: f.name)
        return "(?:VOID|OBJECT<" + "".join(f"(?:{f.name}: {_plain_type(f.dataType)}(?:, |(?=>)))?" for f in fields) + ">)"
    if isinstance(dt, T.ArrayType):
        return f"(?:VOID|ARRAY<{_plain_type(dt.elementType)}>)"
    if isinstance(dt, T.LongType):
        return "(?:VOID|BIGINT)"
    return f"(?:VOID|{_NUMBER}{'|STRING' if isinstance(dt, T.StringType) else ''})"


def parse_with_rescue(df: DataFrame, text_col: str = "value", schema: T.StructType | None = None,
                      doc_col: str = "doc", new_keys: bool = False) -> DataFrame:
    """Parse ``text_col`` against ``schema``; add ``doc`` (NULL unless the document fits),
    ``reason`` and ``fields`` (sorted distinct unknown-key paths, empty for other reasons).

    With ``new_keys`` unknown keys are ignored, except for those that differ from a key of the schema
    only in the case of ASCII letters: they look like a misspelt field, whose value would be lost."""
    schema = schema or race_document_schema()
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(_CORRUPT, T.StringType())])
    text = F.col(text_col)
    # Parsed inside brackets, the text is exactly one JSON value when it gives one element:
    # '{..} {..}' fails to parse and '{..}, {..}' gives two. Repeated keys also fail the parse.
    values = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).try_cast("array<variant>")
    parsed = F.from_json(text, with_corrupt, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT})
    # A column of its own, so that the text is parsed once for its size and its element.
    out = df.withColumn("__values", values).withColumn("__v", F.when(F.size("__values") == 1, F.get("__values", F.lit(0))))
    out = out.drop("__values").withColumn("__j", parsed)
    malformed = F.col("__v").isNull()
    unparsed = F.col("__j").isNull() | F.col(f"__j.{_CORRUPT}").isNotNull()
    # Decided here for nearly every document; the steps below walk only those that are still open.
    plain = ~unparsed & F.schema_of_variant("__v").rlike(f"^{_plain_type(schema)}$")
    out = out.withColumn("__open", ~malformed & ~F.coalesce(plain, F.lit(False)))
    objects = F.col("__v").try_cast("map<string,variant>")
    out = out.withColumn("__mismatch", F.when(F.col("__open"), unparsed | _wrong_type(objects, schema)).otherwise(False))
    unknown = F.array_sort(F.array_distinct(_unknown_paths(objects, schema, "", new_keys)))
    empty = F.array().cast("array<string>")
    out = out.withColumn(
        "fields", F.when(F.col("__open") & ~F.col("__mismatch"), unknown).otherwise(empty)
    ).withColumn(
        "reason",
        F.when(malformed, F.lit(REASON_MALFORMED))
        .when(F.col("__mismatch"), F.lit(REASON_TYPE_MISMATCH))
        .when(F.size("fields") > 0, F.lit(REASON_UNKNOWN_FIELD)),
    )
    out = out.withColumn(doc_col, F.when(F.col("reason").isNull(), F.col("__j").dropFields(_CORRUPT)))
    return out.drop("__v", "__j", "__open", "__mismatch")
