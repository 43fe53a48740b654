"""Column expressions that read pin records out of raw JSON text.

Everything here is a built-in Spark expression, so parsing runs inside
whole-stage code generation with no Python in the row path.

Two readings of a record exist:

* the *cleaning* reading (batch load and stream load): permissive, a bad field
  gives NULL and never rejects the row. It only needs each field as text, so
  the fields are read as text by one ``from_json`` (:func:`with_text_record`);
* the *contract* reading (intake): strict about JSON types, so the body is
  parsed into a VARIANT and each field's type is inspected
  (:func:`json_object`, :func:`field`, :func:`json_type`; see
  :mod:`tidepool.functions.contract`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.schema import CONTRACT_FIELDS, INT_FIELDS, MARKERS, SERVED_COLUMNS, contract_name

# JSON white space before the opening brace of an object.
_OBJECT_START = r"^[ \t\r\n]*\{"
# The four JSON white space characters.
JSON_SPACE = " \t\r\n"
_DIGITS = r"^-?[0-9]+\z"


def utf8_text(value: Column) -> Column:
    """Message bytes as UTF-8 text (NULL stays NULL)."""
    return value.cast("string")


def as_field(text: Column) -> Column:
    """An object with ``text`` as the first of its two fields. Spark's JSON functions
    stop after the first value of a text; here they must read on."""
    return F.concat(F.lit('{"value":'), text, F.lit(',"end of value":0}'))


def ends_after_value(text: Column) -> Column:
    """False when something follows the object that ``text`` starts with. Only texts
    with a closing brace before their last character need a closer look."""
    plain = F.instr(text, "}") == F.length(F.rtrim(text, F.lit(JSON_SPACE)))
    keys = F.json_object_keys(as_field(text))
    return F.when(plain, F.lit(True)).otherwise(F.coalesce(keys == F.array(F.lit("value"), F.lit("end of value")), F.lit(False)))


def json_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON object with no repeated
    field name, else NULL.

    ``try_parse_json`` refuses malformed text and repeated names; the brace
    tests rule out arrays, scalars, ``null`` and text trailing the object.
    """
    ends_in_brace = F.endswith(F.rtrim(text, F.lit(JSON_SPACE)), F.lit("}"))
    return F.when(text.rlike(_OBJECT_START) & ends_in_brace & ends_after_value(text), F.try_parse_json(text))


def field(obj: Column, name: str) -> Column:
    """The VARIANT value of a top-level field, matched by exact name; NULL when
    the field is missing (a JSON null stays a variant null)."""
    return F.variant_get(obj, f"$['{name}']", "variant")


def json_type(value: Column) -> Column:
    """Type name of a VARIANT value as ``schema_of_variant`` reports it:
    STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(value)



def null_markers(column: Column) -> Column:
    """NULL when the whole value is one of the placeholder strings (exact,
    case-sensitive, untrimmed); the value otherwise."""
    return F.when(~column.isin(*MARKERS), column)





# ---------------------------------------------------------------- text reading
#
# The cleaning rules only need each field as text: a JSON string's content, or
# any other value's JSON text, and for the two integer fields digit text
# (written as a JSON integer or as a digit string, both accepted). Reading the
# eleven fields as text with ``from_json`` and checking validity apart is faster
# than building a VARIANT and reading typed fields from it.

# The eleven contract fields, all read as text, plus the column where a text
# that fails to parse is kept.
TEXT_RECORD_DDL = ", ".join(f"`{f}` string" for f in CONTRACT_FIELDS) + ", `_corrupt_record` string"
# Strict JSON for from_json: no single quotes, no NaN or Infinity; raw control
# characters inside strings, leading zeros and comments are refused by default.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def _valid(text: Column, parsed: Column, keys: Column) -> Column:
    """One object (braces around it), parsed without error by the strict
    ``from_json``, listed by ``json_object_keys`` with unique top-level names.
    Each parser refuses what the other lets pass (raw control characters;
    single quotes), so together they accept strict JSON only."""
    braces = text.rlike(_OBJECT_START) & F.endswith(F.rtrim(text, F.lit(JSON_SPACE)), F.lit("}"))
    unique = keys.isNotNull() & (F.size(keys) == F.size(F.array_distinct(keys)))
    return braces & parsed["_corrupt_record"].isNull() & unique & ends_after_value(text)


def single_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object with no repeated
    top-level name."""
    parsed = F.from_json(text, "`_corrupt_record` string", STRICT_JSON)
    return _valid(text, parsed, F.json_object_keys(text))


def with_single_object(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add ``_text`` and ``name``, the test of :func:`single_object`. It comes out of a
    generator that gives one row per row: Spark would write a plain column's parsing
    out again in every expression and filter that refers to it."""
    staged = df.select(
        "*",
        text.alias("_text"),
        F.from_json(text, "`_corrupt_record` string", STRICT_JSON).alias("_parsed"),
        F.json_object_keys(text).alias("_keys"),
    )
    valid = _valid(F.col("_text"), F.col("_parsed"), F.col("_keys"))
    return staged.select("*", F.explode(F.array(valid)).alias(name)).drop("_parsed", "_keys")


def with_text_record(df: DataFrame, text: Column, keep=(), name: str = "_record") -> DataFrame:
    """Columns ``keep`` and ``name``: the eleven fields as text when ``text``
    is one JSON object with unique names, else NULL. The text is parsed once
    (``from_json``) and its top-level names listed once; both are computed in
    a projection of their own and the validity test refers to them."""
    keep = list(keep)
    staged = df.select(
        *keep,
        text.alias("_text"),
        F.from_json(text, TEXT_RECORD_DDL, STRICT_JSON).alias("_parsed"),
        F.json_object_keys(text).alias("_keys"),
    )
    valid = _valid(F.col("_text"), F.col("_parsed"), F.col("_keys"))
    return staged.select(*keep, F.when(valid, F.col("_parsed")).alias(name))


def int32_text(value: Column) -> Column:
    """The cleaning integer rule on a field read as text: digits with an
    optional minus (from a JSON integer or a digit string) that fit in 32
    bits, else NULL."""
    return F.when(value.rlike(_DIGITS), value.try_cast("int"))


def text_columns(record: Column, null_placeholders: bool = True) -> list[Column]:
    """The eleven served columns from the record of :func:`with_text_record`,
    in served order."""
    out = []
    for col in SERVED_COLUMNS:
        name = contract_name(col)
        value = record[name]
        if name in INT_FIELDS:
            out.append(int32_text(value).alias(col))
        else:
            out.append((null_markers(value) if null_placeholders else value).alias(col))
    return out
