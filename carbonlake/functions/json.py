"""JSON field access on landed payloads.

Payloads are read once per row: the fields that a table is made of
(``read_fields``), or the whole value as a VARIANT (``parse``), which keeps
numbers as exact decimals and records each value's JSON type.  All helpers
below are plain Column expressions, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest magnitude that fits DECIMAL(36,18).
MEASURE_TYPE = "decimal(36,18)"

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_PREFIXES = ("DECIMAL", "DOUBLE", "FLOAT")
# Whole numbers that don't fit 64 bits.
_LONG_INTEGER = r"^DECIMAL\((19|[23][0-9]),0\)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# What from_json would accept beyond the JSON standard.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def accept_repeated_keys(session: SparkSession | None) -> None:
    """Of a repeated key the last value counts, as in most JSON readers. Spark
    refuses a VARIANT of such an object unless the session's setting allows it.
    A stream runs in a copy of the session, taken when it starts."""
    if session is not None:
        session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _marked(text: Column, kind: str) -> tuple[Column, Column]:
    """The value of a JSON text as ``kind`` with the mark read after it, and the
    mark that has to be there.

    Spark's readers stop after the first value. So the text is read as one field
    of an object, and a number that only the text as a whole determines has to
    be found in the next one."""
    mark = F.xxhash64(text)
    both = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"mark":'), mark.cast("string"),
                                F.lit("}")), f"value {kind}, mark BIGINT", _STRICT)
    return both, mark


def _read(text: Column, kind: str) -> Column:
    """The value of a JSON text as ``kind``; NULL if it isn't valid JSON, has
    another type, or something follows the value."""
    both, mark = _marked(text, kind)
    return F.when(both["mark"] == mark, both["value"])


def _with_read(df: DataFrame, keep: list[str], text_col: str, kind: str) -> DataFrame:
    """``keep``, ``text_col`` and, as ``_v``, what ``_read`` gives for it. The text is
    parsed in a step of its own: within one expression Spark would parse it for the
    mark and again for the value."""
    columns = list(dict.fromkeys([*keep, text_col]))
    both, mark = _marked(_col(text_col), kind)
    return df.select(*columns, both.alias("_both"), mark.alias("_mark")).select(
        *columns, F.when(F.col("_both.mark") == F.col("_mark"), F.col("_both.value")).alias("_v"))


def parse(text: str | Column) -> Column:
    """VARIANT of a JSON text, or NULL when the text as a whole is not valid JSON."""
    accept_repeated_keys(SparkSession.getActiveSession())
    return _read(_col(text), "VARIANT")


def text(parsed: Column, path: str) -> Column:
    """Field as text: a JSON string as-is, any other value as its JSON text,
    NULL when absent or JSON null."""
    return F.try_variant_get(parsed, path, "string")


def type_name(field: Column, key: str | None = None, text_col: str = "raw_data") -> Column:
    """JSON type name of a field given as VARIANT: string, integer, number,
    boolean, array, object, null; NULL when absent.

    A VARIANT doesn't tell a long whole number from one written with a fraction
    or an exponent. With ``key``, the field's name in ``text_col``, the text does."""
    t = F.schema_of_variant(field)
    whole = t.isin(*_INTEGER_TYPES)
    if key is None:
        whole = whole | t.rlike(_LONG_INTEGER)
    else:
        written = F.from_json(_col(text_col), f"`{key}` STRING")[key]
        whole = whole | ((t.rlike(_LONG_INTEGER) | (t == "DOUBLE")) & written.rlike("^-?[0-9]+$"))
    return (
        F.when(t.isNull(), F.lit(None))
        .when(whole, F.lit("integer"))
        .when(_starts_any(t, _NUMBER_PREFIXES), F.lit("number"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t == "VOID", F.lit("null"))
        .otherwise(F.lower(t))
    )


def _starts_any(c: Column, prefixes) -> Column:
    out = F.lit(False)
    for p in prefixes:
        out = out | c.startswith(p)
    return out


def strict_int(field: Column) -> tuple[Column, Column]:
    """(value, ok) for an INTEGER field, given as VARIANT.

    Accepted: absent, JSON null, a JSON integer that fits INT, or a string
    holding such an integer.  A fraction (even ``2024.0``), other text or any
    other JSON type is refused.
    """
    t = F.schema_of_variant(field)
    v = (
        F.when(t.isin(*_INTEGER_TYPES), F.try_variant_get(field, "$", "int"))
        .when(t == "STRING", text(field, "$").try_cast("int"))
    )
    ok = t.isNull() | (t == "VOID") | v.isNotNull()
    return v, ok


def strict_decimal(field: Column, keys: str, dtype: str = MEASURE_TYPE,
                   text_col: str = "raw_data") -> tuple[Column, Column]:
    """(value, ok) for a NUMERIC(36,18) field, given as VARIANT.

    Accepted: absent, JSON null, a JSON number or numeric string that fits the
    type after rounding half away from zero.  NaN, infinities, other text and
    other JSON types are refused.  A VARIANT keeps a number with an exponent as
    a double; its digits are read from the JSON text in ``text_col``, where
    ``keys`` (``a.b``) lead to it.
    """
    t = F.schema_of_variant(field)
    schema = dtype
    for k in reversed(keys.split(".")):
        schema = f"STRUCT<`{k}`: {schema}>"
    exact = F.from_json(_col(text_col), schema)
    for k in keys.split("."):
        exact = exact[k]
    v = (
        F.when(t == "DOUBLE", exact)
        .when(t.isin(*_INTEGER_TYPES) | _starts_any(t, _NUMBER_PREFIXES),
              F.try_variant_get(field, "$", dtype))
        .when(t == "STRING", text(field, "$").try_cast(dtype))
    )
    ok = t.isNull() | (t == "VOID") | v.isNotNull()
    return v, ok


def string_array(parsed: Column, path: str) -> Column:
    """Array field as ARRAY<STRING> in payload order; NULL when absent or not an array."""
    return F.try_variant_get(parsed, path, "array<string>")


# A string of a JSON text, or the ``.0`` of a number outside of strings.
_STRING_OR_ZERO = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|\.0(?=[,}\]]|$)'
# One string or number of a JSON text, or what lies between them.
_TOKENS = r'("[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.eE+-]*|[^"0-9-]+)'
_EXPONENT = r"^(-?)([0-9]+)\.?([0-9]*)E(-?[0-9]+)$"


def _written_out(number: Column) -> Column:
    """A number with an exponent (``1.5E-7``), written without it."""
    sign, whole, part, exponent = (F.regexp_extract(number, _EXPONENT, i) for i in range(1, 5))
    part = F.regexp_replace(part, "0+$", "")
    digits, shift = F.concat(whole, part), exponent.cast("int") - F.length(part)
    filled = F.lpad(digits, F.greatest(F.length(digits), 1 - shift), F.lit("0"))
    point = F.length(filled) + shift
    return F.concat(sign, F.when(shift >= 0, F.concat(digits, F.repeat(F.lit("0"), shift))).otherwise(
        F.concat(F.substring(filled, F.lit(1), point), F.lit("."),
                 F.substring(filled, point + 1, F.length(filled)))))


def value_text(parsed: Column) -> Column:
    """JSON text of a VARIANT with sorted object keys, no white space and no ``.0``
    after whole numbers; numbers may have an exponent."""
    return F.regexp_replace(F.to_json(parsed), _STRING_OR_ZERO, "$1")


def without_exponents(text: Column) -> Column:
    """A ``value_text`` whose numbers are all written out (``1e2`` as ``100``)."""
    tokens = F.regexp_extract_all(text, F.lit(_TOKENS), F.lit(1))
    plain = lambda t: F.when(t.rlike(_EXPONENT), _written_out(t)).otherwise(t)
    # Few texts hold a number with an exponent, and most are ruled out by the first,
    # quicker pattern.
    exponent = text.rlike("[0-9.]E") & text.rlike(r"(^|[\[:,])-?[0-9.]+E")
    return F.when(exponent, F.array_join(F.transform(tokens, plain), "")).otherwise(text)


def canonical(parsed: Column) -> Column:
    """Canonical JSON text of a VARIANT: object keys sorted, no white space,
    numbers by value (``1e2`` as ``100``), so equal JSON values give equal text."""
    return without_exponents(value_text(parsed))


def parse_response(text: str | Column) -> Column:
    """``parse`` for saved responses that a scan or load needs. One that can't be
    read fails the job: taken for an empty response, it would end a scan early."""
    c = _col(text)
    refuse = F.raise_error(F.concat(F.lit("can't read a saved response of "),
                                    F.coalesce(F.octet_length(c), F.lit(0)).cast("string"),
                                    F.lit(" bytes")))
    return F.coalesce(parse(c), refuse.cast("variant"))


def with_fields(df: DataFrame, keep: list[str], columns: dict[str, Column]) -> DataFrame:
    """``keep`` and ``columns``, which are emitted through a one-row generator:
    later filters on them stay above it instead of being pushed below the parse
    with a copy of its expression. The columns are computed in a projection before
    it, where Spark evaluates what they have in common once."""
    fields = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select(*keep, fields.alias("_fields")).select(*keep, F.inline(F.array("_fields")))


def read_fields(df: DataFrame, keep: list[str], schema: str, fields,
                text_col: str = "raw_data") -> DataFrame:
    """``keep`` and the fields of the JSON object in ``text_col``, read once per row.

    ``schema`` names the top-level fields to read: as STRING (text of any value
    that isn't text) or VARIANT (with its JSON type). ``fields`` maps the struct
    of them, which is NULL if the text isn't one JSON object, to a dict of output
    name -> column. Texts can have any length."""
    accept_repeated_keys(df.sparkSession)
    return with_fields(_with_read(df, keep, text_col, f"STRUCT<{schema}>"), keep, fields(F.col("_v")))


def parse_once(df: DataFrame, keep: list[str], fields, text_col: str = "raw_data") -> DataFrame:
    """``keep`` and columns made of the whole VARIANT of ``text_col``, parsed once
    per row; ``fields`` maps it to a dict of output name -> column."""
    accept_repeated_keys(df.sparkSession)
    return with_fields(_with_read(df, keep, text_col, "VARIANT"), keep, fields(F.col("_v")))
