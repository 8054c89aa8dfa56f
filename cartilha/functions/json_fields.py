"""Typed extraction of JSON document fields, done with Spark's VARIANT type.

Each event file holds one JSON object.  ``try_parse_json`` turns the text
into a VARIANT once per file; every field is then read according to the JSON
type it actually has, so that the rules below hold without a Python UDF:

* text columns take a JSON string as is and a JSON integer as its decimal
  text (``7`` gives ``'7'``); any other JSON type gives null;
* whole-number columns take JSON integers only;
* floating-point columns take any JSON number.

A missing key or a JSON null gives null in every case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions.text import is_blank

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
# A JSON integer wider than a long parses as a decimal of 19 or more digits with
# scale zero; shorter ones are fractions such as 2.0 whose zeros were dropped.
_WIDE_INTEGER = r"^DECIMAL\((19|[23]\d),0\)$"


def parse_json_document(text: Column | str) -> Column:
    """VARIANT of the text, or null when the text is not valid JSON."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_parse_json(c)


def accept_repeated_keys(df: DataFrame) -> None:
    """Let the session that parses ``df`` accept objects that repeat a key, as JSON does; the last value wins."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _member(doc: Column, name: str) -> tuple[Column, Column]:
    value = F.try_variant_get(doc, f"$.{name}", "variant")
    return value, F.schema_of_variant(value)


def json_text_field(doc: Column, name: str) -> Column:
    """String member as is, integer member as decimal text, else null."""
    value, kind = _member(doc, name)
    is_text = kind == F.lit("STRING")
    is_integer = kind.isin(*_INTEGER_TYPES) | kind.rlike(_WIDE_INTEGER)
    return F.when(is_text | is_integer, F.try_variant_get(value, "$", "string"))


def json_long_field(doc: Column, name: str) -> Column:
    """Integer member that fits a long, else null."""
    value, kind = _member(doc, name)
    return F.when(kind.isin(*_INTEGER_TYPES), F.try_variant_get(value, "$", "bigint"))


def json_double_field(doc: Column, name: str) -> Column:
    """Any numeric member as a double, else null."""
    value, kind = _member(doc, name)
    is_number = kind.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(value, "$", "double"))


def json_field(doc: Column, name: str, spark_type: str) -> Column:
    """Dispatch on the declared Spark type of the target column."""
    if spark_type == "string":
        return json_text_field(doc, name).alias(name)
    if spark_type in ("bigint", "long"):
        return json_long_field(doc, name).alias(name)
    if spark_type == "double":
        return json_double_field(doc, name).alias(name)
    raise ValueError(f"unsupported declared type {spark_type!r} for JSON field {name!r}")


def json_document_status(text: Column | str) -> Column:
    """Classify a file's text: 'empty', 'invalid_json', 'not_object' or 'ok'.

    Text that is not valid UTF-8 (raw bytes read from a file) is invalid JSON.

    ``try_parse_json`` stops after the first complete value, so text with
    trailing content (``{..}{..}``, ``{..} x``, ``{..}]``) would otherwise
    pass.  The text is therefore also parsed wrapped as ``[text]`` (must be an
    array of exactly one element) and as ``{"k": text}`` (must be an object
    with exactly one key).  Trailing content starting with ``]`` fools only
    the first wrap, content starting with ``}`` or ``, "key": value`` only
    the second, and no content can start both ways, so together they accept
    exactly the texts holding one JSON value.
    """
    c = F.col(text) if isinstance(text, str) else text
    doc = parse_json_document(c)
    in_array = F.json_array_length(F.concat(F.lit("["), c, F.lit("]")))
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"k":'), c, F.lit("}"))))
    well_formed = doc.isNotNull() & (in_array == F.lit(1)) & (in_object == F.lit(1))
    is_object = F.schema_of_variant(doc).startswith("OBJECT")
    return (
        F.when(c.isNull(), F.lit("empty"))
        .when(~F.is_valid_utf8(c), F.lit("invalid_json"))
        .when(is_blank(c), F.lit("empty"))
        .when(~F.coalesce(well_formed, F.lit(False)), F.lit("invalid_json"))
        .when(~is_object, F.lit("not_object"))
        .otherwise(F.lit("ok"))
    )
