"""Strict validation of raw feed messages and typed extraction of their fields.

A message is parsed once into a VARIANT. Strict JSON means one value,
double-quoted, without duplicate keys and with nothing after it; the parser
already rejects single quotes and duplicate keys. Trailing text is rejected by
parsing the message inside ``[...]`` and also inside ``{"v":...}``: text after
the value could close one of the two, but never both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rejection reasons, in the order they are tested.
BAD_JSON = "bad_json"
MISSING_TEXT = "missing_text"
NON_STRING_TEXT = "non_string_text"

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse_wrapped(value: Column) -> Column:
    """The message inside ``[...]`` parsed as a VARIANT (null when not JSON)."""
    field = F.try_parse_json(F.concat(F.lit('{"v":'), value, F.lit("}")))
    return F.when(field.isNotNull(), F.try_parse_json(F.concat(F.lit("["), value, F.lit("]"))))


def single_value(wrapped: Column) -> Column:
    """The one JSON value of a wrapped message, or null unless there is exactly one."""
    single = (F.try_variant_get(wrapped, "$[0]", "variant").isNotNull()
              & F.try_variant_get(wrapped, "$[1]", "variant").isNull())
    return F.when(single, F.try_variant_get(wrapped, "$[0]", "variant"))


def parse_strict(value: Column) -> Column:
    """The message as a VARIANT, or null unless it is exactly one JSON value.

    In a plan, prefer projecting :func:`parse_wrapped` into its own column
    and applying :func:`single_value` to it, so the text is parsed once.
    """
    return single_value(parse_wrapped(value))


def _field(doc: Column, path: str) -> Column:
    return F.try_variant_get(doc, path, "variant")


def _type(doc: Column, path: str) -> Column:
    return F.schema_of_variant(_field(doc, path))


def reject_reason(doc: Column) -> Column:
    """Why a parsed message is rejected, or null for a valid one.

    A top-level 'text' exists only in an object, so a missing field covers
    arrays and scalars too, without describing the whole document.
    """
    text = _field(doc, "$.text")
    return (F.when(doc.isNull(), F.lit(BAD_JSON))
            .when(text.isNull(), F.lit(MISSING_TEXT))
            .when(F.schema_of_variant(text) != "STRING", F.lit(NON_STRING_TEXT)))


def _is_number(doc: Column, path: str) -> Column:
    kind = _type(doc, path)
    return kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def _integer(doc: Column, path: str) -> Column:
    return F.when(_type(doc, path).isin(*_INTEGER_TYPES), F.try_variant_get(doc, path, "bigint"))


def post_fields(doc: Column) -> list[Column]:
    """Typed post columns of a valid message.

    ``id`` and ``user.id`` are kept only when they are JSON integers that fit
    BIGINT, ``created_at`` is read as ISO-8601 UTC with milliseconds, ``lang``
    only when it is a string, and ``coordinates`` only when it is an array of
    exactly two numbers.
    """
    created = F.when(_type(doc, "$.created_at") == "STRING",
                     F.try_variant_get(doc, "$.created_at", "string"))
    pair = (_type(doc, "$.coordinates").startswith("ARRAY")
            & _is_number(doc, "$.coordinates[0]") & _is_number(doc, "$.coordinates[1]")
            & _field(doc, "$.coordinates[2]").isNull())
    return [
        _integer(doc, "$.id").alias("post_id"),
        F.try_to_timestamp(created, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")).alias("ts"),
        _integer(doc, "$.user.id").alias("user_id"),
        F.when(_type(doc, "$.lang") == "STRING",
               F.try_variant_get(doc, "$.lang", "string")).alias("lang"),
        F.when(pair, F.try_variant_get(doc, "$.coordinates[0]", "double")).alias("lon"),
        F.when(pair, F.try_variant_get(doc, "$.coordinates[1]", "double")).alias("lat"),
        F.try_variant_get(doc, "$.text", "string").alias("text"),
    ]


def author_handle(doc: Column) -> Column:
    """``user.handle`` of a message when it is a non-empty string."""
    handle = F.try_variant_get(doc, "$.user.handle", "string")
    return F.when((_type(doc, "$.user.handle") == "STRING") & (handle != ""), handle)


def deleted_post(doc: Column) -> Column:
    """The post that a deletion notice names: ``delete.status.id`` when it is an integer fitting BIGINT."""
    return _integer(doc, "$.delete.status.id")
