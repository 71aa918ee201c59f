"""Strict text parsers for the extract's columns.

Every parser returns NULL for text it does not accept instead of guessing, so
bad source values surface in the not-null checks rather than as wrong numbers.
All of them are built-in Spark expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar day written as a 4-digit year, 1-2 digit month and 1-2 digit day.
DATE_TEXT = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# A plain decimal number: optional sign, digits, optional point and digits.
PLAIN_DECIMAL_TEXT = r"\A[+-]?[0-9]+([.][0-9]+)?\z"
# A numeric string inside the items JSON: sign, digits and an optional fraction.
NUMERIC_TEXT = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

AMOUNT_TYPE = "decimal(12,2)"
NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other white space stay."""
    return F.trim(col_of(c))


def parse_order_date(c: Column | str) -> Column:
    """Trimmed `yyyy-M-d` text that names a real calendar day, else NULL.

    The shape test comes first because `try_to_date` alone accepts a time
    suffix, a 3-digit month or a 5-digit year.
    """
    t = trim_spaces(c)
    return F.when(t.rlike(DATE_TEXT), F.try_to_date(t, "yyyy-M-d"))


def parse_amount(c: Column | str, decimal_type: str = AMOUNT_TYPE) -> Column:
    """Trimmed plain decimal text rounded half away from zero, else NULL.

    Thousands separators, exponents and values too large for the type give NULL.
    """
    t = trim_spaces(c)
    return F.when(t.rlike(PLAIN_DECIMAL_TEXT), t.try_cast(decimal_type))


def is_blank(c: Column | str) -> Column:
    """True for text that is empty after trimming spaces."""
    return trim_spaces(c) == F.lit("")


def is_json_document(c: Column | str) -> Column:
    """True when the text is exactly one valid JSON document (RFC 8259).

    `parse_json` stops after the first complete value and ignores what follows,
    so `[1] x` would pass on its own. Wrapping the text as the only element of
    an array and as the only member value of an object closes that gap: after a
    value the parser then demands `]` or `}`. Only a single value fits both
    wrappers, since extra values need a top-level comma in the array form and a
    top-level colon in the object form. Duplicate object keys, comments,
    NaN, single quotes and trailing commas are rejected by the parser itself.
    NULL text gives NULL.
    """
    t = col_of(c)
    as_element = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}")))
    return as_element.isNotNull() & as_member.isNotNull()


def parse_items(c: Column | str) -> Column:
    """Items text to a VARIANT; blank text gives NULL, invalid JSON fails the job.

    `parse_json` ignores text after the value, so that is checked as well.
    """
    t = col_of(c)
    invalid = F.raise_error(F.concat(F.lit("items text is not one JSON value: "), F.substring(t, 1, 200))).cast("variant")
    return F.when(is_blank(t), F.lit(None).cast("variant")).when(~is_json_document(t), invalid).when(t.isNotNull(), F.parse_json(t))


def variant_kind(v: Column) -> Column:
    """'null', 'number', 'string' or 'other' for a VARIANT value; NULL if absent."""
    # The type without its precision. Numbers come first, since most values asked for are some.
    schema = F.substring_index(F.schema_of_variant(v), "(", 1)
    return (
        F.when(schema.isin(*NUMBER_TYPES), F.lit("number"))
        .when(v.isNull(), F.lit(None).cast("string"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "VOID", F.lit("null"))
        .otherwise(F.lit("other"))
    )


def is_castable_number(kind: Column, text: Column) -> Column:
    """True when a present, non-null value is a JSON number or a numeric string.

    `kind` comes from `variant_kind` and `text` is the value read as a string.
    NULL when the value is absent or JSON null, which are not errors.
    """
    return (
        F.when(kind.isNull() | (kind == "null"), F.lit(None).cast("boolean"))
        .when(kind == "number", F.lit(True))
        .when(kind == "string", trim_spaces(text).rlike(NUMERIC_TEXT))
        .otherwise(F.lit(False))
    )


def strict_number(v: Column, kind: Column, text: Column, decimal_type: str, what: str) -> Column:
    """A VARIANT number or numeric string as `decimal_type`, rounded half away from zero.

    `kind` comes from `variant_kind(v)` and `text` is `v` read as a string;
    compute both once in a projection below this one. Absent values and JSON
    null give NULL. Anything else that is not numeric (a word, a boolean, an
    object) stops the job, because guessing a value would corrupt revenue
    silently.
    """
    return (
        F.when(kind.isNull() | (kind == "null"), F.lit(None).cast(decimal_type))
        .when(kind == "number", F.variant_get(v, "$", decimal_type))
        .when((kind == "string") & trim_spaces(text).rlike(NUMERIC_TEXT), trim_spaces(text).cast(decimal_type))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"item {what} is not numeric: "), F.to_json(v))).cast(decimal_type)
        )
    )
