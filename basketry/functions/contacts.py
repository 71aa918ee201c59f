"""Customer contact cleaning and validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketry.functions.parsing import col_of, trim_spaces

# A phone number: '+', a 1-3 digit country code, '-', then 6-10 digits.
PHONE_PATTERN = r"\+[0-9]{1,3}-[0-9]{6,10}"
# An email address after lower-casing.
EMAIL_PATTERN = r"[a-z0-9._%+\-]+@[a-z0-9.\-]+\.[a-z]{2,}"
# Placeholder texts the source sends instead of an email address.
EMAIL_PLACEHOLDERS = ("n/a", "na", "none", "unknown", "invalid-email")


def full_match(c: Column, pattern: str) -> Column:
    """True when the whole text matches; `rlike` alone only searches."""
    return c.rlike(r"\A(?:" + pattern + r")\z")


def clean_phone(c: Column | str) -> Column:
    """Remove every double quote; the phone is deliberately not trimmed."""
    return F.translate(col_of(c), '"', "")


def clean_email(c: Column | str) -> Column:
    return F.lower(trim_spaces(c))


def is_valid_phone(cleaned: Column | str) -> Column:
    return full_match(col_of(cleaned), PHONE_PATTERN)


def is_valid_email(cleaned: Column | str, placeholders=EMAIL_PLACEHOLDERS) -> Column:
    c = col_of(cleaned)
    return full_match(c, EMAIL_PATTERN) & ~c.isin(*placeholders)
