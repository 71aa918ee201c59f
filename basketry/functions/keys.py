"""Row hashes, surrogate keys and calendar buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight business columns of an order extract, in their declared order.
EXTRACT_COLUMNS = (
    "customer_id",
    "customer_name",
    "customer_phone",
    "customer_email",
    "order_id",
    "order_date",
    "order_total",
    "order_items",
)

# Unit separator placed between values before hashing a row.
HASH_SEPARATOR = "\x1f"


def row_hash(*cols: str | Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 values joined by U+001F, in the given order.

    Values are hashed exactly as received. A NULL is hashed as the empty string,
    which is how a CSV reader sees a missing field.
    """
    parts = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")) for c in cols]
    return F.sha2(F.concat_ws(HASH_SEPARATOR, *parts), 256)


def extract_row_hash() -> Column:
    return row_hash(*EXTRACT_COLUMNS)


def line_key(order_id: Column | str, line_number: Column | str) -> Column:
    """Lower-case hex MD5 of `order_id-line_number`, the order line's surrogate key."""
    oid = F.col(order_id) if isinstance(order_id, str) else order_id
    num = F.col(line_number) if isinstance(line_number, str) else line_number
    return F.md5(F.concat(oid, F.lit("-"), num.cast("string")))


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date, as a date; NULL for NULL."""
    return F.trunc(F.col(d) if isinstance(d, str) else d, "week")
