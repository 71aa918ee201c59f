"""Small helpers for comparing DataFrames with expected rows."""

import datetime as dt

import duckdb


def normalise(value):
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 6)
    return value


def sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of(df):
    return sorted([tuple(normalise(v) for v in r) for r in df.collect()], key=sort_key)


def duckdb_rows(data_dir, sql):
    con = duckdb.connect()
    for table in ("order_extract", "prior_extract", "feed_files"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return sorted([tuple(normalise(v) for v in r) for r in con.sql(sql).fetchall()], key=sort_key)


# The eight extract columns, in order.
EXTRACT_SCHEMA = (
    "customer_id string, customer_name string, customer_phone string, customer_email string, "
    "order_id string, order_date string, order_total string, order_items string"
)


def item(product, quantity, price, name=None):
    name = product if name is None else name
    return f'{{"product_id": "{product}", "product_name": "{name}", "quantity": {quantity}, "price": {price}}}'


def items(*lines):
    return "[" + ", ".join(lines) + "]"
