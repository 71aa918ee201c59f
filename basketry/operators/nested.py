"""Flattening the JSON item array of each order into typed line rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.parsing import is_castable_number, strict_number, trim_spaces, variant_kind

# Item keys and the line columns they become.
ITEM_TEXT_FIELDS = {"product_id": "product_id", "product_name": "product_name"}
ITEM_NUMBER_FIELDS = {"quantity": "quantity", "price": "unit_price"}


def flatten_items(df: DataFrame, items_col: str = "order_items", keep=("order_id",)) -> DataFrame:
    """One row per element of a VARIANT array, with its zero-based position.

    NULL, an object, a scalar or an empty array give no rows; identical
    elements stay separate rows. `keep` columns are carried along.
    """
    elements = F.try_variant_get(F.col(items_col), "$", "array<variant>")
    return df.select(*keep, F.posexplode(elements).alias("line_number", "item"))


def item_text(item: str, key: str):
    """A text field of an item, trimmed of spaces; NULL when missing or JSON null."""
    return trim_spaces(F.variant_get(F.col(item), f"$.{key}", "string"))


def number_fields(flat: DataFrame, item: str = "item") -> DataFrame:
    """Each numeric item field as a VARIANT with its kind and string form, computed once."""
    extra = []
    for key in ITEM_NUMBER_FIELDS:
        v = F.variant_get(F.col(item), f"$.{key}", "variant")
        extra += [v.alias(f"_{key}")]
    with_values = flat.select("*", *extra)
    kinds = []
    for key in ITEM_NUMBER_FIELDS:
        v = F.col(f"_{key}")
        kinds += [variant_kind(v).alias(f"_{key}_kind"), F.variant_get(v, "$", "string").alias(f"_{key}_text")]
    return with_values.select("*", *kinds)


def typed_lines(flat: DataFrame, item: str = "item", keep=("order_id",)) -> DataFrame:
    """Typed line columns from flattened items, after the `keep` columns; non-numeric quantity or price fails the job."""
    fields = number_fields(flat, item)

    def number(key: str, decimal_type: str):
        return strict_number(
            F.col(f"_{key}"), F.col(f"_{key}_kind"), F.col(f"_{key}_text"), decimal_type, key
        )

    return fields.select(
        *keep,
        F.col("line_number").cast("int").alias("line_number"),
        item_text(item, "product_id").alias("product_id"),
        item_text(item, "product_name").alias("product_name"),
        number("quantity", "decimal(38,0)").cast("long").alias("quantity"),
        number("price", "decimal(12,2)").alias("unit_price"),
    )


def uncastable_values(flat: DataFrame, item: str = "item") -> DataFrame:
    """Line elements whose quantity or price is present but not numeric.

    One row per offending field, with the value as compact JSON text.
    """
    fields = number_fields(flat, item)
    probes = F.array(
        *[
            F.struct(
                F.lit(key).alias("field"),
                F.col(f"_{key}").alias("value"),
                is_castable_number(F.col(f"_{key}_kind"), F.col(f"_{key}_text")).alias("ok"),
            )
            for key in ITEM_NUMBER_FIELDS
        ]
    )
    per_field = fields.select("order_id", "line_number", F.explode(probes).alias("probe"))
    return per_field.where(F.col("probe.ok") == F.lit(False)).select(
        "order_id",
        F.col("line_number").cast("int").alias("line_number"),
        F.col("probe.field").alias("field"),
        F.to_json(F.col("probe.value")).alias("value"),
    )


__all__ = ["flatten_items", "typed_lines", "uncastable_values", "variant_kind"]
