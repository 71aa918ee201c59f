"""Customers over time and across accounts: earlier contact details, and accounts that share some."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.contacts import is_valid_email, is_valid_phone
from basketry.operators.connected import components, join_spread
from basketry.operators.latest import latest_per_key
from basketry.plans.models import contact_rows

CONTACT = ("customer_name", "customer_phone", "customer_email")


def customer_contact_history(raw: DataFrame) -> DataFrame:
    """Every version of a customer's name, phone and email with the days from which and until which it was valid.

    A day counts with its last order. `valid_to` is the first day of the next version, NULL
    for the present one. Going back to earlier details begins a new version. Orders are
    reduced to one row per customer and day first, so the windows never sort all orders of
    a very busy customer.
    """
    dated = contact_rows(raw).where(F.col("order_date").isNotNull())
    days = latest_per_key(dated, ["customer_id", "order_date"], ["order_id", *CONTACT], CONTACT)
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    before = F.lag(F.struct(*CONTACT)).over(by_day)
    changes = days.withColumn("_same", F.struct(*CONTACT).eqNullSafe(before)).where(~F.col("_same"))
    return changes.select(
        "customer_id",
        F.col("order_date").alias("valid_from"),
        F.lead("order_date").over(by_day).alias("valid_to"),
        *CONTACT,
        is_valid_phone("customer_phone").alias("is_valid_phone"),
        is_valid_email("customer_email").alias("is_valid_email"),
    )


def link_customer_accounts(raw: DataFrame) -> DataFrame:
    """Each customer id with the group of accounts that valid phones and emails connect it with.

    Every account that ever used a contact is linked with the first of them, so a contact that
    very many accounts share gives one link an account, not one a pair. A group is
    named after its smallest customer id; an account that shares nothing is a group of its own.
    """
    reachable = F.array(
        F.when(is_valid_phone("customer_phone"), F.col("customer_phone")),
        F.when(is_valid_email("customer_email"), F.col("customer_email")),
    )
    rows = contact_rows(raw)
    # A valid phone holds no @, so phones and emails never meet.
    uses = rows.select("customer_id", F.explode(reachable).alias("contact")).where("contact is not null").distinct().checkpoint()
    shared = uses.groupBy("contact").agg(F.min("customer_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    links = join_spread(uses, shared, "contact", "n", uses.count())
    grouped = components(links, "first_id", "customer_id").select(F.col("node").alias("customer_id"), F.col("root").alias("group_id")).checkpoint()
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size")).withColumn("n", F.col("group_size"))
    linked = join_spread(grouped, sizes, "group_id", "n", grouped.count()).select("customer_id", "group_id", "group_size")
    alone = rows.select("customer_id").distinct().join(grouped, "customer_id", "left_anti")
    return linked.unionByName(alone.select("customer_id", F.col("customer_id").alias("group_id"), F.lit(1).cast("long").alias("group_size")))
