"""Shards of bounded size by extendible hashing.

Rows are placed by the leading bits of their hash. A bucket that exceeds the limit is
split on one more bit, and only that bucket, so shards differ in depth but none is too
large, however the sizes are spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.joins import join_counted

SHARD_BYTES = 64 << 20
#: Bits that one look at the sizes covers; buckets that are still too large get another look.
LOOK_BITS = 5


def _leading(hashed: Column, bits: int | Column) -> Column:
    """The first `bits` bits of a 64-bit hash as a number."""
    # Two shifts, since a shift by 64 would leave the number as it is.
    return F.call_function("shiftrightunsigned", F.call_function("shiftrightunsigned", hashed, F.lit(1)), (F.lit(63) - bits).cast("int"))


def directory(rows: DataFrame, depth: int, limit: int) -> DataFrame:
    """How deep the hash prefixes of `depth` bits in (hash, bytes) must be split, at most `depth`.

    Returns (prefix, bits): the fewest leading bits whose bucket fits the limit or holds
    a single row; null if even `depth` bits don't do.
    """
    fine = rows.groupBy(_leading(F.col("hash"), depth).alias("prefix")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
    above = fine.withColumn("bits", F.explode(F.sequence(F.lit(0), F.lit(depth)))).withColumn(
        "bucket", F.call_function("shiftrightunsigned", "prefix", (F.lit(depth) - F.col("bits")).cast("int"))
    )
    fits = (F.col("total") <= limit) | (F.col("rows") == 1)
    buckets = above.groupBy("bits", "bucket").agg(F.sum("bytes").alias("total"), F.sum("n").alias("rows"))
    return above.join(buckets, ["bits", "bucket"]).groupBy("prefix").agg(F.min(F.when(fits, F.col("bits"))).alias("bits"))


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limit: int = SHARD_BYTES, prefix: str = "") -> DataFrame:
    """Add to each document the shard it belongs to and its size, as `shard`, `shard_bits` and `n_bytes`.

    A shard is named by its hash prefix in binary ("all" if one shard holds everything)
    and its texts have at most `limit` bytes as UTF-8. A document that exceeds the limit
    has a shard of its own. Null texts count as empty. Rows that repeat an id, nulls
    included, share a shard until it is full; the later hash bits tell them apart, for
    which `docs` must give its rows in the same order each time, as stored tables do.
    `prefix` is put before the names of the three columns, should `docs` have such names.
    """
    same_id = F.call_function("shiftleft", F.call_function("shiftrightunsigned", F.xxhash64(F.col(id_col)), F.lit(24)), F.lit(24))
    own_row = F.call_function("shiftrightunsigned", F.xxhash64(F.monotonically_increasing_id()), F.lit(40))
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    named = docs.withColumns({f"{prefix}n_bytes": size, "__hash": same_id.bitwiseOR(own_row)})
    rows = named.select(F.col("__hash").alias("hash"), F.col(f"{prefix}n_bytes").alias("bytes")).checkpoint()
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    depth = min(64, max(0, total // limit).bit_length() + LOOK_BITS)
    bits = F.lit(None).cast("int")
    while True:
        looked = directory(rows, depth, limit).checkpoint()
        found = looked.select(F.col("prefix").alias("__prefix"), F.coalesce("bits", F.lit(64 if depth == 64 else None)).alias("__bits"))
        named = join_counted(named, found, _leading(F.col("__hash"), depth) == F.col("__prefix"), "left").drop("__prefix")
        bits = F.col("__bits") if "__shard_bits" not in named.columns else F.coalesce("__shard_bits", "__bits")
        named = named.withColumn("__shard_bits", bits).drop("__bits")
        large = looked.where("bits is null")
        if depth == 64 or large.isEmpty():
            break
        rows = join_counted(rows, large.select("prefix"), _leading(F.col("hash"), depth) == F.col("prefix"), "left_semi").checkpoint()
        depth = min(64, depth + LOOK_BITS)
    name = F.lpad(F.bin(_leading(F.col("__hash"), F.col("__shard_bits"))), F.col("__shard_bits"), F.lit("0"))
    return named.withColumns({
        f"{prefix}shard": F.when(F.col("__shard_bits") == 0, "all").otherwise(name), f"{prefix}shard_bits": F.col("__shard_bits"),
    }).drop("__hash", "__shard_bits")
