"""A training mix: how many words each source gives, and which documents they come from.

Sources share a budget by weight. Within a source, complete epochs take every document
the same number of times; what is left of the target is drawn without replacement by
exponential keys divided by the documents' quality weights, so better documents tend to
come first. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from basketry.llm.joins import document_key

#: A run of characters other than white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Rows that are sorted together; a larger source is cut into ranges of keys.
RANGE_ROWS = 1000


def quality_weight(text: Column) -> Column:
    """Between 0.1 and 1: lower where symbols that prose seldom has are frequent."""
    text = F.coalesce(text, F.lit(""))
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    return F.greatest(F.lit(0.1), 1 - 5 * symbols / F.greatest(F.length(text), F.lit(1)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """The words wanted from each source of (source, source_size, n).

    Sources in order of their name, null last, weigh `weights` in turn and share `share`
    times the sum of all sizes. No target exceeds `most` times its source's size; what a
    capped source leaves is shared by the others. That is one level for all: each target is
    the smaller of level times weight and its cap, and the level follows from running sums
    over the sources in the order in which they reach their caps. The table has a row a source.
    """
    named = W.orderBy(F.col("source").asc_nulls_last())
    turn = ((F.row_number().over(named) - 1) % len(weights)).cast("int")
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)).withColumn(
        "cap", F.lit(float(most)) * F.col("source_size")
    )
    full_at = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everyone = full_at.rowsBetween(W.unboundedPreceding, -1), W.partitionBy()
    left = share * F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        weighed.withColumn("level", left / weight_left)
        .withColumn("open", F.col("level") * F.col("weight") <= F.col("cap"))
        .withColumn("level", F.min(F.when(F.col("open"), F.struct(F.col("cap") / F.col("weight"), F.col("source"), F.col("level")))).over(everyone)["level"])
        .withColumn("target", F.least(F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
        .select("source", "source_size", "n", "target")
    )


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 17,
) -> DataFrame:
    """How many words a mix takes of each document.

    A document's size is its number of words (null or empty: 0). The document in which a
    source's target is reached gives only the words still wanted, so that the taken words
    of a source add up to its target, rounded to whole words. The same rows, seed and
    parameters give the same mix. Rows that repeat an id get keys of their own text's size,
    and equal rows are interchangeable. An empty table gives no rows.

    Returns one row per input row: doc_id, size, source_size, target (of its source),
    taken (with repeats) and weight.
    """
    sized = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"), quality_weight(F.col(text_col)).alias("weight"),
    ).checkpoint()
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")), weights, share, most)

    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 11) + 1) / F.lit(float(1 << 53))
    # Few ranges hold a small source; both their number and their length grow with the root of a large one.
    ranges = F.ceil(F.col("n") / F.greatest(F.lit(RANGE_ROWS), F.sqrt("n")))
    keyed = (
        sized.join(targets.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))).drop("named")
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("wanted", F.round(F.col("target")).cast("long") - F.col("epochs") * F.col("source_size"))
        .withColumn("key", -F.log(draw) / F.col("weight"))
        .withColumn("part", F.floor((1 - F.exp(-F.col("key"))) * ranges))
    )
    sums = keyed.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    earlier = W.partitionBy("source").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("named"), F.col("part").alias("at"), F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("earlier"))
    inside = W.partitionBy("source", "part").orderBy("key", "doc_id", "size").rowsBetween(W.unboundedPreceding, -1)
    drawn = keyed.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        sums, F.col("source").eqNullSafe(F.col("named")) & (F.col("part") == F.col("at"))
    )
    rest = F.least(F.col("size"), F.greatest(F.lit(0), F.col("wanted") - F.col("earlier") - F.col("before")))
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("epochs") * F.col("size") + rest).cast("long").alias("taken"), "weight")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents of a mix, whole: each as often as the words taken of it come closest to.

    Documents that the mix takes no words of, or less than half, are left out. Rows with
    the same id and text share what is taken of them equally.
    """
    keyed = docs.withColumn("__key", document_key(id_col, text_col))
    copies = mix_sources(keyed, "__key", text_col, **options).groupBy(F.col("doc_id").alias("__mixed")).agg(
        F.round(F.avg("taken") / F.greatest(F.first("size"), F.lit(1))).cast("int").alias("__copies")
    )
    return (
        keyed.join(copies.where("__copies > 0"), F.col("__key") == F.col("__mixed"))
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*docs.columns)
    )
