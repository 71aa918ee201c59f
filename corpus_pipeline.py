"""From raw documents to training shards.

Each stage takes the documents that the one before kept, and its result is written as
Parquet before the next reads it, so a lost executor never costs more than one stage.
All stages but the last return the columns of `documents`; the last adds the shard.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from basketry.llm.decontamination import remove_contaminated
from basketry.llm.mixing import mixed_documents
from basketry.llm.near_duplicates import keep_one_of_each
from basketry.llm.quality_rules import keep_good
from basketry.llm.sharding import assign_shards


def _reject_bad(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def _drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_of_each(docs)


def _drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def _mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs)


def _shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents may have columns of these names, which stay as they are."""
    prefix, taken = "", {name.lower() for name in docs.columns}
    while taken & {f"{prefix}{name}" for name in ("shard", "shard_bits", "n_bytes")}:
        prefix += "new_"
    return assign_shards(docs, prefix=prefix)


STAGES = [
    ("quality rules", _reject_bad),
    ("near duplicates", _drop_near_duplicates),
    ("benchmark decontamination", _drop_contaminated),
    ("source mix", _mix),
    ("shards", _shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents` in `sf_dir` and return the sharded mix.

    The stages' tables go to a new folder under the session's `spark.checkpoint.dir`.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")
    folder = f"{shared.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
