"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

``STAGES`` are (name, function) in order. A function takes the session, the documents its
predecessor left and the folder with the tables ``labels`` and ``benchmark``. All but the last
return the columns of the documents they got. ``run`` writes each stage's result as Parquet and
reads it back for the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import durable, small_enough, word_count
from riskloom.llm.decontaminate import find_leaks, words_of
from riskloom.llm.jobs import SCHEDULES, SHARDS, table
from riskloom.llm.mixing import mix_sources, training_order
from riskloom.llm.quality import judge_quality, row_identity
from riskloom.llm.sharding import assign_shards
from riskloom.llm.similar import similar_groups

#: Words of a benchmark item from which a document that contains it is dropped.
LEAK_WORDS = 8


def packed(docs: DataFrame) -> DataFrame:
    """The documents as ``doc``, beside their ``text`` and ``row``, which tells them apart also where ids are null or repeated."""
    return docs.select(F.struct("*").alias("doc"), row_identity("doc_id", "text").alias("row"), "text")


def without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents but for those that ``rows`` names. While these are few, no text has to move."""
    return packed(docs).join(small_enough(durable(rows.select("row"))), "row", "left_anti").select("doc.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return without(docs, judge_quality(docs, table(spark, sf_dir, "labels")).where("not kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-equal documents keep the one with the smallest id; of repeated rows keep one."""
    groups = durable(similar_groups(packed(docs).select("row", "text"), key="row"))
    repeated = durable(groups.groupBy("row").count().where("count > 1").select("row"))
    single = without(docs, groups.where(~F.col("row").eqNullSafe(F.col("component_id"))).select("row").union(repeated))
    first = groups.where(F.col("row").eqNullSafe(F.col("component_id"))).join(repeated, "row", "left_semi").select("row").distinct()
    return single.union(packed(docs).join(small_enough(durable(first)), "row", "left_semi").dropDuplicates(["row"]).select("doc.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item of at least ``LEAK_WORDS`` words.

    Shorter items, such as "Yes", also stand in documents that have nothing to do with the benchmark.
    """
    items = table(spark, sf_dir, "benchmark").where(F.size(words_of(F.col("text"))) >= LEAK_WORDS)
    return without(docs, find_leaks(packed(docs).select("row", "text"), items, key="row").select("row").distinct())


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights, in training order."""
    sized = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    return training_order(mix_sources(sized, "size", SCHEDULES)).select("row.*")


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every row its shard and slot; columns of these names are replaced.

    The documents are stored in training order, and the slots of each shard keep it: the order is
    that of the files and of the rows in them.
    """
    rows = docs.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")).drop("shard", "slot")
    placed = assign_shards(rows, SHARDS, stored=("_file", "_row"))
    return placed.select("doc.*", "shard", "slot").drop("_file", "_row")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take ``documents`` through all stages and return the sharded rows.

    The stages' results are written to a new folder under the one that the session names in
    ``spark.checkpoint.dir``, or else under its warehouse.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{shared}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
