"""A Merkle tree over a dataset, stored as a table, and the proof that single rows are unchanged.

Every row is a leaf. The leaves of a source, in the order of their keys, are cut into runs of 16;
the digest of a run is a node of the next level, until one is left: the source's subroot. The
subroots, in the order of the sources, are put together in the same way and give the root.

The tree is stored as one row for each run, with the digests in it and a link to the run that
holds its own digest. To check rows, a recursive query climbs these links from the leaves to the
root and computes each run's digest anew on the way, with the row's present digest in it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import durable
from riskloom.operators.ranking import exact_positions

#: Digests in a run.
FAN = 16

#: ``parent`` is the run that holds the digest of a run, at ``place``; the root's run has none. The 16 leaves
#: of a run share all that is above them, so they climb together, with digests as bytes, which are half as
#: long. A subroot is what enters the top tree.
CLIMB = """
WITH RECURSIVE climb AS (
  SELECT id AS leaf_run, parent, place, digest, folded, X'' AS siblings, '' AS subroot FROM {leaf_runs}
  UNION ALL
  SELECT leaf_run, next_parent, next_place, next_digest,
         IF(lone, folded, transform(folded, f -> unhex(sha2(concat(before, lower(hex(f)), after), 256)))),
         concat(siblings, unhex(concat(before, after))), IF(holds_subroots, digest, subroot)
  FROM (SELECT climb.*, run.parent AS next_parent, run.place AS next_place, run.digest AS next_digest, run.lone, run.holds_subroots,
               array_join(slice(run.members, 1, climb.place), '') AS before,
               array_join(slice(run.members, climb.place + 2, size(run.members)), '') AS after
        FROM climb JOIN {runs} AS run ON climb.parent = run.id))
SELECT leaf_run, folded, siblings, subroot, digest AS root FROM climb WHERE parent IS NULL LIMIT ALL
"""


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of the values in ``columns``, each with its length in bytes before it, so that none can run into the next."""
    def value(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(value, columns)), 256)


def top_tree() -> Column:
    """Names the tree over the subroots; the other trees are named by their source."""
    return F.struct(F.lit("top").alias("part"), F.lit(None).cast("string").alias("source"))


def united(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def tree_runs(nodes: DataFrame) -> list[DataFrame]:
    """The runs of each level, until one run holds all that is left of its tree.

    ``nodes`` has ``tree``, ``position`` (0 onward in the tree), ``size`` (nodes of the tree at this level),
    ``key`` (of leaves) and ``digest``. A node that is alone in its tree is not hashed again.
    """
    no_key, levels = F.lit(None).cast(nodes.schema["key"].dataType), []
    while not levels or not nodes.isEmpty():
        runs = (nodes.groupBy("tree", "size", F.floor(F.col("position") / FAN).alias("run"))
                .agg(F.array_sort(F.collect_list(F.struct("position", "digest", "key"))).alias("m"))
                .select(F.struct("tree", F.lit(len(levels)).alias("level"), "run").alias("id"), "size", F.col("m.key").alias("keys"),
                        F.col("m.digest").alias("members"), (F.col("size") == 1).alias("lone")))
        digest = F.when(F.col("lone"), F.col("members")[0]).otherwise(F.sha2(F.array_join("members", ""), 256))
        levels.append(durable(runs.withColumn("digest", digest)))
        nodes = levels[-1].where(F.col("size") > FAN).select(
            "id.tree", F.col("id.run").alias("position"), F.ceil(F.col("size") / FAN).alias("size"), no_key.alias("key"), "digest")
    return levels


def linked(of_sources: DataFrame, of_top: DataFrame, entries: DataFrame) -> DataFrame:
    """All runs with ``parent`` and ``place``. A source's last run stands where ``entries`` (tree, entry) says in the top tree."""
    def link(runs: DataFrame, tree: Column | str, level: Column, position: str) -> DataFrame:
        return runs.select(*of_top.columns, F.struct(F.col(tree).alias("tree"), level.alias("level"), F.floor(F.col(position) / FAN).alias("run")).alias("parent"),
                           (F.col(position) % FAN).cast("int").alias("place"))
    inner = link(of_sources.union(of_top).where(F.col("size") > FAN), "id.tree", F.col("id.level") + 1, "id.run")
    last = of_sources.where(F.col("size") <= FAN).withColumn("tree", F.col("id.tree")).join(entries.withColumn("top", top_tree()), "tree")
    root = of_top.where(F.col("size") <= FAN).select("*", F.lit(None).cast(inner.schema["parent"].dataType).alias("parent"), F.lit(None).cast("int").alias("place"))
    return united([inner, link(last, "top", F.lit(0), "entry"), root]) \
        .withColumn("holds_subroots", (F.col("id.tree.part") == "top") & (F.col("id.level") == 0))


def build_manifest(docs: DataFrame, folder: str, *, key: str = "doc_id", source: str = "source",
                   columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")) -> None:
    """Write the tree over ``columns`` of all rows to the new folder ``folder``.

    Sources come in byte order, null first; within one, rows come by key, null first, and rows of
    one key by digest. Other columns do not matter. Without rows the manifest is empty.
    """
    tree = F.struct(F.lit("source").alias("part"), F.col(source).cast("string").alias("source"))
    leaves = docs.select(tree.alias("tree"), F.struct(F.col(key).alias("key")).alias("key"), row_digest(columns).alias("digest"))
    levels = tree_runs(exact_positions(leaves, ["key", "digest"], total="size", groups=["tree"]))
    of_sources = united(levels)
    subroots = of_sources.where(F.col("size") <= FAN).select("id.tree", "digest")
    entries = durable(exact_positions(subroots, ["tree"], total="size"))
    no_key = F.lit(None).cast(leaves.schema["key"].dataType).alias("key")
    top = tree_runs(entries.select(top_tree().alias("tree"), "position", "size", no_key, "digest"))
    runs = linked(of_sources, united(top), entries.select("tree", F.col("position").alias("entry")))
    of_leaves = (F.col("id.tree.part") == "source") & (F.col("id.level") == 0)
    runs.where(of_leaves).write.parquet(f"{folder}/leaves")
    runs.where(~of_leaves).drop("keys").write.parquet(f"{folder}/runs")


def check_rows(spark: SparkSession, folder: str, docs: DataFrame, *, key: str = "doc_id",
               columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")) -> DataFrame:
    """Prove for every row in the manifest at ``folder`` whether ``docs`` still holds it unchanged.

    Returns ``key``, ``leaf``, ``subroot`` and ``root`` as stored, ``siblings_sha256`` (of all digests
    that the proof needs beside the row's own), ``folded_root`` (the root that follows from the row as
    it is now) and ``verified``, whether the two roots agree. Of several rows with one key, the
    unchanged one counts, else the one with the smallest digest. A row that is gone has no
    ``folded_root`` and is not verified; rows that the manifest does not know are not reported.
    """
    present = durable(docs.select(F.struct(F.col(key).alias("key")).alias("key"), row_digest(columns).alias("now")))
    stored = spark.read.parquet(f"{folder}/leaves")
    leaves = stored.select("id", F.posexplode(F.arrays_zip("keys", "members")).alias("at", "leaf")) \
        .select("id", "at", F.col("leaf.keys").alias("key"), F.col("leaf.members").alias("leaf"))
    unchanged = present.select("key", F.col("now").alias("leaf"), F.lit(True).alias("unchanged")).distinct()
    found = leaves.join(unchanged, ["key", "leaf"], "left").join(present.groupBy("key").agg(F.min("now").alias("now")), "key", "left")
    member = F.struct("at", "key", "leaf", F.when(F.col("unchanged"), F.col("leaf")).otherwise(F.col("now")).alias("now"))
    runs = found.groupBy("id").agg(F.array_sort(F.collect_list(member)).alias("rows"))

    def around(place: Column) -> tuple[Column, Column]:
        members = F.col("rows.leaf")
        return F.array_join(F.slice(members, F.lit(1), place), ""), F.array_join(F.slice(members, place + 2, F.lit(FAN)), "")

    def folded(row: Column) -> Column:
        before, after = around(row["at"])
        return F.when(F.col("lone"), row["now"]).otherwise(F.sha2(F.concat(before, row["now"], after), 256))
    start = durable(runs.join(stored.select("id", "parent", "place", "digest", "lone"), "id").withColumn("folded", F.transform("rows", lambda row: F.unhex(folded(row)))))
    climbed = spark.sql(CLIMB, leaf_runs=start, runs=spark.read.parquet(f"{folder}/runs"))

    def outcome(row: Column) -> Column:
        before, after = around(row["at"])
        return F.struct(row["key"]["key"].alias(key), row["leaf"].alias("leaf"), "subroot", "root",
                        F.sha2(F.concat(before, after, F.lower(F.hex("siblings"))), 256).alias("siblings_sha256"), F.lower(F.hex(F.get("top", row["at"]))).alias("folded_root"))
    proofs = start.select("id", "rows").join(climbed.select(F.col("leaf_run").alias("id"), F.col("folded").alias("top"), "siblings", "subroot", "root"), "id")
    return proofs.select(F.inline(F.transform("rows", outcome))) \
        .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
