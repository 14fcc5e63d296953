"""Cutting a corpus into shards of nearly equal bytes that keep equal texts together.

Texts are hashed into a fixed number of ordered groups, so that a group is never cut and the
groups' sizes are a table of bounded length at any volume. The smallest shard capacity that
still lets the groups be cut, in order, into the given number of shards is found by binary
search; each guess is checked by filling shards greedily.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import cell_count, running_totals

#: Ordered groups of texts; the table of their sizes has at most so many rows.
GROUPS = 16384


def shards_needed(groups: Column, capacity: Column) -> Column:
    """Shards that greedy filling of the ordered ``groups`` (group, size) takes at ``capacity``."""
    def put(state: Column, group: Column) -> Column:
        fits = state["load"] + group["size"] <= capacity
        return F.struct(F.when(fits, state["shards"]).otherwise(state["shards"] + 1).alias("shards"),
                        (F.when(fits, state["load"]).otherwise(F.lit(0)) + group["size"]).cast("long").alias("load"))
    start = F.struct(F.lit(1).alias("shards"), F.lit(0).cast("long").alias("load"))
    return F.aggregate(groups, start, put, lambda state: state["shards"])


def smallest_capacity(groups: Column, total: Column, largest: Column, shards: int) -> Column:
    """Smallest capacity at which ``groups`` fit into ``shards`` contiguous shards."""
    low = F.greatest(largest, F.ceil(total / shards)).cast("long")
    start = F.struct(low.alias("low"), (low + largest).cast("long").alias("high"))

    def halve(range_: Column, _: Column) -> Column:
        middle = F.floor((range_["low"] + range_["high"]) / 2).cast("long")
        fits = shards_needed(groups, middle) <= shards
        halved = F.struct(F.when(fits, range_["low"]).otherwise(middle + 1).cast("long").alias("low"),
                          F.when(fits, middle).otherwise(range_["high"]).cast("long").alias("high"))
        return F.when(range_["low"] < range_["high"], halved).otherwise(range_)
    return F.aggregate(F.sequence(F.lit(1), F.lit(63)), start, halve, lambda range_: range_["high"])


def shard_starts(groups: Column, total: Column, capacity: Column, shards: int) -> Column:
    """First group of every shard but the first, none of them above ``capacity``.

    Filling from the end tells how early the last k shards can start. Within those limits a
    shard ends where it comes nearest to an even share of what is left, so that a large group
    does not leave later shards empty.
    """
    empty = F.array().cast("array<long>")

    def from_end(state: Column, group: Column) -> Column:
        fits = state["load"] + group["size"] <= capacity
        return F.struct((F.when(fits, state["load"]).otherwise(F.lit(0)) + group["size"]).cast("long").alias("load"),
                        group["group"].alias("first"),
                        F.when(fits, state["starts"]).otherwise(F.array_append(state["starts"], state["first"])).alias("starts"))
    start = F.struct(F.lit(0).cast("long").alias("load"), F.lit(0).cast("long").alias("first"), empty.alias("starts"))
    earliest = F.aggregate(F.reverse(groups), start, from_end, lambda state: state["starts"])

    def cut(earliest: Column) -> Column:
        def put(state: Column, group: Column) -> Column:
            after = F.lit(shards - 1) - F.size(state["starts"])
            allowed = (after > 0) & (group["group"] >= F.coalesce(F.get(earliest, after - 1), F.lit(0)))
            full = (state["load"] + group["size"] > capacity) | (
                (state["load"] + group["size"] / 2) * (after + 1) > state["left"])
            new = allowed & full & (state["load"] > 0)
            return F.struct((F.when(new, F.lit(0)).otherwise(state["load"]) + group["size"]).cast("long").alias("load"),
                            (state["left"] - F.when(new, state["load"]).otherwise(F.lit(0))).cast("long").alias("left"),
                            F.when(new, F.array_append(state["starts"], group["group"])).otherwise(state["starts"]).alias("starts"))
        begin = F.struct(F.lit(0).cast("long").alias("load"), total.cast("long").alias("left"), empty.alias("starts"))
        return F.aggregate(groups, begin, put, lambda state: state["starts"])
    return F.transform(F.array(earliest), cut)[0]


def assign_shards(docs: DataFrame, shards: int = 16, *, text: str = "text", key: str = "doc_id",
                  carry: Sequence[str] = ("*",), stored: tuple[str, str] | None = None) -> DataFrame:
    """Give each document its shard and its place in it.

    Returns ``doc`` (struct of the input's columns, or of those in ``carry``), ``size`` (UTF-8 bytes of the text and one
    for its end), ``shard`` (0 to ``shards`` - 1) and ``slot`` (0 onward in each shard, without
    gaps). Slots follow a hash of the key, or the order in which the rows are stored, if ``stored``
    names two columns that tell it: the file, by whose name files are in order, and the row in it.
    Equal texts share a shard, a null text counts as an empty one. With fewer texts than
    shards some shards stay empty; an empty input gives an empty result. Null and repeated keys
    are placed like any other row.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.struct(*carry).alias("doc"), F.col(key).alias("key"), F.xxhash64(content).alias("text_hash"),
                       (F.octet_length(content) + 1).cast("long").alias("size"),
                       *[F.col(c).alias(name) for c, name in zip(stored or (), ("file", "row"))])
    rows = rows.withColumn("group", F.pmod("text_hash", F.lit(GROUPS)))
    sizes = rows.groupBy("group").agg(F.sum("size").alias("size"))
    table = sizes.agg(F.array_sort(F.collect_list(F.struct("group", "size"))).alias("groups"),
                      F.sum("size").alias("total"), F.max("size").alias("largest"))
    found = table.withColumn("capacity", smallest_capacity(F.col("groups"), F.col("total"), F.col("largest"), shards))
    starts = found.select(shard_starts(F.col("groups"), F.col("total"), F.col("capacity"), shards).alias("starts"))
    shard_of = starts.select("starts", F.explode(F.sequence(*[F.lit(i).cast("long") for i in (0, GROUPS - 1)])).alias("group")) \
        .select("group", F.size(F.filter("starts", lambda first: first <= F.col("group"))).alias("shard"))
    placed = rows.join(F.broadcast(shard_of), "group").withColumn("one", F.lit(1))
    slots = running_totals(placed, "shard", "one", ["row"], "file") if stored else \
        running_totals(placed, "shard", "one", ["key", "text_hash"], cell_count(docs.count()))
    return slots.select("doc", "size", "shard", F.col("before").cast("long").alias("slot"))
