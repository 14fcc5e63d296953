"""Mixing sources to target weights that change over the course of training.

Every source has a weight schedule over training progress 0 to 1. The area under it is the
source's share of the word budget. The documents of a source stand one after another on a
line of words; the source's demand runs along that line, around it again if the source is to
be repeated, and the progress at which the demand reaches a document is its training position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.common import cell_count, running_totals

Schedule = Sequence[tuple[float, float]]


def area(schedule: Schedule) -> float:
    """Area under the straight lines between the schedule's (progress, weight) points."""
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]))


def progress_at(schedule: Schedule, share: Column) -> Column:
    """Training progress at which ``share`` (0 to 1) of the schedule's area lies behind."""
    whole, behind, result = area(schedule), 0.0, F.lit(float(schedule[-1][0]))
    pieces = []
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        piece = (t1 - t0) * (w0 + w1) / 2
        if piece > 0:
            # Solves w0 * x + slope * x^2 / 2 = a; this form also holds for a slope of 0.
            a = F.greatest(share * whole - behind, F.lit(0.0))
            root = F.sqrt(F.greatest(F.lit(w0 * w0) + 2 * a * ((w1 - w0) / (t1 - t0)), F.lit(0.0)))
            pieces.append((behind + piece, F.lit(t0) + F.coalesce(F.try_divide(2 * a, w0 + root), F.lit(0.0))))
            behind += piece
    for end, progress in reversed(pieces):
        result = F.when(share * whole <= end, F.least(progress, result)).otherwise(result)
    return result


def source_targets(sources: DataFrame, schedules: Sequence[Schedule], budget: float, max_passes: float) -> DataFrame:
    """Words to take of each source. ``sources`` has one row per source: ``origin.source``, ``total``.

    Sources take the ``schedules`` in turn, by code point, null last. They share ``budget``
    times all words by the area of their schedules; a target stops at ``max_passes`` times the
    source's words, and what it leaves is shared among the others by weight until none is above.
    Sorted by the ratio of that limit to the weight, the sources at their limit come first, so
    running sums over the sources find them. Adds ``schedule`` (index) and ``target``.
    """
    all_sources = Window.partitionBy(F.lit(0))
    turn = (F.row_number().over(all_sources.orderBy(F.col("origin.source").asc_nulls_last())) - 1) % len(schedules)
    weights = F.array(*[F.lit(float(area(s))) for s in schedules])
    rows = (sources.withColumn("schedule", turn)
            .withColumn("weight", F.get(weights, F.col("schedule")))
            .withColumn("most", F.col("total") * F.lit(float(max_passes))))
    by_ratio = all_sources.orderBy(F.try_divide("most", "weight").asc_nulls_last(), "origin")
    before, onward = (by_ratio.rowsBetween(Window.unboundedPreceding, -1),
                      by_ratio.rowsBetween(0, Window.unboundedFollowing))
    left = F.sum("total").over(all_sources) * F.lit(float(budget)) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    rows = rows.withColumn("rate", F.try_divide(left, F.sum("weight").over(onward)))
    first_free = F.min(F.when(F.col("rate") * F.col("weight") < F.col("most"), F.struct(F.try_divide("most", "weight"), "origin", "rate")))
    free = rows.withColumn("free", first_free.over(all_sources)["rate"])
    return free.select("origin", "schedule",
                       F.least(F.col("most"), F.coalesce(F.col("free") * F.col("weight"), F.col("most"))).alias("target"))


def mix_sources(docs: DataFrame, size: str, schedules: Sequence[Schedule], *, source: str = "source",
                key: str = "doc_id", budget: float = 1.5, max_passes: float = 2.0) -> DataFrame:
    """Decide how often and when each document of a mix is used.

    Returns ``doc`` (struct of the input's columns), ``source_size``, ``target`` (both of the
    document's source), ``passes`` (times the mix uses the document) and ``positions`` (the
    training progress of each use, ascending). A source's uses add up to its target but for
    half a document. Documents are used whole; which of them get a further pass follows
    from a hash of key and size, so reruns agree. Documents of no words have no demand to
    meet and cost nothing; a source without any words is not used. Null keys and sources and
    repeated rows count as any other; an empty input gives an empty mix.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.struct(F.col(source).alias("source")).alias("origin"),
                       F.col(key).alias("key"), F.col(size).cast("long").alias("size"))

    def with_targets(cells: DataFrame) -> DataFrame:
        sources = rows.groupBy("origin").agg(F.sum("size").alias("total"))
        return cells.join(source_targets(sources, schedules, budget, max_passes), "origin")

    placed = running_totals(rows, "origin", "size", ["key", "size"], cell_count(docs.count()), with_targets)
    middle = F.col("before") + F.col("size") / 2
    passes = F.greatest(F.ceil(F.try_divide(F.col("target") - middle, F.col("total"))), F.lit(0))
    placed = placed.withColumn("middle", middle).withColumn("passes", F.coalesce(passes, F.lit(0)).cast("int"))

    def position(turn: Column) -> Column:
        share = F.try_divide(turn * F.col("total") + F.col("middle"), F.col("target"))
        found = progress_at(schedules[-1], share)
        for i, schedule in enumerate(schedules[:-1]):
            found = F.when(F.col("schedule") == i, progress_at(schedule, share)).otherwise(found)
        return found

    turns = F.when(F.col("passes") > 0, F.sequence(F.lit(0), F.col("passes") - 1)).otherwise(F.array().cast("array<int>"))
    return placed.select("doc", F.col("total").alias("source_size"), "target", "passes",
                         F.transform(turns, position).alias("positions"))


def training_order(mix: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row for each use of a document, with the input's columns, range-sorted by position."""
    uses = mix.select("doc", F.explode("positions").alias("position"))
    return uses.orderBy("position", F.col("doc")[key]).select("doc.*")
