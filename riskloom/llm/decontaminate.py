"""Finding benchmark items inside long documents.

A document leaks an item if it holds most of the item's five-word shingles, however long the
document is. An item of fewer words is one shingle of its own length.

Items are partitioned by size, and the partition decides how they are searched: how many of an
item's smallest shingle hashes are its MinHash sketch, and how many of these a document must
hold to be a candidate. A short item is found by a single hash. A long one needs several, so
that a phrase it shares with many documents makes none of them a candidate. Only for candidates
are all shingles compared.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import durable, small_enough

#: Words of a shingle.
WIDTH = 5

#: Characters of scripts without blanks between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF])"


def words_of(text: Column) -> Column:
    """Words without punctuation and case; in scripts without blanks every character is one."""
    spaced = F.regexp_replace(F.lower(text), UNSPACED, " $1 ")
    return F.filter(F.split(spaced, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), lambda w: w != "")


def shingles(words: Column, widths: Iterable[int] = (WIDTH,)) -> Column:
    """Hashes of all runs of so many ``words``, for each of the ``widths``."""
    def runs(w: Column, width: int) -> Column:
        return F.when(F.size(w) >= width, F.transform(
            F.sequence(F.lit(0), F.size(w) - width), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))).otherwise(F.array().cast("array<bigint>"))
    return F.transform(F.array(words), lambda w: F.concat(*[runs(w, width) for width in widths]))[0]


def search_plan(n: Column, containment: float) -> tuple[Column, Column]:
    """For items of ``n`` shingles: the length of the sketch, and how many of it a candidate holds.

    Partitions end at powers of two. A document with enough of an item lacks at most
    floor((1 - containment) * n) of its shingles, so it holds all but as many of the sketch.
    """
    largest = F.pow(F.lit(2), F.ceil(F.log2(n)))
    needed = (F.floor(largest * containment / 16) + 1).cast("int")
    return F.floor(largest * (1 - containment) + 1e-9).cast("int") + needed, needed


def find_leaks(docs: DataFrame, items: DataFrame, *, key: str = "doc_id", text: str = "text", item: str = "item_id",
               item_text: str = "text", containment: float = 0.8) -> DataFrame:
    """Pairs of a document and an item it holds: ``key``, ``item``, ``n_shingles``, ``n_shared``, ``containment``.

    ``n_shared`` of the item's ``n_shingles`` distinct shingles are in the document, at least
    the share ``containment``. Each pair comes once, also where rows are repeated; null keys are
    reported as null. An item of under five words must be there as a whole. Texts without words
    match nothing; if either table is empty, so is the result.
    """
    worded = items.select(F.col(item).alias("item"), words_of(F.col(item_text)).alias("words")).where(F.size("words") > 0)
    whole = F.when(F.size("words") < WIDTH, F.array(F.coalesce(*[F.when(F.size("words") == w, shingles(F.col("words"), [w])[0]) for w in range(1, WIDTH)])))
    sized = (worded.select("item", F.coalesce(whole, F.array_distinct(shingles(F.col("words")))).alias("h"))
             .withColumn("n", F.size("h")))
    # Documents are only cut into runs of lengths that items have.
    widths = sorted(r[0] for r in worded.select(F.least(F.size("words"), F.lit(WIDTH))).distinct().collect()) or [WIDTH]
    length, needed = search_plan(F.col("n"), containment)
    minima = sized.select("item", "n", needed.alias("needed"), F.explode(F.slice(F.array_sort("h"), F.lit(1), length)).alias("shingle")).distinct()
    every = sized.select("item", "n", F.explode("h").alias("shingle")).distinct()

    rows = docs.select(F.struct(F.col(key).alias("key")).alias("doc"), F.col(text).alias("text"))
    held = rows.select("doc", F.explode(F.array_distinct(shingles(words_of(F.col("text")), widths))).alias("shingle"))
    # Kept, so that the documents are searched once; then only the texts of candidates are read again.
    candidates = durable(held.join(small_enough(minima), "shingle").groupBy("doc", "item", "n", "needed").count()
                         .where("count >= needed").select("doc").distinct())
    suspects = rows.join(small_enough(candidates), "doc", "left_semi")
    shared = (suspects.select("doc", F.explode(F.array_distinct(shingles(words_of(F.col("text")), widths))).alias("shingle"))
              .join(small_enough(every), "shingle"))
    counted = shared.groupBy("doc", "item", "n").agg(F.countDistinct("shingle").alias("shared"))
    return (counted.where(F.col("shared") >= F.col("n") * containment - 1e-9)
            .select(F.col("doc.key").alias(key), F.col("item").alias(item), F.col("n").cast("long").alias("n_shingles"),
                    F.col("shared").alias("n_shared"), (F.col("shared") / F.col("n")).alias("containment")))
