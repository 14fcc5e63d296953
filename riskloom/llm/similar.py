"""Groups of near-equal documents by the Jaccard similarity of their word shingles.

Every document's distinct shingles are put in one order, rare ones first. Two documents that
are similar enough share a shingle among the first few of each, so only those are joined. The
lengths, and where the shared shingle stands, rule out most of what meets there; the rest is
verified on the whole sets, each pair once.

Groups are wanted, not all pairs, so copies are never paired with each other: documents with
equal sets are one node, and all documents that meet at a shingle are first compared with one
of them. Only what that leaves in different groups is compared with the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.common import durable, ship_package
from riskloom.llm.components import connect
from riskloom.llm.counters import counter_rows, summed
from riskloom.llm.shingles import shingle_sets

#: Shingle frequencies are kept by so many leading bits of the hash. They only decide which shingles come
#: first: the groups are the same in any order.
SLOT_BITS = 22
#: Keys up to which they are sent to all executors (about 50 bytes each there).
BROADCAST_KEYS = 4_000_000


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def signature(hashes: np.ndarray) -> int:
    """One number for a set of hashes; equal sets have equal ones."""
    mixed = int(np.bitwise_xor.reduce(hashes * np.uint64(0x9FB21C651E98DF25))) ^ int(hashes.sum(dtype=np.uint64)) * 31
    return (mixed & (1 << 64) - 1) - (1 << 63)


#: A set's outline has so many 64-bit parts.
OUTLINE = 8


def outline(hashes: np.ndarray) -> np.ndarray:
    """Bits that tell which of 512 classes of hashes hold an odd number of the set's.

    Every hash that only one of two sets holds flips one bit, so the sets differ in at least as
    many hashes as their outlines in bits.
    """
    odd = np.bincount((hashes * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(55)).astype(np.int64), minlength=64 * OUTLINE) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def over_texts(docs: DataFrame, text: str, rows_of: Callable[[int, np.ndarray], dict[str, np.ndarray | list] | None],
               schema: str, types: dict[str, pa.DataType]) -> DataFrame:
    """Rows that ``rows_of`` makes of each distinct shingle set that a task meets."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        parts: list[dict] = []
        held = 0

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({c: pa.array(np.concatenate([p[c] for p in parts]) if t != pa.binary() else [x for p in parts for x in p[c]], t)
                                               for c, t in types.items()})
        for batch in batches:
            for hashes in shingle_sets(batch.column(0)):
                if len(hashes) and (node := signature(hashes)) not in seen:
                    seen.add(node)
                    if (part := rows_of(node, hashes)) is not None:
                        parts.append(part)
                        held += len(hashes)
                        if held > 200_000:
                            yield flush()
                            parts, held = [], 0
        if parts:
            yield flush()
    return docs.select(text).mapInArrow(work, schema)


def survey(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, np.ndarray]:
    """Every document's ``node`` (signature of its set), ``n`` (its size) and ``outline``, and the shingles' frequencies."""
    kind = docs.schema[key].dataType

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, kind_ = np.zeros(1 << SLOT_BITS, np.int64), None
        for batch in batches:
            kind_ = batch.column(0).type
            nodes, sizes, outlines = [], [], []
            for hashes in shingle_sets(batch.column(1)):
                np.add.at(counts, slots(hashes), 1)
                nodes.append(signature(hashes) if len(hashes) else None)
                sizes.append(len(hashes))
                outlines.append(outline(hashes))
            rest = [None] * len(nodes)
            yield pa.RecordBatch.from_pydict({"key": batch.column(0), "node": pa.array(nodes, pa.int64()), "n": pa.array(sizes, pa.int64()), "outline": pa.array(outlines, pa.list_(pa.int64())),
                                              "block": pa.array(rest, pa.int32()), "counters": pa.array(rest, pa.binary())})
        blocks, counters = counter_rows(counts)
        if len(blocks):
            rest = [None] * len(blocks)
            yield pa.RecordBatch.from_pydict({"key": pa.array(rest, kind_), "node": pa.array(rest, pa.int64()), "n": pa.array(rest, pa.int64()), "outline": pa.array(rest, pa.list_(pa.int64())),
                                              "block": blocks, "counters": counters})
    found = durable(docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
                    .mapInArrow(work, f"key {kind.simpleString()}, node long, n long, outline array<long>, block int, counters binary"))
    return found.where("n is not null").select("key", "node", "n", "outline"), summed(found.where("block is not null"), 1 << SLOT_BITS)


def shared_prefixes(docs: DataFrame, text: str, frequency: np.ndarray, percent: int) -> DataFrame:
    """``shingle``, ``node``, ``n``, ``place``, ``early`` for the rare shingles that several distinct sets share.

    A set of n shingles that is similar to another shares at least ``percent`` of its own, so one
    of its first n - ceil(percent * n / 100) + 1 is shared, in any common order. These are sent
    once, to where their equals are; what stands alone there goes no further. Of two similar sets,
    the first shared shingle is ``early`` in at least one.
    """
    order = docs.sparkSession.sparkContext.broadcast(frequency)

    def posting(node: int, hashes: np.ndarray) -> dict:
        n = len(hashes)
        rank = (order.value[slots(hashes)].astype(np.uint64) << np.uint64(34)) | (hashes >> np.uint64(30))
        first = hashes[np.argsort(rank, kind="stable")[:n + percent * -n // 100 + 1]]
        # Both numbers in one, which is shorter to send.
        return {"shingle": first.view(np.int64), "node": np.full(len(first), node), "sizes": (n << 31) + np.arange(len(first))}

    sent = over_texts(docs, text, posting, "shingle long, node long, sizes long", dict.fromkeys(("shingle", "node", "sizes"), pa.int64()))
    here = Window.partitionBy("shingle")
    n, place = F.shiftright("sizes", 31), F.col("sizes").bitwiseAND((1 << 31) - 1)
    met = (sent.repartition("shingle").withColumn("least", F.min("node").over(here)).withColumn("most", F.max("node").over(here)).where("least != most")
           .select("shingle", "node", n.alias("n"), place.alias("place")).dropDuplicates(["shingle", "node"]))
    early = (100 + percent) * F.col("place") <= (100 - percent) * F.col("n")
    return durable(met.withColumn("early", early))


def may_be_similar(a: str, b: str, percent: int) -> Column:
    """Length and positional filter for two postings of one shingle, named by their column prefixes.

    The positions are judged as if no earlier shingle were shared. That holds for the first one
    that a pair shares, so a similar pair passes there.
    """
    n, m, i, j = F.col(f"{a}.n"), F.col(f"{b}.n"), F.col(f"{a}.place"), F.col(f"{b}.place")
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * F.least(n - i, m - j) >= percent * (n + m))


def alike_in_outline(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) without those whose outlines alone show too many different shingles."""
    nodes = documents.where("n > 0").groupBy("node").agg(F.first("n").alias("n"), F.first("outline").alias("outline"))
    first, second = (nodes.select(F.col("node").alias(c), F.struct("n", "outline").alias(f"of_{c}")) for c in "ab")
    different = sum(F.bit_count(F.col("of_a.outline")[i].bitwiseXOR(F.col("of_b.outline")[i])) for i in range(OUTLINE))
    return (pairs.join(first, "a").join(second, "b")
            .where((100 + percent) * different <= (100 - percent) * (F.col("of_a.n") + F.col("of_b.n"))).select("a", "b"))


def overlap(a: np.ndarray, b: np.ndarray, least: float) -> int:
    """Hashes that two sorted sets share, or 0 once their halves show that these are too few."""
    middle = a[len(a) // 2]
    i, j = len(a) // 2, int(np.searchsorted(b, middle))
    if min(i, j) + min(len(a) - i, len(b) - j) < least:
        return 0
    return len(np.intersect1d(a, b, assume_unique=True))


def whole_sets(docs: DataFrame, key: str, text: str, documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and ``set`` (its sorted hashes) for the distinct ``nodes``.

    One document stands for each node, and only the texts of these are hashed again. Their keys are
    sent to all executors if they are few enough, else texts and keys are dealt by key.
    """
    def hashed(of: str) -> Column:
        return F.xxhash64(of).alias("hashed_key")
    wanted = durable(documents.join(nodes, "node").groupBy("node").agg(F.min("key").alias("key")).select(hashed("key")).distinct())
    if wanted.count() <= BROADCAST_KEYS:
        wanted = F.broadcast(wanted)
    near = docs.select(F.col(text).alias("text"), hashed(key)).join(wanted, "hashed_key", "left_semi")
    sets = over_texts(near, "text", lambda node, hashes: {"node": np.array([node]), "set": [hashes.tobytes()]},
                      "node long, set binary", {"node": pa.int64(), "set": pa.binary()})
    return durable(sets.dropDuplicates(["node"]))


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) whose whole sets are similar enough."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(x) + len(y)
                shared = overlap(x, y, percent * both / (100 + percent) - 1e-6)
                keep.append(100 * shared >= percent * (both - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    first, second = (sets.select(F.col("node").alias(c), F.col("set").alias(f"set_{c}")) for c in "ab")
    return durable(pairs.join(first, "a").join(second, "b").select("a", "b", "set_a", "set_b").mapInArrow(work, "a long, b long"))


def similar_groups(docs: DataFrame, *, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """Every document's ``n_shingles`` and ``component_id``, the smallest key its links lead to.

    Two documents are linked if they share at least ``percent`` of all their distinct five-word
    shingles; A-Z count as a-z. Fewer than five words are one shingle. Null texts and texts
    without words are linked with nothing and keep their own key. Rows are returned as often as
    they come; rows with null keys take part, and keep null if they are linked with no others.
    """
    ship_package(docs.sparkSession)
    documents, frequency = survey(docs, key, text)

    def similar_pairs(pairs: DataFrame) -> DataFrame:
        pairs = durable(alike_in_outline(pairs, documents, percent))
        return verified(pairs, whole_sets(docs, key, text, documents, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()), percent)

    # A set is named by its smallest key, so that the smallest name in a group tells the group's; keys may be null.
    name = F.struct(F.col("key").isNull().alias("missing"), "key", "node")
    names = durable(documents.where("n > 0").groupBy("node").agg(F.min(name).alias("name")))

    def groups_of(links: DataFrame) -> DataFrame:
        first, second = (names.select(F.col("node").alias(c), F.col("name").alias(f"name_{c}")) for c in "ab")
        named = links.join(first, "a").join(second, "b").select(F.col("name_a").alias("a"), F.col("name_b").alias("b"))
        return connect(named).select("node.node", "root")

    postings = shared_prefixes(docs, text, frequency, percent)

    # All are compared with the set that has the fewest rarer shingles: of near copies, the least edited.
    posting = F.struct("place", "node", "n")
    pivots = postings.where("early").groupBy("shingle").agg(F.min(posting).alias("p"))
    met = postings.select("shingle", posting.alias("q")).join(pivots, "shingle")
    tried = met.where((F.col("q.node") != F.col("p.node")) & may_be_similar("q", "p", percent)) \
        .select(F.col("q.node").alias("a"), F.col("p.node").alias("b")).distinct()
    links = similar_pairs(tried)
    groups = groups_of(links)

    # What still lies in different groups though it shares a rare shingle. The largest group at a
    # shingle is not paired within itself: one side of each pair is from another group.
    placed = postings.join(groups, "node", "left").select("shingle", "early", posting.alias("q"), F.coalesce("root.node", "node").alias("root"))
    sizes = placed.groupBy("shingle", "root").count()
    main = sizes.groupBy("shingle").agg(F.max(F.struct("count", "root"))["root"].alias("main"), F.count("*").alias("groups")).where("groups > 1")
    open_ = durable(placed.join(main.drop("groups"), "shingle"))
    others = open_.where("root != main").select("shingle", F.col("q").alias("o"), F.col("root").alias("other"), F.col("early").alias("other_early"))
    apart = (F.col("root") != F.col("other")) & may_be_similar("q", "o", percent)
    rest = (open_.where("early").join(others, "shingle").where(apart)
            .union(open_.where("not early").join(others.where("other_early"), "shingle").where(apart))
            .select(F.least("q.node", "o.node").alias("a"), F.greatest("q.node", "o.node").alias("b")).distinct())
    more = similar_pairs(rest.join(tried.select(F.greatest("a", "b").alias("b"), F.least("a", "b").alias("a")), ["a", "b"], "left_anti"))
    if not more.isEmpty():
        groups = groups_of(links.union(more))

    of_sets = names.join(groups, "node", "left").select("node", F.coalesce("root", "name")["key"].alias("component_id"))
    alone = documents.where("n = 0").select("key", "n", F.col("key").alias("component_id"))
    return documents.where("n > 0").join(of_sets, "node").select("key", "n", "component_id").union(alone) \
        .select(F.col("key").alias(key), F.col("n").alias("n_shingles"), "component_id")
