"""The stored Merkle tree and the proofs of single rows, against a tree built in plain Python."""

from __future__ import annotations

import hashlib

from riskloom.llm.manifest import build_manifest, check_rows

from .frames import ODD, SCHEMA, documents, prose

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS))


def climb(level: list[str], place: int) -> tuple[str, list[str]]:
    """The root over ``level`` and the digests that a proof for ``place`` needs."""
    beside: list[str] = []
    while len(level) > 1:
        runs = [level[i:i + 16] for i in range(0, len(level), 16)]
        beside += runs[place // 16][:place % 16] + runs[place // 16][place % 16 + 1:]
        level, place = [digest(*run) for run in runs], place // 16
    return level[0], beside


def test_equals_plain_tree(spark, scratch):
    docs = documents(spark, [(i, prose(5, i)) for i in range(300)], source="a")
    for source, first, n in ((None, 1000, 17), ("b", 2000, 1), ("é", 3000, 16)):
        docs = docs.union(documents(spark, [(first + i, prose(5, first + i)) for i in range(n)], source=source))
    build_manifest(docs.withColumn("at", docs.doc_id), f"{scratch}/tree")
    rows = docs.collect()
    sources = sorted({r.source for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: [leaf(r) for r in sorted(rows, key=lambda r: r.doc_id) if r.source == s] for s in sources}
    subroots = [climb(leaves[s], 0)[0] for s in sources]
    found = {r.doc_id: r for r in check_rows(spark, f"{scratch}/tree", docs).collect()}
    assert len(found) == len(rows)
    for row in rows:
        own, own_beside = climb(leaves[row.source], leaves[row.source].index(leaf(row)))
        root, beside = climb(subroots, sources.index(row.source))
        assert tuple(found[row.doc_id]) == (row.doc_id, leaf(row), own, root, digest(*own_beside, *beside), root, True)


def test_changed_and_missing_rows(spark, scratch):
    docs = documents(spark, [(i, prose(5, i)) for i in range(40)])
    build_manifest(docs, f"{scratch}/tree")
    now = docs.where("doc_id != 7").replace({prose(5, 3): "changed"}, subset="text").union(documents(spark, [(99, "new")]))
    found = {r.doc_id: r for r in check_rows(spark, f"{scratch}/tree", now).collect()}
    assert set(found) == set(range(40)) and {i for i, r in found.items() if not r.verified} == {3, 7}
    assert found[7].folded_root is None and found[3].folded_root not in (None, found[3].root)


def test_odd_rows(spark, scratch):
    docs = documents(spark, ODD)
    build_manifest(docs, f"{scratch}/odd")
    found = check_rows(spark, f"{scratch}/odd", docs).collect()
    assert len(found) == len(ODD) and all(r.verified for r in found)
    alone = documents(spark, [(1, "x")])
    build_manifest(alone, f"{scratch}/alone")
    only = check_rows(spark, f"{scratch}/alone", alone).first()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.siblings_sha256 == digest()
    nothing = spark.createDataFrame([], SCHEMA)
    build_manifest(nothing, f"{scratch}/nothing")
    assert check_rows(spark, f"{scratch}/nothing", docs).count() == 0
