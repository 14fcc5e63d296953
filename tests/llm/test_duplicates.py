"""Near-duplicate groups and benchmark leaks against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from riskloom.llm.components import connect
from riskloom.llm.decontaminate import find_leaks, search_plan
from riskloom.llm.similar import similar_groups

from .frames import ODD, documents, prose


def shingle_set(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\x0b", " ").replace("\x0c", " ") \
        .replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def groups(texts):
    """Smallest linked id by document, comparing all pairs."""
    sets = [(i, shingle_set(t)) for i, t in texts]
    root = list(range(len(sets)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a in range(len(sets)):
        for b in range(a):
            x, y = sets[a][1], sets[b][1]
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                root[find(a)] = find(b)
    least = {}
    for a, (i, _) in enumerate(sets):
        least[find(a)] = min((v for v in (i, least.get(find(a))) if v is not None), default=None)
    return sorted(((i, len(s), least[find(a)] if s else i) for a, (i, s) in enumerate(sets)), key=repr)


def edited(text, edits, rng):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def check(spark, texts):
    rows = similar_groups(documents(spark, texts).repartition(5)).collect()
    assert sorted((tuple(r) for r in rows), key=repr) == groups(texts)


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    bases = [prose(rng.choice((3, 8, 30, 120)), s) for s in range(25)]
    passage = prose(60, 999)
    texts = [(i, edited(rng.choice(bases), rng.randint(0, 3), rng)) for i in range(250)]
    # Texts that share a long passage lie on both sides of the threshold.
    texts += [(300 + i, passage + " " + prose(rng.randint(5, 25), i)) for i in range(60)] + [(400 + i, bases[-1].upper()) for i in range(20)]
    check(spark, texts + ODD)


def test_chain_is_one_group_though_its_ends_differ(spark):
    rng, text, texts = random.Random(8), prose(100, 1), []
    for i in range(30):
        texts.append((100 - i, text))
        text = edited(text, 1, rng)
    check(spark, texts)


def test_no_documents(spark):
    assert similar_groups(documents(spark, [])).count() == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(1000, i) for i in range(500, 560)] + [(7, 7), (-5, -3)]
    found = {r.node: r.root for r in connect(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 500 for i in [1000, *range(500, 560)]}, -5: -5, -3: -5}


def test_leaks(spark):
    items = [(1, prose(40, 71)), (2, prose(15, 72)), (3, "too few words"), (4, None), (5, prose(400, 73)), (None, prose(20, 74)), (2, prose(15, 72))]
    rng = random.Random(4)
    long_text = prose(8000, 5)
    texts = [(10, long_text + "\n" + items[0][1].upper().replace(" ", ", ") + ". " + long_text), (11, long_text), (12, items[1][1]),
             (13, items[4][1].rsplit(" ", 30)[0]), (14, items[4][1].rsplit(" ", 200)[0]), (15, edited(items[4][1], 6, rng)), (None, "x " + items[0][1]),
             (12, items[1][1])]
    got = {(r.doc_id, r.item_id, r.n_shingles) for r in find_leaks(documents(spark, texts + ODD), spark.createDataFrame(items, "item_id long, text string")).collect()}
    want = {(d, i, len(shingle_set(t))) for d, x in texts for i, t in items if len((t or "").split()) >= 5
            for x_set in [shingle_set((x or "").replace(",", "").replace(".", ""))] if len(x_set & shingle_set(t)) >= 0.8 * len(shingle_set(t))}
    assert got == want and {(10, 1), (12, 2), (13, 5), (None, 1)} <= {w[:2] for w in want} and (14, 5) not in {w[:2] for w in want}
    assert find_leaks(documents(spark, []), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert find_leaks(documents(spark, texts), spark.createDataFrame([], "item_id long, text string")).select(F.count("*")).first()[0] == 0


def test_no_document_with_enough_of_an_item_escapes_the_sketch(spark):
    for containment in (0.5, 0.8, 1.0):
        plan = search_plan(F.col("id"), containment)
        for n, length, needed in spark.range(1, 3000).select("id", *plan).collect():
            assert min(length, n) - int((1 - containment) * n + 1e-9) >= needed >= 1


def test_items_without_id_and_documents_that_share_a_phrase(spark):
    item, phrase = prose(200, 1), " ".join(prose(200, 1).split()[:12])
    rows = find_leaks(documents(spark, [(1, "see " + item), (2, phrase + " " + prose(90, 2))]),
                      spark.createDataFrame([(None, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.containment) for r in rows] == [(1, None, 1.0)]


def test_short_benchmark_items_match_as_a_whole(spark):
    items = [(1, "Boiling point?"), (2, "Lyon"), (3, "one two three four"), (4, "水的沸点"), (5, "水的沸点是多少度"), (6, "?!")]
    texts = [(1, "The boiling point, of water"), (2, "point boiling"), (3, "in Lyon"), (4, "lyons"), (5, "zero one two three four five"),
             (6, "one two three"), (7, "问：水的沸点是多少度？"), (8, "水的点"), (9, None), (10, "Lyon")]
    rows = find_leaks(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.n_shingles) for r in rows} == {(1, 1, 1), (3, 2, 1), (10, 2, 1), (5, 3, 1), (7, 4, 1), (7, 5, 4)}
