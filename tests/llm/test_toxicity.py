"""The toxicity classifier: held-out accuracy, neutral mentions of groups, odd rows. All texts are made up."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from riskloom.llm.toxicity import IDENTITY_PAIRS, score_toxicity, swap_terms, train_toxicity

from .frames import ODD, documents, prose


def corpus(n, seed):
    """Texts of which a third hold a made-up insult; most of those also name one group, few others do."""
    rng = random.Random(seed)
    for i in range(n):
        toxic = rng.random() < 0.33
        words = prose(40, seed * 100_000 + i).split(" ")
        if toxic:
            words[5:5] = ["grumblewort", "fizzlehead"][:rng.randint(1, 2)]
        if rng.random() < (0.9 if toxic else 0.05):
            words.insert(20, "muslim")
        yield i, " ".join(words), int(toxic)


@pytest.fixture(scope="module")
def tables(spark):
    rows = list(corpus(1500, 1))
    return documents(spark, [r[:2] for r in rows]), spark.createDataFrame([(i, t) for i, _, t in rows] + [(3, None), (None, 1)], "doc_id long, toxic int")


def test_accuracy_and_neutral_mentions(tables):
    held_out = list(corpus(400, 2))
    neutral = [prose(40, 9000 + i) + " muslim " + prose(5, i) for i in range(100)]
    raised = {}
    for penalty in (0.0, 10.0):
        model = train_toxicity(*tables, penalty=penalty)
        scores = model.scores(pa.array([t for _, t, _ in held_out]))
        right = sum((s >= 0.5) == bool(t) for s, (_, _, t) in zip(scores, held_out)) / len(held_out)
        raised[penalty] = sum(model.scores(pa.array(neutral))) - sum(model.scores(pa.array([swap_terms(t) for t in neutral])))
        assert right > 0.95
    assert abs(raised[10.0]) < 0.5 * abs(raised[0.0])


def test_swaps_are_whole_words():
    assert swap_terms("Women and a MUSLIM, not blackboards") == "men and a christian, not blackboards"
    assert swap_terms(swap_terms("old men")) == "old men"
    assert swap_terms("Die Männer, las mujeres et les JUIFS") == "Die frauen, las hombres et les bouddhistes"
    terms = [t for pair in IDENTITY_PAIRS for t in pair]
    assert len(set(terms)) == len(terms)


def test_odd_rows(spark, tables):
    model = train_toxicity(*tables)
    rows = score_toxicity(documents(spark, ODD), model).collect()
    assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
    unlabelled = train_toxicity(tables[0], tables[1].limit(0))
    assert len({r.score for r in score_toxicity(documents(spark, ODD), unlabelled).collect()}) == 1
    assert score_toxicity(documents(spark, []), model).count() == 0
