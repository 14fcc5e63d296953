"""Quality rules: figures by brute force, exact binomial bound, cutoffs that spare good documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.quality import choose_cutoffs, document_figures, judge_quality, log_binomial_cdf

from .frames import ODD, documents, prose


def figures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_figures_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [(i, "".join(rng.choice(["a ", "b ", "c", "\n", "a b c ", "# ", "é|", "\t"]) for _ in range(rng.randint(0, 60)))) for i in range(300)]
    rows = document_figures(documents(spark, [*texts, *ODD])).collect()
    got = Counter((r.key, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows)
    assert got == Counter((i, *figures(t)) for i, t in [*texts, *ODD])


def test_binomial_bound(spark):
    cases = [(10, 0, 0.1), (500, 3, 0.1), (5000, 12, 0.1), (40, 40, 0.1)]
    rows = spark.createDataFrame([c[:2] for c in cases], "n long, x long").select(log_binomial_cdf(F.col("n"), F.col("x"), 0.1)).collect()
    for (n, x, p), row in zip(cases, rows):
        terms = [math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log(1 - p) for k in range(x + 1)]
        assert row[0] == pytest.approx(max(terms) + math.log(sum(math.exp(t - max(terms)) for t in terms)), abs=1e-6)


@pytest.fixture(scope="module")
def corpus(spark):
    """5,000 good texts, of which a few hold symbols, and 300 bad ones full of them."""
    good = [(i, prose(60, i) + (" # % &" if i % 1000 == 0 else "")) for i in range(5000)]
    bad = [(9000 + i, prose(60, i).replace(" ", " ### ")) for i in range(300)]
    labels = spark.createDataFrame([(i, 1) for i, _ in good] + [(i, 0) for i, _ in bad] + [(None, 1), (4, None)], "doc_id long, quality int")
    return documents(spark, good + bad), labels


def test_cutoffs_reject_bad_and_spare_good(spark, corpus):
    docs, labels = corpus
    rows = judge_quality(docs, labels).collect()
    assert all(not r.kept for r in rows if r.key >= 9000)
    assert sum(not r.kept for r in rows if r.key < 9000) <= 100


def test_no_cutoff_without_proof(spark, corpus):
    docs, labels = corpus
    few = document_figures(docs)
    assert choose_cutoffs(few, labels.where("doc_id % 50 = 0")).count() == 0
    assert choose_cutoffs(few, labels.limit(0)).count() == 0
    odd = judge_quality(documents(spark, ODD, lang=None), labels.limit(0)).collect()
    assert len(odd) == len(ODD) and all(r.kept == (r.key == 6 and not r.base_failed) for r in odd)
    assert judge_quality(documents(spark, []), labels).count() == 0


def test_few_labels_prove_cutoffs(spark, corpus):
    docs, labels = corpus
    figures = document_figures(docs)
    few = labels.where("doc_id between 1 and 157 or doc_id >= 9000")
    assert [(r.stratum, list(r.cutoffs)) for r in choose_cutoffs(figures, few).collect()] == [("en", ["symbol_ratio"])]
    assert choose_cutoffs(figures, labels.where("doc_id between 1 and 155 or doc_id >= 9000")).count() == 0


def test_every_language_is_judged_by_its_own_labels(spark):
    """Polish has enough labels, Czech too few, and documents without a language have enough again."""
    def texts(first, good):
        return [(first + i, prose(60, i)) for i in range(good)] + [(first + 5000 + i, prose(60, i).replace(" ", " ### ")) for i in range(40)]
    parts = {"pl": texts(0, 300), "cs": texts(10_000, 100), None: texts(20_000, 300)}
    docs = reduce(DataFrame.union, [documents(spark, rows, lang=lang) for lang, rows in parts.items()])
    labels = spark.createDataFrame([(i, int(i % 10_000 < 5000)) for rows in parts.values() for i, _ in rows], "doc_id long, quality int")
    lost = Counter(r.key // 10_000 for r in judge_quality(docs, labels).where("not kept").collect())
    assert lost == {0: 40, 2: 40}


def test_an_unsuited_rule_does_not_stop_the_others(spark):
    """A twentieth of the good documents, and some bad ones, are in capitals; the other bad ones hold symbols."""
    def row(i, good, symbols, upper):
        return (i, "en", False, 100, 500, 0, 10, 0, symbols, upper), (i, good)
    rows = [*(row(i, 1, 0, 490 if i % 20 == 0 else 0) for i in range(4000)), *(row(5000 + i, 0, 0, 490) for i in range(20)),
            *(row(6000 + i, 0, 80, 0) for i in range(100))]
    figures = spark.createDataFrame([r for r, _ in rows], "key long, stratum string, base_failed boolean, n_words long, word_chars long, "
                                    "n_repeat_words long, n_lines long, n_dup_lines long, n_symbols long, n_upper long")
    found = choose_cutoffs(figures, spark.createDataFrame([x for _, x in rows], "doc_id long, quality int")).collect()
    assert [r.cutoffs for r in found] == [{"symbol_ratio": 0.5}]
