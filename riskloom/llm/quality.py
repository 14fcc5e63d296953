"""Rule-based quality filtering whose cutoffs come with a guarantee on good documents.

Each rule compares one figure of a text with a cutoff. Cutoffs are chosen on labelled
documents, separately for each language: cutoffs are allowed if the exact binomial upper bound
on the share of good documents they reject stays within the tolerated rate. They are tested
together, in a fixed order from lax to strict. Each test's rejections contain those of the one
before, so the first cutoffs that lose too much end the order, and one test's risk covers it all.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import WORD, durable, small_enough

#: Candidate cutoffs by figure, the strictest first. A document is rejected above its cutoff.
CUTOFFS = {
    "symbol_ratio": (0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 1.0, 2.0),
    "dup_line_ratio": (0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9),
    "repeat_ratio": (0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5),
    "long_words": (7.0, 8.0, 9.0, 10.0, 12.0, 15.0, 20.0),
    "upper_ratio": (0.1, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9),
}
#: Part of the risk that is kept for testing each rule by itself, which helps where one rule
#: loses too many good documents for a joint test.
ALONE = 0.15


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in ``words``.

    Windows are sorted by hash, so equal ones become neighbours; the windows that have an equal
    neighbour are put back in text order, and each adds the words its predecessor did not cover.
    """
    windows = F.when(F.size(words) >= 4, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))))

    def repeated(windows: Column) -> Column:
        twins = F.filter(windows, lambda w, k: (w["h"] == F.get(windows, k - 1)["h"]) | (w["h"] == F.get(windows, k + 1)["h"]))
        return F.sort_array(F.transform(twins, lambda w: w["i"]))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
    return F.coalesce(F.aggregate(
        bound(F.sort_array(windows), repeated), start,
        lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(3), i - s["last"])).alias("n")), lambda s: s["n"]), F.lit(0))


def text_figures(text: Column) -> dict[str, Column]:
    """Counts that the rules rest on; a null text has none of anything."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "of_words": bound(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"))),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_upper": F.regexp_count(text, F.lit(r"[A-Z]")).cast("long"),
        "of_lines": bound(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))),
    }


def document_figures(docs: DataFrame, *, key: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """One narrow row per document: ``row`` (what identifies it), ``key``, ``stratum`` and its counts.

    ``base_failed`` marks documents of under 50 words and those with more than half of their
    words in repeated windows.
    """
    stratum = F.coalesce(F.col(language).cast("string"), F.lit(""))
    rows = docs.select(row_identity(key, text).alias("row"), F.col(key).alias("key"), stratum.alias("stratum"),
                       *[c.alias(name) for name, c in text_figures(F.col(text)).items()])
    rows = rows.select("row", "key", "stratum", "of_words.*", "of_lines.*", "n_symbols", "n_upper")
    return rows.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def row_identity(key: str, text: str) -> Column:
    """Key and text hash in a struct, which also compares where the key is null; null keys come last."""
    return F.struct(F.col(key).isNull().alias("missing"), F.col(key).alias("key"), F.xxhash64(text).alias("text"))


def ratios() -> dict[str, Column]:
    """The figure that each rule compares with its cutoff."""
    def over(a: str, b: str) -> Column:
        return F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    return {"symbol_ratio": over("n_symbols", "n_words"), "dup_line_ratio": over("n_dup_lines", "n_lines"),
            "repeat_ratio": over("n_repeat_words", "n_words"), "long_words": over("word_chars", "n_words"),
            "upper_ratio": over("n_upper", "word_chars")}


def log_binomial_cdf(n: Column, most: Column, rate: float) -> Column:
    """Logarithm of the chance of at most ``most`` hits in ``n`` trials at ``rate``, summed term by term."""
    odds = math.log(rate / (1 - rate))
    first = n * math.log(1 - rate)

    def add(state: Column, k: Column) -> Column:
        term = state["term"] + F.log((n - k + 1) / k) + odds
        high, low = F.greatest(term, state["sum"]), F.least(term, state["sum"])
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("sum"))
    steps = F.when(most > 0, F.sequence(F.lit(1).cast("long"), most)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(steps, F.struct(first.alias("term"), first.alias("sum")), add, lambda state: state["sum"])


def choose_cutoffs(figures: DataFrame, labels: DataFrame, *, key: str = "doc_id", good: str = "quality",
                   tolerated: float = 0.02, risk: float = 0.05,
                   cutoffs: dict[str, Sequence[float]] | None = None) -> DataFrame:
    """One row per stratum: ``stratum`` and ``cutoffs``, a map from rule to cutoff.

    With a chance of at least 1 - ``risk``, no stratum loses more than the share ``tolerated``
    of its good documents to all rules together. The strata that have enough labelled good
    documents to prove anything share the risk: with the defaults, one stratum needs 157 of them
    and each of four 225, if none is lost. Of the allowed cutoffs those are taken that
    reject the most labelled bad documents, less the good ones, and the laxest of those. A
    stratum for which the labels prove no cutoffs, or reject nothing bad, is left out; documents
    whose label is null do not count.
    """
    cutoffs = cutoffs or CUTOFFS
    # All cutoffs from lax to strict, the rules in turn. A step is a place in this order.
    order = sorted((place / len(values), rule, float(c)) for rule, values in cutoffs.items()
                   for place, c in enumerate(sorted(values, reverse=True)))
    steps_of = {rule: [i for i, (_, r, _) in enumerate(order) if r == rule] for rule in cutoffs}
    marked = labels.select(F.col(key).alias("key"), F.col(good).alias("good")).where("good is not null")
    rows = figures.where(~F.col("base_failed")).join(marked, "key")
    value = ratios()
    hits = F.array_compact(F.array(*[F.when(value[rule] > c, F.lit(i)) for i, (_, rule, c) in enumerate(order)]))
    # Documents that the same steps reject are counted together: however many labels there are,
    # a stratum has only so many combinations.
    seen = (rows.select("stratum", (F.col("good") == 1).alias("good"), hits.alias("hits")).groupBy("stratum", "good", "hits")
            .agg(F.count("*").alias("n")).groupBy("stratum")
            .agg(F.collect_list(F.struct("good", "hits", "n")).alias("seen"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("n")))
    # Which strata are tested depends on their number of good documents alone, not on what these lose.
    seen = durable(seen.where(F.col("n") >= math.log(risk * (1 - ALONE)) / math.log(1 - tolerated)))

    def outcome(tried: Column) -> Column:
        """The steps ``tried`` with the good documents they lose and ``gain``, the bad ones they reject less those."""
        return bound(tried, tally)

    def tally(steps: Column) -> Column:
        def add(total: Column, group: Column) -> Column:
            n = F.when(F.arrays_overlap(group["hits"], steps), group["n"]).otherwise(F.lit(0).cast("long"))
            return F.struct((total["lost"] + F.when(group["good"], n).otherwise(F.lit(0).cast("long"))).alias("lost"),
                            (total["gain"] + F.when(group["good"], -n).otherwise(n)).alias("gain"))
        none = F.lit(0).cast("long")
        return bound(F.aggregate("seen", F.struct(none.alias("lost"), none.alias("gain")), add),
                     lambda t: F.struct(t["gain"].alias("gain"), (-F.array_max(steps)).alias("laxness"), t["lost"].alias("lost"), steps.alias("steps")))

    def best(tried: Column, rate: float, level: float) -> Column:
        """The most useful of the outcomes ``tried`` that lose at most ``rate``; null if there is none."""
        return F.array_max(F.filter(tried, lambda t: (t["gain"] > 0) & (t["lost"] < F.col("n") * rate)
                                    & (log_binomial_cdf(F.col("n"), t["lost"], rate) <= math.log(level))))
    level = risk / max(1, seen.count())
    # Steps that reject no further bad document are passed over. Only bad documents decide on
    # that, so the tests on the good ones keep their guarantee.
    useful = F.array_compact(F.array_distinct(F.transform(F.filter("seen", lambda g: ~g["good"]), lambda g: F.array_min(g["hits"]))))
    together = F.transform("useful", lambda i: outcome(F.filter("useful", lambda h: h <= i)))
    alone = F.array(*[best(F.transform(F.array(*map(F.lit, steps)), lambda i: outcome(F.array(i))), tolerated / len(cutoffs),
                           level * ALONE / len(cutoffs))["steps"] for steps in steps_of.values()])
    found = (seen.withColumn("useful", useful)
             .select("*", best(together, tolerated, level * (1 - ALONE)).alias("together"), F.flatten(F.array_compact(alone)).alias("alone"))
             .select("stratum", F.array_max(F.array("together", F.when(F.size("alone") > 0, outcome(F.col("alone")))))["steps"].alias("steps")))
    strictest = F.array(*[F.struct(F.lit(rule).alias("rule"), F.get(
        F.array(*[F.lit(c) for *_, c in order]), F.array_max(F.array_intersect("steps", F.array(*map(F.lit, steps))))).alias("cutoff"))
        for rule, steps in steps_of.items()])
    return found.where("steps is not null").select(
        "stratum", F.map_from_entries(F.filter(strictest, lambda r: r["cutoff"].isNotNull())).alias("cutoffs"))


def judge_quality(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text",
                  language: str = "lang") -> DataFrame:
    """Every document's figures and ``kept``, the verdict of the base rules and the chosen cutoffs.

    Null and empty texts have no words and fail the base rules. Repeated rows are judged alike,
    documents without a language are a stratum of their own. Where labels are missing or too few,
    only the base rules act. An empty table gives an empty result.
    """
    figures = durable(document_figures(docs, key=key, text=text, language=language))
    chosen = small_enough(durable(choose_cutoffs(figures, labels)))
    passed = F.lit(True)
    for rule, value in ratios().items():
        passed = passed & F.coalesce(value <= F.try_element_at("cutoffs", F.lit(rule)), F.lit(True))
    return (figures.join(chosen, "stratum", "left")
            .withColumn("kept", ~F.col("base_failed") & passed).drop("cutoffs"))
