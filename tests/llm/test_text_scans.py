"""Operations that judge each text or URL by itself: personal data, URL rules, token counts."""

from __future__ import annotations

import os
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.pii import find_spans, may_be_disguised, passes_luhn, personal_data, plain_spans, reveal
from riskloom.llm.token_counts import PieceCounter, count_tokens, read_pieces
from riskloom.llm.urls import RuleIndex, judge_urls, site_rule, split_url, word_rule

from .frames import ODD, documents

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def by_pattern(text):
    def holds(kind, found):
        n = len(re.findall("[0-9]", found))
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")), "phone": 8 <= n <= 15,
                "card": 16 <= n <= 19 and passes_luhn(re.sub("[^0-9]", "", found))}[kind]
    return [(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if holds(kind, m[0])]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["a", "é", "@", ".", "-", " ", "+1", "4111 1111 1111 1111", "10.0.0.7", "256", "7", "x@y.zz", "(", "\n", "%"]), max_size=14).map("".join))
def test_plain_finds_equal_the_patterns(text):
    assert plain_spans(text) == by_pattern(text)


@pytest.mark.parametrize("text, kind, found", [  # made-up identifiers
    ("write to bob (at) mail dot example dot com today", "email", "bob (at) mail dot example dot com"),
    ("write to bob (at) example.com today", "email", "bob (at) example.com"),
    ("write to bob [at] example.com today", "email", "bob [at] example.com"),
    ("host one.two.three.four is down", "ip", "one.two.three.four"),
    ("host (fıve).two.three.four, fıve.two.three.four", "ip", "fıve.two.three.four"),
    ("write to bоb@exаmple.com today", "email", "bоb@exаmple.com"),
    ("call plus one five five five zero one zero zero two two now", "phone", "plus one five five five zero one zero zero two two"),
    ("４111 1111 1111 1111", "card", "４111 1111 1111 1111"),
    ("schreib an hans at beispiel punkt de bitte", "email", "hans at beispiel punkt de"),
    ("schreib an hans [ät] beispiel.de bitte", "email", "hans [ät] beispiel.de"),
    ("escribe a bob arroba example punto com hoy", "email", "bob arroba example punto com"),
    ("contact : jean arobase exemple.fr, merci", "email", "jean arobase exemple.fr"),
    ("Server null.fünf.acht.eins antwortet", "ip", "null.fünf.acht.eins"),
    ("servidor cuatro punto tres punto dos punto uno caído", "ip", "cuatro punto tres punto dos punto uno"),
    ("appelez le plus trois trois un quatre deux zéro un un neuf un vite", "phone", "plus trois trois un quatre deux zéro un un neuf un"),
])
def test_disguised_finds_map_back_to_the_source(text, kind, found):
    assert [(k, text[s:e], d) for k, s, e, d in find_spans(text)] == [(kind, found, True)]


@pytest.mark.parametrize("text, plain", [  # made-up addresses
    ("jоhn@example.com", "hn@example.com"), ("john dot smith@example.com", "smith@example.com"),
    ("bob@mail.example dot com", "bob@mail.example"),
])
def test_a_disguise_that_reaches_beyond_a_plain_find_is_kept(text, plain):
    found = [(f"see {text} now"[s:e], d) for _, s, e, d in find_spans(f"see {text} now")]
    assert sorted(found) == sorted([(plain, False), (text, True)])
    assert [d for *_, d in find_spans("see bob@example.com or (at) noon")] == [False]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["a", " ", "(", "]", "<", "at", "AT", "dot", "Dot", "one", "ſix", "NİNE", "plus", "-", ".", "о", "４", "é", "\n", "ät", "un", "uno", "Fünf", "punkt", "arroba"]), max_size=8).map("".join))
def test_every_disguise_is_looked_for(text):
    assert may_be_disguised(text) or reveal(text) is None


def test_an_article_after_a_number_is_no_digit():
    assert find_spans("appelez le +33 1 99 00 12 34 un soir") == [("phone", 11, 28, False)]  # a made-up number


def test_neutral_texts_hold_nothing():
    for text in ("We met at noon. One of two dots.", "look at example.com", "Visit us at example dot com", "Read more at shop dot example dot com",
                 "Un ami, un point de vue, uno de los dos", "Der Punkt ist um acht erreicht", "Привет, как дела", None, "", "1" * 100_000, "a" * 100_000):
        assert find_spans(text) == []


def test_personal_data_of_odd_rows(spark):
    rows = personal_data(documents(spark, [*ODD, (9, "é x@y.zz")])).collect()
    assert len(rows) == len(ODD) + 1
    assert [tuple(s) for r in rows for s in r.spans] == [("email", 2, 8, False)]
    assert personal_data(documents(spark, [])).count() == 0


RULES = [site_rule("allow", "com"), site_rule("block", "example.com", "/en/"), site_rule("allow", "www.example.com", "/en/"),
         site_rule("block", "net", "/es/"), word_rule("block", "casino")]


@pytest.mark.parametrize("url, rule, verdict", [
    ("https://Example.com/en/1?x=/es/", "example.com/en/", "block"), ("http://a.www.example.com/en/", "www.example.com/en/", "allow"),
    ("http://myexample.com/en/1", "com/", "allow"), ("http://example.com", None, "allow"), ("http://x.net/es", None, "allow"),
    ("http://x.net/es/a#b", "net/es/", "block"), ("http://best-casino.org/", None, "block"), ("http://casinos.org/", None, "allow"),
    ("http://casino.com/", "com/", "allow"), ("no url", None, "allow"), (None, None, "allow"), ("http://x.org/?casino", None, "allow"),
])
def test_url_rules(url, rule, verdict):
    host, path, found, _, judged = RuleIndex(RULES, {"com": 9}).judge(url, "allow")
    assert (host, path) == split_url(url) and (found, judged) == (rule, verdict)


def test_urls_of_a_table(spark):
    pages = spark.createDataFrame([(1, "http://A.NET/es/x", "old"), (1, "http://A.NET/es/x", "old"), (None, None, None)], "page_id long, url string, judged string")
    rows = judge_urls(pages, RULES).collect()
    assert sorted((r.judged.host, r.judged.verdict) for r in rows) == [("", "allow"), ("a.net", "block"), ("a.net", "block")]
    assert judge_urls(pages.limit(0), RULES).count() == 0


@pytest.fixture(scope="module")
def pieces():
    return read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def reference(pieces):
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = [("<unk>", 0.0), *[(f"<0x{i:02X}>", 0.0) for i in range(256)], *pieces]
    tokenizer = Tokenizer(models.Unigram(vocabulary, 0, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_token_counts_equal_the_tokenizer(pieces):
    count, want = PieceCounter(pieces).count, reference(pieces)

    @settings(max_examples=300, deadline=None)
    @given(st.text(alphabet=st.sampled_from(list("abcdest  \n.é漢😀▁\tAZ")), max_size=60))
    def same(text):
        assert count(text) == want(text)
    same()


def test_ties_go_to_the_earlier_start():
    pieces = [("▁", -1.0), ("a", -1.0), ("b", -1.0), ("c", -1.0), ("ab", -1.0), ("bc", -1.0), ("abc", -2.0), ("▁a", -2.0)]
    want = reference(pieces)
    assert all(PieceCounter(pieces).count(t) == want(t) for t in ("abc", "a", "ab", "abcabc", "cab bca", "xabx"))


def test_tokens_of_odd_rows(spark, pieces):
    rows = count_tokens(documents(spark, ODD), pieces).collect()
    counter = PieceCounter(pieces)
    assert len(rows) == len(ODD) and all(r.n_tokens == counter.count(r.text) for r in rows)
