"""The corpus jobs over whole table folders, each against a plain version of what it promises."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from riskloom.llm import jobs

from .test_text_scans import by_pattern


@pytest.fixture(params=["small_tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def read(spark, folder, name, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(*columns).collect()]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def crc(text):
    return zlib.crc32(text.encode())


def same(rows, want):
    """Equal as collections in any order; nulls and repeated rows count."""
    assert Counter(map(tuple, rows)) == Counter(want)


def test_source_mix(spark, folder):
    docs = read(spark, folder, "documents", "doc_id", "source", "text")
    sizes = defaultdict(int)
    for _, source, text in docs:
        sizes[source] += len(words(text))
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), [3, 1, 2] * len(sizes)))
    # Sources that reach twice their size stop there; the others share what is left by weight.
    target, left = {}, 1.5 * sum(sizes.values())
    while free := [s for s in sizes if s not in target]:
        share = left / sum(weights[s] for s in free)
        full = [s for s in free if share * weights[s] > 2 * sizes[s]]
        target |= {s: 2 * sizes[s] for s in full} if full else {s: share * weights[s] for s in free}
        left -= sum(2 * sizes[s] for s in full)
    rows = jobs.source_mix(spark, folder).collect()
    source_of = {i: s for i, s, _ in docs}
    taken = defaultdict(int)
    for r in rows:
        source = source_of[r.doc_id]
        taken[source] += r.taken
        assert r.source_size == sizes[source] and r.target == pytest.approx(target[source]) and 0 <= r.taken <= 2 * r.size
    same([(r.doc_id, r["size"]) for r in rows], [(i, len(words(t))) for i, _, t in docs])
    longest = max(len(words(t)) for *_, t in docs)
    assert all(abs(taken[s] - target[s]) <= longest for s in sizes)


def test_document_shards(spark, folder):
    docs = read(spark, folder, "documents", "doc_id", "text")
    rows = jobs.document_shards(spark, folder).collect()
    same([(r.doc_id, r["size"], r.text_crc32, r.law, r.grown_shard) for r in rows],
         [(i, len((t or "").encode()) + 1, crc(t or ""), "bytes", None) for i, t in docs])
    slots, held = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        held[r.shard] += r["size"]
    assert set(slots) <= set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    groups = Counter()
    for _, t in docs:
        groups[t or ""] += len((t or "").encode()) + 1
    assert max(held.values()) <= sum(held.values()) / 16 + max(groups.values())
    assert len({(r.text_crc32, r["size"], r.shard) for r in rows}) == len({(r.text_crc32, r["size"]) for r in rows})


def test_page_archives(spark, folder, scratch):
    pages = [(i, (h or "").encode()) for i, h in read(spark, folder, "pages", "page_id", "html")]
    first = {}
    for i, payload in pages:
        if i is not None:
            first[payload] = min(i, first.get(payload, i))

    def record(i, payload):
        revisit = len(payload) >= 100 and i is not None and first[payload] != i
        return (i, len(payload), hashlib.sha256(payload).hexdigest(), *(("revisit", first[payload]) if revisit else ("response", None)))
    rows = jobs.page_archives(spark, folder, f"{scratch}/archives").drop("url").collect()
    same(rows, [record(*p) for p in pages])


def test_document_quality(spark, folder):
    def figures(i, text):
        found, lines = words(text), (text or "").split("\n")
        windows = [tuple(found[k:k + 3]) for k in range(len(found) - 2)]
        times = Counter(windows)
        repeated = {k + d for k, w in enumerate(windows) if times[w] > 1 for d in range(3)}
        doubled = sum(bool(words(line)) and line in earlier for line, earlier in zip(lines, seen_before(lines)))
        return (i, len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), doubled, len(repeated),
                len(found) < 50 or 100 * len(repeated) > 50 * len(found))

    def seen_before(lines):
        seen = set()
        for line in lines:
            yield seen
            seen.add(line)
    rows = jobs.document_quality(spark, folder).collect()
    same([r[:7] for r in rows], [figures(*d) for d in read(spark, folder, "documents", "doc_id", "text")])
    assert not any(r.base_failed and r.kept for r in rows) and any(r.kept for r in rows)


def test_personal_data_spans(spark, folder):
    def figures(i, text):
        found = by_pattern(text or "")
        kinds = Counter(k for k, *_ in found)
        digest = hashlib.sha256(",".join(f"{k}:{s}:{e}" for k, s, e in found).encode()).hexdigest()
        return (i, *[kinds[k] for k in ("email", "ip", "card", "phone")], digest)
    rows = jobs.personal_data_spans(spark, folder).collect()
    same([r[:6] for r in rows], [figures(*d) for d in read(spark, folder, "documents", "doc_id", "text")])


def test_url_verdicts(spark, folder):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/")]

    def judged(i, url):
        _, mark, rest = (url or "").partition("://")
        host = re.match(r"[^/?#]*", rest)[0] if mark else ""
        path = re.match(r"[^?#]*", rest[len(host):])[0] if mark else ""
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fit = [(h + p, verdict) for verdict, h, p in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        return (i, host, path, *(max(fit, key=lambda r: len(r[0])) if fit else (None, None)))
    rows = jobs.url_verdicts(spark, folder).collect()
    same([(r.page_id, r.host, r.path, r.rule, r.verdict if r.rule else None) for r in rows],
         [judged(*p) for p in read(spark, folder, "pages", "page_id", "url")])
    assert {r.verdict for r in rows} <= {"allow", "block"}


def test_toxicity_scores(spark, folder):
    rows = jobs.toxicity_scores(spark, folder).collect()
    same([(r.doc_id, r.held_out) for r in rows],
         [(i, i is not None and crc(str(i)) % 5 == 0) for i, in read(spark, folder, "documents", "doc_id")])
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_shared_line_removal(spark, folder):
    docs = [(i, (t or "").split("\n")) for i, t in read(spark, folder, "documents", "doc_id", "text")]
    if len({i for i, _ in docs}) < len(docs) or any(i is None for i, _ in docs):
        pytest.skip("which document holds a line first is only settled where ids are unique")

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip("\x20\x09\x0a\x0b\x0c\x0d"))
    holders = defaultdict(set)
    for i, lines in docs:
        for line in lines:
            holders[key(line)].add(i)

    def left(i, lines):
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        return i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()
    same(jobs.shared_line_removal(spark, folder).collect(), [left(*d) for d in docs])
