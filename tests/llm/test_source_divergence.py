"""The divergence of sources against plain counting with whole numbers."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tallystream.llm import source_divergence as sd

DOCS = "doc_id long, lang string, source string, text string"


def plain_audit(docs, min_docs=3, top=200):
    groups, spread, words = defaultdict(Counter), defaultdict(Counter), {}
    for i, (_, lang, source, text) in enumerate(docs):
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        groups[lang or "", source or ""].update(words)
        spread[lang or ""].update(set(words))
    rows = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in spread[lang].items() if n >= min_docs]
        mine = {s: c for (l, s), c in groups.items() if l == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        share, whole = {s: shares(c) for s, c in mine.items()}, shares(sum(mine.values(), Counter()))
        f = lambda p, q: (p - q) ** 2 // q
        for s, p in share.items():
            pairs = [(sum(f(p[t], q[t]) for t in kept), o) for o, q in share.items() if o != s]
            terms = [(f(p[t], whole[t]), t) for t in kept if mine[s][t] and p[t] > whole[t]]
            for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                rows += [(lang, s, part, item, value, r + 1) for r, (value, item) in enumerate(found[:limit])]
    return sorted(rows)


def audit(spark, docs, **options):
    return sorted(tuple(r) for r in sd.source_divergence(spark.createDataFrame(docs, DOCS), **options).collect())


def made_up_docs(n, seed=1):
    rng = random.Random(seed)
    stems = ["a", "The", "straße", "Éclair", "interior", "interiors", "internationalisation", "x" * 70, "x" * 71, "日本語"]
    word = lambda: rng.choice(stems) + rng.choice(["", "", "s", "ing", "%", "-b", str(rng.random())])
    docs = [(i, rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", None]),
             " ".join(word() for _ in range(rng.randrange(30)))) for i in range(n)]
    return docs + [(1, "en", "s1", None), (1, "en", "quiet", ""), (1, "xx", "s1", "only once"), (1, "xx", "s2", " 12 "),
                   (2, "yy", "alone", "a a b"), (2, "yy", "alone", "a a b"), (2, "yy", "alone", "a a b")]


def test_audit_equals_plain_counting(spark):
    docs = made_up_docs(150)
    assert audit(spark, docs) == plain_audit(docs)
    assert audit(spark, docs, min_docs=5, top_terms=2) == plain_audit(docs, 5, 2)


def test_small_buffers_change_nothing(spark, monkeypatch):
    docs = made_up_docs(40)
    batch = sd.pa.RecordBatch.from_pylist([{"lang": l or "", "source": s or "", "text": (t or "").encode()} for _, l, s, t in docs])
    add = lambda rows: {k: sum(r["docs"] for r in rows if (r["lang"], r["source"], r["term"]) == k)
                        for k in {(r["lang"], r["source"], r["term"]) for r in rows}}
    whole = [r for b in sd.count_prefixes(iter([batch]), 0, 8, None) for r in b.to_pylist()]
    monkeypatch.setattr(sd, "HELD_TERMS", 3)
    pieces = [r for b in sd.count_prefixes(iter([batch]), 0, 8, None) for r in b.to_pylist()]
    assert len(pieces) > len(whole) and add(pieces) == add(whole)


def test_large_counts_stay_exact():
    count, total = 8 * 10**15, 9 * 10**15
    assert sd.shares(sd.np.array([count]), sd.np.array([total]))[0] == 1 + 10**9 * (count + 1) // total


@pytest.mark.parametrize("docs", [[], [(1, None, None, None)]])
def test_no_words(spark, docs):
    assert audit(spark, docs) == []


@pytest.mark.parametrize("cells", [None, 4])
def test_all_sources_are_compared(monkeypatch, cells):
    """Small and very large shares, and sums split into parts of the sources."""
    if cells:
        monkeypatch.setattr(sd, "HELD_CELLS", cells)
    rng = random.Random(3)
    totals = {"en": {"a": 10**6, "b": 10**12, "c": 50, "d": 7}}
    terms = [[{"source": s, "count": rng.randrange(n)} for s, n in totals["en"].items() if rng.random() < 0.7] for _ in range(40)]
    n_parts = -(-4 // sd.sources_in_part(4))
    rows = [{"lang": "en", "part": part, "sources": t} for part in range(n_parts) for t in terms]
    got = {r["number"]: r["sums"] for b in sd.compare_sources(iter([sd.pa.RecordBatch.from_pylist(rows)]), totals) for r in b.to_pylist()}
    share = lambda term, s: 1 + 10**9 * (sum(e["count"] for e in term if e["source"] == s) + 1) // totals["en"][s]
    want = [[sum((share(t, a) - share(t, b)) ** 2 // share(t, b) for t in terms) for b in "abcd"] for a in "abcd"]
    assert got == dict(enumerate(want))
