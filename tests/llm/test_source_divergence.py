"""The divergence of sources against a plain count."""

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from shelfwise.llm import source_divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
DOCS = "source string, text string, lang string, term string, n int"


def plain(docs, least_docs, most):
    """Every term and every pair of sources, one by one."""
    counts, within = defaultdict(Counter), defaultdict(Counter)
    for source, text, lang in docs:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        within[lang or ""].update(set(terms))
    out = set()
    for lang, documents in within.items():
        kept = {t for t, n in documents.items() if n >= least_docs}

        def shares(count):
            whole = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // whole for t in kept}

        groups = {s: c for (x, s), c in counts.items() if x == lang}
        everything = shares(sum(groups.values(), Counter()))
        p = {s: shares(c) for s, c in groups.items()}
        for source, count in groups.items():
            pairs = [(o, sum((p[source][t] - q[t]) ** 2 // q[t] for t in kept)) for o, q in p.items() if o != source]
            terms = [(t, (p[source][t] - q) ** 2 // q) for t, q in everything.items() if count[t] and p[source][t] > q]
            for part, items, last in (("pair", pairs, None), ("term", terms, most)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, source, part, *x, i) for i, x in enumerate(items[:last], 1)}
    return out


@pytest.mark.parametrize("most", [3, 200])
def test_ranks_match_a_plain_count(spark, most, monkeypatch):
    monkeypatch.setattr(source_divergence, "TERMS_PER_BLOCK", 15)
    monkeypatch.setattr(source_divergence, "HELD_COUNTS", 50)
    monkeypatch.setattr(source_divergence, "MATRIX", 20)
    r = random.Random(most)
    vocabulary = ["".join(x) for x in itertools.product("abÄé", "oU", "rst")] + ["ZEBRA", "zebra", "😀"]
    docs = [(r.choice(["a", "b", "c", None]), "1 ".join(r.choices(vocabulary, k=r.randint(1, 12))), r.choice(["en", "de"])) for _ in range(90)]
    docs += [("alone", "one more word", "xx"), ("empty", None, "en"), ("", "", None), ("b", "again " * 3_000, "en")] + [docs[0]] * 4
    table = spark.createDataFrame([(*x, "extra", 1) for x in docs], DOCS)
    found = source_divergence.audit_sources(table, 3, most)
    assert sorted(map(tuple, found.collect())) == sorted(plain(docs, 3, most))
    assert source_divergence.audit_sources(table.limit(0)).count() == 0


def test_shares_stay_exact_for_huge_counts(spark):
    # made-up counts, beyond what 10^9 * count could hold in 64 bits
    rows = [(10**13, 3 * 10**13, 10**7), (10**13 - 7, 10**13 + 11, 12_345), (0, 0, 1)]
    table = spark.createDataFrame(rows, "count long, size long, terms long")
    found = table.select(source_divergence.share(*[table[c] for c in table.columns]).alias("p")).collect()
    assert [x.p for x in found] == [1 + 10**9 * (c + 1) // (n + v) for c, n, v in rows]
