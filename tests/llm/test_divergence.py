"""The transducer against a sorted list, and the audit of sources against plain arithmetic."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from jobscope.llm import divergence, transducer

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def test_transducer_gives_places_in_the_order_and_terms_back(tmp_path):
    draw = random.Random(1)
    terms = sorted({"".join(draw.choices("abcé", k=draw.randint(1, 7))).encode() for _ in range(3000)} | {b"a" * 5000})
    arcs = transducer.build(terms)
    assert transducer.find(arcs, terms).tolist() == list(range(len(terms)))
    assert [transducer.spell(arcs, i) for i in range(0, len(terms), 7)] == terms[::7]
    known = set(terms)
    others = [t + b"x" for t in terms[:50]] + [b"", b"\xff", b"b" * 9] + [t[:-1] for t in terms[:200]]
    assert [k >= 0 for k in transducer.find(arcs, others)] == [t in known for t in others]
    assert len(transducer.build([b"tap", b"taps", b"top", b"tops"])) == 5  # t, a, o, and p and s, which both words share
    files = []
    for k in range(0, len(terms), 1000):
        np.save(tmp_path / f"{k}.npy", transducer.build(terms[k:k + 1000]))
        files.append((terms[k], len(terms[k:k + 1000]), str(tmp_path / f"{k}.npy")))
    whole = transducer.Vocabulary(files[::-1])
    assert whole.find(terms + [b"", b"zz"]).tolist() == [*range(len(terms)), -1, -1]
    assert [whole.spell(i) for i in (0, 999, 1000, len(terms) - 1)] == [terms[i] for i in (0, 999, 1000, len(terms) - 1)]


def expected(rows: list[tuple], min_docs: int, top: int) -> list[tuple]:
    uses, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sources[lang].add(source)
        docs[lang].update(set(terms))
        uses[lang, source].update(terms)
    out = []
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(counts: Counter) -> dict[str, int]:
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 1) // total for t in kept}

        whole, own = shares(sum((uses[lang, s] for s in names), Counter())), {s: shares(uses[lang, s]) for s in names}
        for s in names:
            apart = [(sum((own[s][t] - own[o][t]) ** 2 // own[o][t] for t in kept), o) for o in names if o != s]
            risen = [((own[s][t] - whole[t]) ** 2 // whole[t], t) for t in kept
                     if uses[lang, s][t] and own[s][t] > whole[t]]
            for part, found in (("pair", apart), ("term", risen)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, k) for k, (value, item) in
                        enumerate(found[:top] if part == "term" else found, 1)]
    return sorted(out)


@pytest.mark.parametrize("range_terms,cells", [(50_000, 1 << 18), (40, 30)])
def test_audit_equals_plain_arithmetic(spark, monkeypatch, range_terms, cells):
    monkeypatch.setattr(transducer, "RANGE_TERMS", range_terms)
    monkeypatch.setattr(divergence, "CELLS", cells)
    draw = random.Random(2)
    words = [a + b for a in ("ab", "É", "日本", "zz", "Q") for b in ("", "a", "b1c", "é", "Ab", "x-y", "\U0001F600")] + ["3", "_"]
    rows = [(" ".join(draw.choices(words[k % 5:k % 5 + 20], k=draw.randint(0, 60))), draw.choice(["en", "de", "fr", None]),
             draw.choice(["s1", "s2", "É", "\U0001F600", "\uffff", None])) for k in range(150)]
    rows += [(None, "en", "silent"), (None, "en", "silent"), ("only once here", "xx", "a"), ("", "xx", "b"), (None, None, None),
             ("alone alone", "yy", "a"), ("alone", "yy", "a"), ("alone", "yy", "a"), ("w" * 70_000, "en", "s1")]
    docs = spark.createDataFrame([(*r, 1, "t") for r in rows], "text string, lang string, source string, n long, term string")
    got = divergence.audit(docs.repartition(4), top=12)
    assert sorted(map(tuple, got.collect())) == expected(rows, 3, 12)


def test_audit_of_nothing(spark):
    assert divergence.audit(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
