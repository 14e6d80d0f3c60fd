"""Runs of repeated words against a comparison of all distances."""

from __future__ import annotations

import random
import re

import pytest

from jobscope.llm import periodic_runs

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def all_runs(words: list[str], exponent: int, shortest: int) -> list[tuple[int, int, int]]:
    """For every distance, the longest stretches in which words that far apart are equal; the least distance counts."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // exponent + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(shortest, exponent * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made up: few different words, so that runs of many periods meet and overlap."""
    draw = random.Random(3)
    made: list[str | None] = [" ".join(draw.choices("ab", k=k)) for k in range(60)]
    for _ in range(40):
        parts = [draw.choices("abc", k=draw.randint(1, 9)) * draw.randint(1, 9) for _ in range(draw.randint(1, 6))]
        made.append("\n".join(w for part in parts for w in part))
    unit = [f"w{i}" for i in range(700)]
    made += [" ".join(unit * 5), " ".join(unit * 3), "x " * 50_000, None, "", " \t\n", "one", "É É É É É É", "a " * 6, "a " * 6, "a " * 5]
    return made


@pytest.mark.parametrize("exponent,shortest", [(4, 6), (3, 1)])
def test_runs_equal_a_comparison_of_all_distances(spark, texts, exponent, shortest):
    rows = [(i if i else None, t, "r", "c") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed string").repartition(3)
    got = {r.doc_id or 0: r for r in periodic_runs.find_runs(docs, ["doc_id"], exponent, shortest).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = SPACED.findall(text or "")
        want = all_runs(words, exponent, shortest) if len(words) < 9000 else [(0, len(words), 1)]
        again = {k for start, length, period in want for k in range(start + period, start + length)}
        assert [tuple(r) for r in got[i].runs] == want
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in again)


def test_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a b " * 5 + "c " * 10), (2, None), (3, "x y z " * 4 + "x")], "doc_id long, text string")
    got = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert [got[1][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [2, 0, 10, 2, 5000]
    assert [got[2][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [0, None, None, None, None]
    assert got[3].exponent_milli == 4333
    assert periodic_runs.run_report(docs.limit(0)).count() == 0


def test_fewer_than_three_periods_are_refused():
    with pytest.raises(ValueError):
        periodic_runs.runs_of(None, 2, 6)
