"""Find secrets in texts: known formats, and values that would be hard to guess.

Three patterns find assignments to secret names, access keys and long runs of
hex digits. Beyond them, whatever follows a word such as "password" is judged by
how many guesses it would take: the cheapest way to put it together from common
words, dates, repeats, keyboard walks and characters tried one by one. Only
values that hold out long enough count, so "password: monday" is left alone.

Positions are in characters, the end exclusive. Null and empty texts have no spans.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.words import slices
from jobscope.session import ship_package

#: Kinds of spans in the order in which they are listed at equal starts.
KINDS = ("assign", "access", "hex", "guess")
#: Log10 of the guesses from which on a value counts as a secret.
HARD = 10.0

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: The value is only looked at, so that one which is such a word itself can have a value too.
_CONTEXT = re.compile(r"""\b(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|api[_ ]?key|private[_ ]key)\b"""
                      r"""["']?(?:\x20is)?\x20*(?:[:=]\x20*)?["'`]?(?=([^\s"'`<>]{8,}))""", re.ASCII | re.IGNORECASE)

#: Common parts of chosen passwords, the most common first.
WORDS = ("password", "admin", "welcome", "letmein", "monkey", "dragon", "master", "login", "hello", "love",
         "secret", "sunshine", "princess", "football", "baseball", "shadow", "superman", "summer", "winter",
         "spring", "autumn", "monday", "friday", "iloveyou", "trustno", "pass", "user", "test", "guest", "root",
         "change", "default", "example", "qwerty", "abc", "the", "and", "you", "for", "key", "token", "my", "your")
_RANK = {w: math.log10(i + 2) for i, w in enumerate(WORDS)}
_LONGEST = max(map(len, WORDS))
_ROWS = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
_NEXT = {a + b for row in _ROWS for a, b in zip(row, row[1:])} | {b + a for row in _ROWS for a, b in zip(row, row[1:])}
_LOOKS_LIKE = str.maketrans("013457@$!", "oleastasi")
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?"
                   r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
#: Words of running text, also joined ones as in "password-protected": no secret, however long, in the usual case.
_PROSE = re.compile(r"[\W_]*[^\W\d_]+(?:[-'’/.,]+[^\W\d_]+)*")
#: Names joined by capitals, as in "getAccessToken".
_JOINED = re.compile(r"[a-z]*(?:[A-Z][a-z]{2,})+")
#: Log10 of the tries that each further part costs, as its place and kind are unknown.
_PART = 0.7


def guesses(value: str) -> float:
    """Log10 of the guesses for ``value``, over all ways to cut it into parts."""
    low = value.lower()
    plain = low.translate(_LOOKS_LIKE)
    n = len(value)
    best = [0.0] + [math.inf] * n
    repeat = walk = 0  # where the repeat and the keyboard walk that reach the current character began
    for end in range(1, n + 1):
        i = end - 1
        if i and low[i] != low[i - 1]:
            repeat = i
        if i and low[i - 1:end] not in _NEXT:
            walk = i
        c = value[i]
        one = 1.0 if c.isdigit() else 1.45 if c.isascii() and c.isalpha() else 1.6
        cost = best[i] + one
        if end - repeat >= 3:
            cost = min(cost, best[repeat] + _PART + one + math.log10(end - repeat))
        if end - walk >= 3:
            cost = min(cost, best[walk] + _PART + 2 + math.log10(end - walk))
        for start in range(max(0, end - _LONGEST), end - 1):
            rank = _RANK.get(low[start:end])
            if rank is None and (rank := _RANK.get(plain[start:end])) is not None:
                rank += 0.5  # letters written as digits or signs
            if rank is not None:
                cost = min(cost, best[start] + _PART + rank + 0.3 * (value[start:end] != low[start:end]))
        for length in (4, 8, 10):
            if end >= length and _DATE.fullmatch(value, end - length, end):
                cost = min(cost, best[end - length] + _PART + (2.1 if length == 4 else 4.6))
        best[end] = cost
    return best[n]


def _is_prose(value: str) -> bool:
    """Whether ``value`` is made of words in the usual case: small, capital, or with a capital first."""
    return bool(_PROSE.fullmatch(value)) and all(
        w[1:] == w[1:].lower() or w == w.upper() or _JOINED.fullmatch(w) for w in re.findall(r"[^\W\d_]+", value))


def spans(text: str, hard: float = HARD) -> list[tuple[int, int, str]]:
    """All secrets of a text as (start, end, kind), by start and then by kind."""
    found = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    known = sorted(found)
    for m in _CONTEXT.finditer(text):
        start, end = m.span(1)
        end = start + len(m[1].rstrip(".,;:!?)]}"))
        if end - start >= 8 and not any(a < end and start < b for a, b, _ in known):
            if not _is_prose(text[start:end]) and guesses(text[start:end]) >= hard:
                found.append((start, end, "guess"))
                known.append(found[-1])
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _with_text(docs: DataFrame, keep: list[str], schema: str, task) -> DataFrame:
    ship_package(docs.sparkSession)
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(task, f"{types}, {schema}")


def find_secrets(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Add ``secrets``, an array of (start, end, kind), to the columns ``keep`` of every row."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            found = [[dict(zip(("start", "end", "kind"), s)) for s in spans(text or "")]
                     for text in batch.column("_text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(found, kind)],
                                             [*keep, "secrets"])

    return _with_text(docs, keep, "secrets array<struct<start: int, end: int, kind: string>>", task)


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The documents with each secret replaced by ``mark``; everything else stays as it is.

    Where a text changes and the table has ``n_chars``, that is counted anew.
    """
    columns = docs.columns

    def clean(text: str | None) -> str | None:
        if not text:
            return text
        parts, at = [], 0
        for start, end, _ in spans(text):
            if end > at:
                parts += [text[at:start], mark] if start >= at else []
                at = end
        return "".join(parts) + text[at:]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            texts = pa.array([clean(t) for t in batch.column("_text").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), texts], [*columns, "_clean"])

    rows = _with_text(docs, columns, "_clean string", task)
    if "n_chars" in columns:
        changed = F.col("text") != F.col("_clean")
        rows = rows.withColumn("n_chars", F.when(changed, F.length("_clean")).otherwise(F.col("n_chars"))
                               .cast(docs.schema["n_chars"].dataType))
    return rows.withColumn("text", F.col("_clean")).select(*columns)


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: how many secrets of each format, and where all of them are."""
    def listed(chosen: Column) -> Column:
        return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return find_secrets(docs, ["doc_id"]).select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(listed(of(*KINDS[:3])).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
