"""Find credentials in texts: known formats, and strings too random to be words.

Known formats are found by pattern. Any other long run of key-like characters
is a candidate: a window slides over it, and the Shannon entropy of the window
is kept up to date from the counts of the characters that enter and leave. Each
character class has its own bound, since 16 hex digits can't hold as much
entropy as 64 base-64 characters. Candidates on the allow-list are passed over.
Long parts between separators are judged on their own too, so a name or prefix
before a key doesn't hide it.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocast.llm.columns import fresh, without

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SHORTEST_VALUE = 6
#: Known formats, by kind, in the order in which spans that start together are listed.
#: A run that is too short fails as a whole, so the least length can stand in the pattern.
RUNS = (("access", r"AKIA[A-Z0-9]{16,}"), ("hex", r"[0-9a-f]{24,}"))

WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
SEPARATOR = r"[=_/-]"
#: Character classes, narrowest first: (pattern of the whole candidate, alphabet, least entropy in bits of a window).
CLASSES = (
    (r"^[0-9a-fA-F]+$", "0123456789abcdefABCDEF", 2.9),
    (r"^[A-Za-z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", 3.8),
    (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", 3.9),
)
#: Candidates that are no secrets: words and numbers without a mix of digits and letters, paths, dashed ids.
ALLOWED = (r"^[^0-9]*$", r"^[^A-Za-z]*$", r"^/?([a-z]+[/_-])+[a-z0-9]*$",
           r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$")

KINDS = ("assign", *[kind for kind, _ in RUNS], "entropy")
SPANS = "array<struct<start:int,kind:int,end:int>>"


def match_spans(text: Column, pattern: str, kind: str, keep: Callable[[Column], Column] | None = None,
                group: int = 0) -> Column:
    """Start and end, in code points, of the leftmost non-overlapping matches.

    Splitting at the pattern gives the gaps between matches, so running lengths
    give the places. ``keep`` tells from a match's ``group`` whether it counts.
    """
    parts = F.arrays_zip(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.regexp_count(text, F.lit(pattern))).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), 0).alias("found"),
        F.regexp_extract_all(text, F.lit(pattern), group).alias("part"))

    def step(s: Column, m: Column) -> Column:
        start = s["at"] + F.char_length(m["gap"])
        end = start + F.char_length(m["found"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        counts = F.lit(True) if keep is None else keep(m["part"])
        return F.struct(end.alias("at"), F.when(
            counts, F.array_append(s["spans"], span)).otherwise(s["spans"]).alias("spans"))

    none = F.array().cast(SPANS)
    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(none)


def highest_entropy(candidate: Column, alphabet: str) -> Column:
    """The most bits of Shannon entropy that a window of ``WINDOW`` characters holds.

    With c of each character in a window of n, the entropy is log2(n) less the
    sum of c log2(c) over n. Each step adds the character that enters and takes
    away the one that leaves, and corrects the sum for these two counts alone.
    """
    weight = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 2)])
    places = F.transform(F.split(candidate, ""), lambda x: F.position(x, F.lit(alphabet)))
    # what enters is paired with what entered a window before; nothing leaves (0) while the window fills
    moves = F.zip_with(places, F.concat(F.array_repeat(F.lit(0), WINDOW), places),
                       lambda a, b: F.struct(a.alias("enters"), b.alias("leaves")))
    moves = F.filter(moves, lambda m: m["enters"].isNotNull())

    def step(s: Column, m: Column) -> Column:
        more, less = F.get(s["counts"], m["enters"]), F.get(s["counts"], m["leaves"])
        entered = F.get(weight, more + 1) - F.get(weight, more)
        left = F.when(m["leaves"] > 0, F.get(weight, less - 1) - F.get(weight, less)).otherwise(0.0)
        total = s["total"] + F.when(m["enters"] == m["leaves"], 0.0).otherwise(entered + left)
        counts = F.transform(s["counts"], lambda c, i: F.when(
            i == 0, c).otherwise(c + (i == m["enters"]).cast("int") - (i == m["leaves"]).cast("int")))
        seen = s["seen"] + 1
        return F.struct(counts.alias("counts"), total.alias("total"), seen.alias("seen"), F.when(
            seen >= WINDOW, F.least(s["least"], total)).otherwise(s["least"]).alias("least"))

    start = F.struct(F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(0).alias("seen"), F.lit(WINDOW * math.log2(WINDOW)).alias("least"))
    return F.aggregate(moves, start, step, lambda s: math.log2(WINDOW) - s["least"] / WINDOW)


def looks_random(candidate: Column) -> Column:
    """Whether a candidate off the allow-list holds a window above the bound of its character class."""
    random = F.lit(False)
    for pattern, alphabet, least in reversed(CLASSES):
        random = F.when(candidate.rlike(pattern), highest_entropy(candidate, alphabet) >= least).otherwise(random)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | candidate.rlike(pattern)
    return F.when(allowed, False).otherwise(random)


def holds_random(candidate: Column) -> Column:
    """Whether a candidate looks random as a whole, as a key with separators in it does, or in one of its long parts."""
    parts = F.filter(F.split(candidate, SEPARATOR), lambda p: (F.char_length(p) >= WINDOW) & (p != candidate))
    return looks_random(candidate) | F.exists(parts, looks_random)


def secret_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``: (start, kind, end) of every find, by start and then kind.

    ``kind`` indexes ``KINDS``. Places count code points; the end is exclusive.
    Null and empty texts have no spans. A column named spans is replaced.
    """
    docs = without(docs, "spans")
    whole, = fresh(docs, "whole")
    known = [match_spans(F.col(whole), ASSIGNMENT, "assign", lambda v: F.char_length(v) >= SHORTEST_VALUE, 2)]
    known += [match_spans(F.col(whole), pattern, kind) for kind, pattern in RUNS]
    random = match_spans(F.col(whole), CANDIDATE, "entropy", holds_random)
    return docs.withColumn(whole, F.coalesce(text, F.lit(""))).withColumn(
        "spans", F.array_sort(F.concat(*known, random))).drop(whole)


def listed(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
