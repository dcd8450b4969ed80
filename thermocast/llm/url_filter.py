"""Judge urls by pattern rules without trying every rule on every url.

Each rule is filed under one literal word that any url it fits must hold: the
one that the fewest urls hold. A url's words fetch the rules filed under them,
and only those rules run their regular expressions. Rules with no such word
are tried on every url.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocast.llm.columns import fresh, without
from thermocast.operators.joins import broadcast_if_small

MAX_BROADCAST_RULES = 200_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

# Pages without text worth keeping: (verdict, pattern on host and path, words that every fitting url holds).
PAGE_PATTERNS = (
    # mirrors of pages for phones, and machines that serve no pages
    ("block", r"^m\.", ("m",)),
    ("block", r"^amp\.", ("amp",)),
    ("block", r"^ads?[0-9]*\.", ()),
    ("block", r"^(cdn|static|img)[0-9]*\.", ()),
    # forms, baskets and accounts
    ("block", r"/wp-admin(/|$)", ("wp", "admin")),
    ("block", r"/(cart|checkout)/basket", ("basket",)),
    ("block", r"/(login|signin|register)([/.]|$)", ()),
    # lists that repeat other pages
    ("block", r"/feed/?$", ("feed",)),
    ("block", r"/tag/[^/]*/?$", ("tag",)),
    ("block", r"/calendar/[0-9]{4}[/-]", ("calendar",)),
    ("block", r"/print([/.]|$)", ("print",)),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in ASCII lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _ADDRESS, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def address_rules(sites: DataFrame) -> DataFrame:
    """Rules from ``sites`` (verdict, host, path), each for a host with its subdomains and all paths that start alike."""
    address = F.concat("host", "path")
    literal = F.concat(F.lit(r"\Q"), F.replace(address, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    # the last word of a path may go on in the url, so it can't be looked up unless something ends it
    words = F.regexp_extract_all(address, F.lit("([A-Za-z0-9]+)(?![A-Za-z0-9]|$)"), F.lit(1))
    return sites.select(address.alias("rule"), "verdict", F.concat(F.lit(r"^([^/]*\.)?"), literal).alias("pattern"),
                        words.alias("words"), F.length(address).alias("rank"))


def pattern_rules(patterns: DataFrame) -> DataFrame:
    """Rules from free ``patterns`` (verdict, pattern, words); they yield to address rules and have no name."""
    return patterns.select(F.lit(None).cast("string").alias("rule"), "verdict", "pattern", "words", F.lit(0).alias("rank"))


def words_of(address: Column) -> Column:
    """The distinct letter and digit runs of an address, and the empty word that all addresses hold."""
    return F.array_distinct(F.concat(F.split(address, "[^A-Za-z0-9]+"), F.array(F.lit(""))))


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` come from ``address_rules`` and ``pattern_rules``, any number of them.
    Of the rules that fit, the longest address rule decides; with none, a
    pattern that blocks wins over one that allows; with none, ``default``.
    Null urls and urls without ``://`` have an empty host and path. Repeated
    urls are judged once. Columns of these names in ``pages`` are replaced.
    """
    pages = without(pages, "host", "path", "rule", "verdict")
    address, best = fresh(pages, "address", "best")
    located = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    located = located.withColumn(address, F.concat("host", "path"))
    held = located.select(address).distinct().select(address, F.explode(words_of(F.col(address))).alias("word"))

    rules_table = rules.withColumn("id", F.xxhash64("rule", "verdict", "pattern")).dropDuplicates(["id"])
    literals = rules_table.select("id", F.explode_outer("words").alias("word")).fillna("", ["word"])
    seen = held.join(broadcast_if_small(literals.select("word").distinct(), MAX_BROADCAST_RULES), "word")
    seen = seen.groupBy("word").agg(F.count("*").alias("urls"))
    rarest = (literals.join(seen, "word", "left").groupBy("id")
              .agg(F.min_by("word", F.struct(F.coalesce("urls", F.lit(0)), "word")).alias("word")))
    index = rules_table.drop("words").join(rarest, "id")

    decided = (
        held.join(broadcast_if_small(index, MAX_BROADCAST_RULES), "word")
        .where(F.expr(f"`{address}` rlike pattern"))
        .groupBy(address)
        .agg(F.max(F.struct("rank", (F.col("verdict") == "block").alias("blocks"), "rule", "verdict")).alias(best)))
    return (
        located.join(decided, address, "left")
        .select(*[F.col(f"`{c}`") for c in pages.columns], "host", "path",
                F.col(f"{best}.rule").alias("rule"),
                F.coalesce(F.col(f"{best}.verdict"), F.lit(default)).alias("verdict")))
