"""URL filtering: host and path rules, then a block list held in a Bloom filter cascade.

The cascade gives exact membership for every key of a known universe without a
join.  Its first filter encodes the listed keys; the second encodes the unlisted
keys of the universe that the first one wrongly accepts; the third the listed
keys that the second wrongly accepts; and so on until a level has no false
positive left.  A key is then decided by the first level that rejects it.

Every level is one array of 64-bit words whose size follows from the number of
keys it encodes.  Each executor holds the words while it tests keys, so a list that
needs more than ``max_filter_bits`` is split by key, and the parts are tested in turn.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.llm.storage import stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MAX_LEVELS = 64

# Host words of sites that a training corpus leaves out.
UNWANTED_HOST_WORDS = ("adult", "ads", "bets", "casino", "pills", "porn", "spam", "xxx")


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for urls on ``host`` or its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return f"{self.host}{self.path}"


DEFAULT_RULES = (
    UrlRule("net", "/", "block"),
    UrlRule("example.net", "/en/", "allow"),
    UrlRule("example.com", "/de/", "block"),
    UrlRule("org", "/fr/", "allow"),
)


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _fits(rule: UrlRule, host: Column, path: Column) -> Column:
    return ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)


def rule_choice(rules: tuple[UrlRule, ...], host: Column, path: Column, value: str) -> Column:
    """Attribute ``value`` of the longest rule that fits; null when none does."""
    ordered = sorted(rules, key=lambda r: (-len(r.text), r.text))
    return F.coalesce(
        *(F.when(_fits(r, host, path), F.lit(getattr(r, value))) for r in ordered), F.lit(None).cast("string")
    )


@dataclass(frozen=True)
class BloomLevel:
    """One filter: ``words`` is a one-row, one-column table with its 64-bit words."""

    words: DataFrame
    bits: int
    hashes: int
    level: int

    def positions(self, key: Column) -> list[Column]:
        """The key's bit positions, from two hashes salted by the level."""
        first, step = (F.pmod(F.xxhash64(key, F.lit(2 * self.level + i)), F.lit(self.bits)) for i in (0, 1))
        return [(first + step * i) % self.bits for i in range(self.hashes)]

    def accepts(self, key: Column) -> Column:
        words = self.words.scalar()
        checks = [F.getbit(F.get(words, F.floor(p / 64).cast("int")), (p % 64).cast("int")) == 1 for p in self.positions(key)]
        result = checks[0]
        for check in checks[1:]:
            result = result & check
        return result


@dataclass
class BloomCascade:
    """Filters that alternately encode listed keys and false positives."""

    levels: list[BloomLevel] = field(default_factory=list)

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed: the first rejecting level decides."""
        decided = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            decided = F.when(~level.accepts(key), F.lit(level.level % 2 == 1)).otherwise(decided)
        return decided


def filter_bits(count: int, rate: float) -> int:
    """Bits of a filter that wrongly accepts a share ``rate`` of other keys."""
    return max(64, math.ceil(-count * math.log(rate) / math.log(2) ** 2 / 64) * 64)


def first_rate(listed: int, others: int) -> float:
    """The first filter's share of false positives, so that all levels together are small."""
    return min(0.5, max(1e-6, listed / max(1, others) / math.sqrt(2)))


def _filter_of(keys: DataFrame, count: int, rate: float, level: int) -> BloomLevel:
    bits = filter_bits(count, rate)
    shape = BloomLevel(keys, bits, max(1, round(bits / count * math.log(2))), level)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("position") % 64).cast("int"))
    words = (
        keys.select(F.explode(F.array(*shape.positions(F.col("key")))).alias("position"))
        .groupBy(F.floor(F.col("position") / 64).alias("slot"))
        .agg(F.bit_or(bit).alias("word"))
    )
    every_slot = keys.sparkSession.range(bits // 64).withColumnRenamed("id", "slot")
    packed = (
        every_slot.join(words, "slot", "left")
        .agg(F.array_sort(F.collect_list(F.struct("slot", F.coalesce("word", F.lit(0).cast("bigint")).alias("word")))).alias("w"))
        .select(F.col("w.word").alias("words"))
    )
    return BloomLevel(stored(packed, "bloom-level"), shape.bits, shape.hashes, level)


def build_cascade(universe: DataFrame) -> BloomCascade:
    """Cascade over ``universe``: columns ``key`` and ``listed`` (boolean), one row per key.

    An empty list gives a cascade without levels, which contains nothing.
    """
    cascade = BloomCascade()
    encoded, others = F.col("listed"), ~F.col("listed")
    for level in range(MAX_LEVELS):
        sizes = universe.agg(F.count_if(encoded).alias("encoded"), F.count_if(others).alias("others")).first()
        if not sizes["encoded"]:
            return cascade
        rate = 0.5 if level else first_rate(sizes["encoded"], sizes["others"])
        made = _filter_of(universe.where(encoded).select("key"), sizes["encoded"], rate, level)
        cascade.levels.append(made)
        encoded, others = others & made.accepts(F.col("key")), encoded
    raise RuntimeError(f"the cascade still has false positives after {MAX_LEVELS} levels")


def unwanted_host(host: Column, words: tuple[str, ...] = UNWANTED_HOST_WORDS) -> Column:
    """Whether a label of the host, cut at hyphens, is one of ``words``."""
    return F.arrays_overlap(F.split(host, "[.-]"), F.array(*map(F.lit, words)))


def _tested(judged: DataFrame, universe: DataFrame, parts: int, part: int) -> DataFrame:
    """The urls whose host belongs to ``part`` of ``parts``, with ``listed`` from that part's cascade."""

    def own(key: str) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(-1)), F.lit(parts)) == part

    return judged.where(own("host")).withColumn("listed", build_cascade(universe.where(own("key"))).contains(F.col("host")))


def filter_urls(
    pages: DataFrame,
    rules: tuple[UrlRule, ...] = DEFAULT_RULES,
    block_list: DataFrame | None = None,
    max_filter_bits: int = 1 << 29,
) -> DataFrame:
    """Judge every row of ``pages`` (``page_id``, ``url``): page_id, host, path, rule, verdict, listed.

    The longest fitting rule decides; without one, a host on the block list is
    blocked and any other allowed.  ``block_list`` has a column ``host``; by
    default the list holds the hosts of ``pages`` that carry an unwanted word.
    Null urls and urls without ``://`` have an empty host and path; repeated
    pages are judged alike, and an empty table gives an empty result.
    """
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    hosts = judged.select(F.col("host").alias("key")).distinct()
    if block_list is None:
        universe = hosts.withColumn("listed", unwanted_host(F.col("key")))
    else:
        entries = block_list.select(F.col("host").alias("key")).where("key is not null").withColumn("listed", F.lit(True))
        universe = hosts.withColumn("listed", F.lit(False)).union(entries).groupBy("key").agg(F.bool_or("listed").alias("listed"))
    universe = stored(universe, "url-hosts")
    sizes = universe.agg(F.count_if("listed").alias("listed"), F.count_if(~F.col("listed")).alias("others")).first()
    parts = -(-filter_bits(sizes["listed"], first_rate(sizes["listed"], sizes["others"])) // max_filter_bits) if sizes["listed"] else 1
    tested = [_tested(judged, universe, parts, part) for part in range(parts)]
    judged = tested[0] if parts == 1 else reduce(DataFrame.unionByName, (stored(rows, "tested-urls") for rows in tested))
    host, path = F.col("host"), F.col("path")
    return judged.select(
        "page_id",
        "host",
        "path",
        rule_choice(rules, host, path, "text").alias("rule"),
        rule_choice(rules, host, path, "verdict").alias("by_rule"),
        "listed",
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("by_rule", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"),
        "listed",
    )
