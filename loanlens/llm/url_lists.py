"""Judge urls against allow and block lists with a cascade of Bloom filters.

A list entry is a host with the start of a path, such as ``example.org/shop/``. It covers the
host and all its subdomains. Each url has few possible entries: one per combination of host labels
and path length that the lists use. Over all these keys of the corpus, a cascade answers
exactly whether a key is listed: its first level holds the listed keys, the second the keys it
wrongly takes for listed, the third the listed keys that the second catches, and so on until no
error is left. The cascade is an expression in the plan, so urls are judged during the scan,
without a join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.session import materialize

EXAMPLE_RULES = """
VALUES ('net/', 'block'), ('example.net/en/', 'allow'), ('example.com/de/', 'block'), ('org/fr/', 'allow')
AS rules(rule, verdict)
"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A list's filter travels with the plan; a longer list must be split by the caller.
MAX_FILTER_BITS = 1 << 29


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


class BloomFilter:
    """A Bloom filter built by an aggregation and tested by an expression."""

    def __init__(self, keys: DataFrame, count: int, error: float, salt: int):
        """``keys``: one string column ``key`` with about ``count`` distinct values."""
        self.bits = 64 * max(1, math.ceil(count * -math.log(error) / math.log(2) ** 2 / 64))
        if self.bits > MAX_FILTER_BITS:
            raise ValueError(f"a filter of {self.bits} bits is too large to travel with the plan; split the list")
        self.salts = [salt * 64 + i for i in range(max(1, round(-math.log2(error))))]
        bits = keys.select(F.explode(F.array(*[self._bit(F.col("key"), s) for s in self.salts])).alias("bit"))
        words = bits.groupBy((F.floor(F.col("bit") / 64)).cast("int").alias("word")).agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int"))).alias("bits"))
        held = {r["word"]: r["bits"] for r in words.collect()}
        text = ",".join(str(held.get(i, 0)) for i in range(self.bits // 64))
        # One literal, folded into an array when the plan is optimised.
        self.words = F.split(F.lit(text), ",").cast("array<bigint>")

    def _bit(self, key: Column, salt: int) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(self.bits))

    def holds(self, key: Column) -> Column:
        def test(salt: int) -> Column:
            bit = self._bit(key, salt)
            word = F.get(self.words, F.floor(bit / 64).cast("int"))
            return F.call_function("shiftrightunsigned", word, (bit % 64).cast("int")).bitwiseAND(F.lit(1)) == 1

        held = test(self.salts[0])
        for salt in self.salts[1:]:
            held = held & test(salt)
        return held


class FilterCascade:
    """Exact membership of a list among the keys of ``universe``.

    Both frames have one string column ``key``. ``universe`` may repeat keys; it is read twice.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame):
        listed = materialize(listed.distinct())
        count = listed.count()
        self.levels: list[BloomFilter] = []
        if not count:
            return
        keys = universe.agg(F.approx_count_distinct("key")).first()[0]
        # The rarer listed keys are, the fewer errors the first level may make, so that its
        # errors stay about as few as the listed keys.
        error = min(0.5, count / (math.sqrt(2) * max(keys, 1)))
        self.levels.append(BloomFilter(listed, count, error, 0))
        caught = universe.where(self.levels[0].holds(F.col("key"))).distinct()
        both = caught.withColumn("listed", F.lit(False)).union(listed.withColumn("listed", F.lit(True)))
        wrong = materialize(both.groupBy("key").agg(F.max("listed").alias("listed")).where("NOT listed").select("key"))
        inside, outside = wrong, listed
        while errors := inside.count():
            self.levels.append(BloomFilter(inside, errors, 0.5, len(self.levels)))
            inside, outside = materialize(outside.where(self.levels[-1].holds(F.col("key")))), inside

    def holds(self, key: Column) -> Column:
        """Whether ``key`` is listed; exact for every key of the universe and of the list."""
        result = F.lit(len(self.levels) % 2 == 1)
        for depth in range(len(self.levels), 0, -1):
            # Not held: listed at even depths, unlisted at odd ones.
            result = F.when(self.levels[depth - 1].holds(key), result).otherwise(F.lit(depth % 2 == 0))
        return result


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with the host, path, fitting rule and verdict of each ``url``.

    ``rules`` has the columns ``rule`` (host/path start) and ``verdict`` (allow or block). The longest
    fitting rule decides; a rule on both lists allows. Without one, ``rule`` is null and the
    verdict is ``default``. A null url, or one without ``://``, has an empty host and path.
    Columns of ``pages`` with the names of the result columns are replaced.
    """
    entries = rules.where("rule IS NOT NULL").select(
        F.concat(F.translate(F.substring_index("rule", "/", 1), UPPER, LOWER),
                 F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)")).alias("key"), "verdict")
    entries = materialize(entries.distinct())
    host = F.substring_index("key", "/", 1)
    # The shapes of entries: few, however long the lists are.
    shapes = [tuple(r) for r in entries.select(F.size(F.split(host, r"\.")), F.length("key") - F.length(host))
              .distinct().collect()]
    judged = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    if not shapes:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    keys = [F.when(F.length("path") >= size,
                   F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, size)))
            for labels, size in sorted(shapes)]
    universe = judged.select(F.explode(F.array_distinct(F.array_compact(F.array(*keys)))).alias("key"))
    allowed, blocked = (FilterCascade(entries.where(F.col("verdict") == v).select("key"), universe)
                        for v in ("allow", "block"))

    def candidate(key: Column) -> Column:
        verdict = F.when(allowed.holds(key), "allow").when(blocked.holds(key), "block")
        return F.struct(F.length(key).alias("size"), key.alias("rule"), verdict.alias("verdict"))

    fitting = F.filter(F.transform(F.array_compact(F.array(*keys)), candidate), lambda c: c["verdict"].isNotNull())
    best = judged.withColumn("_best", F.array_max(fitting))
    return best.withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(default))}
                            ).drop("_best")


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every crawled page's url under the example rules."""
    pages = spark.read.parquet(f"{root.rstrip('/')}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, spark.sql("SELECT * FROM " + EXAMPLE_RULES.strip())).drop("url")
