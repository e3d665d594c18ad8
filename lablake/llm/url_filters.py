"""Block and allow rules for web addresses, and exact host lists without joins.

A host list becomes a cascade of Bloom filters. The first filter holds the
listed hosts; the second holds the corpus's other hosts that the first wrongly
accepts; the third the listed hosts that the second wrongly accepts, and so on
until no mistake is left. Built over every host of the corpus, the cascade
answers exactly for each of them. Its size follows the list (about 15 bits a
listed host), so a list of ten million hosts takes some 20 MB per executor.

Odd rows: an address that is null or has no ``://`` has an empty host and path,
fits no rule and is allowed. Repeated rows are judged alike; an empty list or
table gives a cascade that accepts nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lablake.llm.bloom import BloomFilter
from lablake.llm.order import stored
from lablake.llm.words import WORD_CHAR, page_text
from lablake.sources.tables import read_table

#: Rules on host and path. The longest that fits decides.
RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}

#: A page with fewer words than this has no running text.
LEAST_WORDS = 20
#: A host is judged by its pages from this many on.
LEAST_PAGES = 5

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def address(url: Column) -> Column:
    """A struct of ``host`` (A-Z in lower case) and ``path``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + F.lit(3), F.length(url))).otherwise("")
    return F.struct(
        F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER).alias("host"),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"),
    )


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null. A rule covers its host and all subdomains."""

    def fits(rule: str) -> Column:
        name, _, rest = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)

    return F.coalesce(F.lit(None).cast("string"), *[F.when(fits(r), r) for r in sorted(rules, key=len, reverse=True)])


class BloomCascade:
    """Exact membership of ``listed`` for every key of ``universe``; both have one column ``key``."""

    def __init__(self, universe: DataFrame, listed: DataFrame, error: float = 0.01):
        self.levels: list[BloomFilter] = []
        inside = stored(listed.where("key IS NOT NULL").distinct(), "listed-keys")
        outside = universe.where("key IS NOT NULL").distinct().join(inside, "key", "left_anti")
        n = inside.count()
        while n:
            level = BloomFilter(inside, n, error, seed=len(self.levels))
            self.levels.append(level)
            # What this filter wrongly accepts is what the next one must hold.
            wrong = stored(outside.where(level.accepts(F.col("key"))), "wrong-keys")
            inside, outside, n = wrong, inside, wrong.count()

    def contains(self, key: Column) -> Column:
        """True for listed keys, false for all others of the universe and for null."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for index in reversed(range(len(self.levels))):
            answer = F.when(self.levels[index].accepts(key), answer).otherwise(index % 2 == 1)
        return F.when(key.isNull(), False).otherwise(answer)


def hosts_without_text(pages: DataFrame) -> DataFrame:
    """The hosts, as ``key``, most of whose pages have no running text; ``pages`` has host and html."""
    words = F.regexp_count(page_text(F.coalesce("html", F.lit(""))), F.lit(WORD_CHAR + "+"))
    hosts = pages.groupBy(F.col("host").alias("key")).agg(F.count("*").alias("pages"), F.count_if(words < LEAST_WORDS).alias("bare"))
    return hosts.where((F.col("pages") >= LEAST_PAGES) & (2 * F.col("bare") > F.col("pages")) & (F.col("key") != "")).select("key")


def judge(pages: DataFrame, listed: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Replace ``at``, a page's :func:`address`, by host, path, rule and verdict.

    The longest rule that fits decides; without one, pages on a host of
    ``listed`` (one column ``key``) are blocked.
    """
    pages = pages.select(*[c for c in pages.columns if c != "at"], "at.host", "at.path")
    hosts = stored(pages.select(F.col("host").alias("key")).distinct(), "hosts")
    cascade = BloomCascade(hosts, listed)
    ruled = pages.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    by_list = F.when(cascade.contains(F.col("host")), "block").otherwise("allow")
    return ruled.withColumn("verdict", F.when(F.col("rule").isNull(), by_list).otherwise(by_rule[F.col("rule")]))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every page's address by rule, or else by whether its host mostly serves pages without text."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "html", address(F.col("url")).alias("at"))
    bare = hosts_without_text(pages.select("at.host", "html"))
    return judge(pages.select("page_id", "at"), bare)
