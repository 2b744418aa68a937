"""Lists of allowed and blocked addresses, applied to web pages.

With its labels turned round (``com.example.www.``), a host begins with every
domain that it lies under. A rule thus covers one stretch of all hosts in order.
Pages and rules are sorted together and read once; a stack holds the rules whose
stretch is still open.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.columns import renamed
from panelforge.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
RULES = [("net", "/", BLOCK), ("example.net", "/en/", ALLOW),
         ("example.com", "/de/", BLOCK), ("org", "/fr/", ALLOW)]
CUTS = 4096   # pages are dealt to tasks in about so many parts
ADDRESS = "://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def turned(host: str) -> Column:
    """Labels of a host from the last to the first, with a dot after each."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


@dataclass
class DomainRules:
    """All rules of one domain, by path. ``outer`` is, for each path, the place of
    the longest other one that it begins with."""
    domain: str
    paths: list[str] = field(default_factory=list)
    outer: list[int] = field(default_factory=list)
    verdicts: list[str] = field(default_factory=list)

    def longest(self, path: str, at: int) -> int:
        """Place of the longest path that ``path`` begins with, up to place ``at``."""
        while at >= 0 and not path.startswith(self.paths[at]):
            at = self.outer[at]
        return at

    def add(self, path: str, verdict: str) -> None:
        self.outer.append(self.longest(path, len(self.paths) - 1))
        self.paths.append(path)
        self.verdicts.append(verdict)

    def find(self, path: str) -> int:
        return self.longest(path, bisect_right(self.paths, path) - 1)


class OpenRules:
    """The rules of all domains that the current host lies under."""

    def __init__(self):
        self.stack: list[DomainRules] = []

    def enter(self, host: str) -> None:
        while self.stack and not host.startswith(self.stack[-1].domain):
            self.stack.pop()

    def add(self, host: str, path: str, verdict: str) -> None:
        self.enter(host)
        if not self.stack or self.stack[-1].domain != host:
            self.stack.append(DomainRules(host))
        self.stack[-1].add(path, verdict)

    def judge(self, path: str) -> tuple[str | None, str | None]:
        """Longest fitting rule, as it is written, and its verdict."""
        fitting = [(len(rules.domain) + len(rules.paths[at]), rules, at) for rules in self.stack
                   if (at := rules.find(path)) >= 0]
        if not fitting:
            return None, None
        _, rules, at = max(fitting, key=lambda f: (f[0], len(f[1].domain)))
        host = ".".join(reversed(rules.domain[:-1].split(".")))
        return host + rules.paths[at], rules.verdicts[at]


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """``id, host, path, rule, verdict`` of every row of ``pages``.

    ``rules`` are ``host, path, verdict``. One fits its host and all hosts under
    it, if the path begins with its own. The longest fitting rule decides, among
    equal ones ``block``; without any the verdict is ``default`` and the rule null.
    Rules without a host fit nothing. An address that is null or has no ``://`` has
    an empty host and path. Repeated rows are judged each. Other columns are
    ignored.

    Neither table is held in memory. A sample of about 4,096 pages decides how
    they are divided between tasks, also those of one host or address.
    """
    urls = renamed(pages, id=id_col, url=url_col)
    part_of = lambda i: F.coalesce(F.regexp_extract("url", ADDRESS, i), F.lit(""))
    urls = (urls.select("id", F.translate(part_of(1), UPPER, LOWER).alias("host"),
                        part_of(2).alias("path"))
            .select("id", "host", "path", turned("host").alias("key"),
                    F.xxhash64("id", "path").alias("mark")))
    share = min(1.0, CUTS / max(1, pages.count()))
    cuts = sorted((row.key, row.mark) for row in urls.select("key", "mark").sample(share, 7).collect())

    def deal_pages(batches):
        for batch in batches:
            places = [bisect_right(cuts, place) for place in
                      zip(batch["key"].to_pylist(), batch["mark"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(places, pa.int32()), *(batch[c] for c in ("key", "path", "id", "host"))],
                ["part", "key", "path", "id", "host"])

    def deal_rules(batches):
        for batch in batches:
            for key, path, verdict in zip(*(batch[c].to_pylist() for c in ("key", "path", "verdict"))):
                # The next character after a dot is a slash.
                parts = range(bisect_left(cuts, (key,)), bisect_left(cuts, (key[:-1] + "/",)) + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts, pa.int32()),
                     *(pa.array([x] * len(parts), pa.string()) for x in (key, path, verdict))],
                    ["part", "key", "path", "verdict"])

    def sweep(batches):
        part, open_rules = None, OpenRules()
        for batch in batches:
            found = []
            for now, key, path, verdict in zip(*(batch[c].to_pylist()
                                                 for c in ("part", "key", "path", "verdict"))):
                if now != part:
                    part, open_rules = now, OpenRules()
                if verdict is not None:
                    open_rules.add(key, path, verdict)
                else:
                    open_rules.enter(key)
                    found.append(open_rules.judge(path))
            judged = batch.filter(batch["verdict"].is_null())
            yield pa.RecordBatch.from_arrays(
                [judged["id"], judged["host"], judged["path"],
                 pa.array([rule for rule, _ in found], pa.string()),
                 pa.array([verdict or default for _, verdict in found], pa.string())],
                ["id", "host", "path", "rule", "verdict"])

    kind = urls.schema["id"].dataType.simpleString()
    listed = (renamed(rules, host="host", path="path", verdict="verdict").filter("host != ''")
              .select(turned(F.translate("host", UPPER, LOWER)).alias("key"),
                      F.coalesce("path", F.lit("")).alias("path"), "verdict"))
    dealt = (urls.mapInArrow(deal_pages, f"part int, key string, path string, id {kind}, host string")
             .unionByName(listed.mapInArrow(deal_rules, "part int, key string, path string, "
                                                        "verdict string"), allowMissingColumns=True))
    return (dealt.repartition("part")
            .sortWithinPartitions("part", "key", F.col("verdict").isNull(), "path", "verdict")
            .mapInArrow(sweep, f"id {kind}, host string, path string, rule string, verdict string"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each web page may be used, and the rule that says so."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules).withColumnRenamed("id", "page_id")
