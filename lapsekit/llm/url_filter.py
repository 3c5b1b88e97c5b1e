"""Decide which web addresses to keep: explicit rules first, then a list of blocked hosts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.llm import filter_cascade
from lapsekit.llm.batches import free_name


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with all its subdomains, below a path."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(url, pattern, 1), upper, upper.lower()), F.regexp_extract(url, pattern, 2)


def judge_urls(pages: DataFrame, rules: list[Rule], blocked: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host, path, rule, verdict``; of the rules that fit, the longest decides.

    ``blocked`` lists whole hosts in its first column. Columns of ``pages`` with
    one of the four names are replaced.
    """
    host, path = host_and_path(F.col(url))
    pages = pages.withColumns({"host": host, "path": path})
    cascade = filter_cascade.build(pages.select("host"), blocked)
    name = free_name(pages, "found")
    found = filter_cascade.judge(pages, "host", cascade, name)
    longest = sorted(rules, key=lambda r: -len(r.host + r.path))

    def first(value, otherwise: Column) -> Column:
        return reduce(lambda rest, r: F.when(r.fits(F.col("host"), F.col("path")), F.lit(value(r))).otherwise(rest), reversed(longest), otherwise)

    own = F.when(F.col(name)["listed"], F.lit("block")).otherwise(F.lit("allow"))
    return found.withColumns({"rule": first(lambda r: r.host + r.path, F.lit(None).cast("string")), "verdict": first(lambda r: r.verdict, own)}).drop(name)
