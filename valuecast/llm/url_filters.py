"""Allow and block rules for URLs that also reach a page's other addresses.

A rule names a host and the start of a path.  URLs that redirect to each other,
or name each other as canonical, are one page under several addresses: where no
rule fits an address, it takes the decision made for its aliases.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuecast.llm.components import connected_components


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


#: All of .com and the English pages of www.example.com are welcome; the other
#: English pages below example.com, and Spanish and French ones below .net, are not.
RULES = (Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"),
         Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/"),
         Rule("block", "net", "/fr/"))

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, with A-Z lower-cased; empty without one."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1),
                       ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def _longest(rules: tuple[Rule, ...], host: Column, path: Column, field: str) -> Column:
    """A field of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = (((host == rule.host) | host.endswith(f".{rule.host}"))
                & path.startswith(rule.path))
        value = rule.verdict if field == "verdict" else rule.host + rule.path
        found = F.when(fits, value).otherwise(found)
    return found


def filter_urls(pages: DataFrame, links: DataFrame,
                rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Judge the ``url`` of every row of ``pages``.

    ``links`` (``from_url``, ``to_url``) holds redirects and canonical links.
    A rule fits its host and all subdomains if the path starts with the rule's,
    and the longest one that fits decides.  Without a rule, the URL is blocked
    if a rule blocks one of its aliases and none allows one; else it is allowed.

    Returns the rows with ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict`` in place of columns of these names.  A null URL, or one without
    ``://``, has an empty host and path and is allowed unless an alias is
    blocked.  Links with a null end are ignored.
    """
    node = F.col("node")
    aliases = (connected_components(links.select(F.col("from_url").alias("a"),
                                                 F.col("to_url").alias("b")))
               .withColumn("own", _longest(rules, host_of(node), path_of(node), "verdict")))
    decided = (aliases.where("own is not null").groupBy("component")
               .agg(F.min("own").alias("shared")))  # allow sorts before block
    shared = aliases.join(decided, "component").select("node", "shared")
    added = ["host", "path", "rule", "verdict"]
    host, path = host_of(F.col("row.url")), path_of(F.col("row.url"))
    judged = (pages.select(F.struct("*").alias("row"))
              .join(shared, F.col("row.url") == node, "left")
              .select("row", "shared", host.alias("host"), path.alias("path"))
              .withColumn("rule", _longest(rules, F.col("host"), F.col("path"), "rule"))
              .withColumn("verdict", F.coalesce(
                  _longest(rules, F.col("host"), F.col("path"), "verdict"),
                  "shared", F.lit("allow"))))
    return judged.select(*(F.col("row")[name].alias(name) for name in pages.columns
                           if name not in added), *added)
