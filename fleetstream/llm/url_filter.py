"""URL filtering that follows redirects and canonical links."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstream.llm.common import free_name, stage
from fleetstream.llm.components import connected_components


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks a host, its subdomains and the paths that start so."""

    verdict: str  # "allow" or "block"
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """The part between the first "://" and the next "/", "?" or "#", with A-Z
    in lower case; empty for null and for text without "://"."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, letters, letters.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to "?" or "#"; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(rules: Iterable[UrlRule], host: Column, path: Column, field: str) -> Column:
    """``name`` or ``verdict`` of the longest rule that fits, else null."""
    result = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        inside = (host == rule.host) | host.endswith("." + rule.host)
        result = F.when(inside & path.startswith(rule.path), getattr(rule, field)).otherwise(result)
    return result


def resource(url: Column) -> Column:
    """What names the page on the web: the URL without its fragment, which no
    server sees, and with the host in lower case."""
    bare = F.regexp_replace(url, r"(?s)#.*\z", "")
    cut = F.regexp_extract(bare, r"(?s)\A(.*?://)", 1)
    rest = F.substring(bare, F.length(cut) + F.length(host_of(bare)) + F.lit(1), F.length(bare))
    return F.when(cut == "", bare).otherwise(F.concat(F.lower(cut), host_of(bare), rest))


def _attribute(tag: Column, name: str) -> Column:
    pattern = rf"""(?is)\b{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
    return F.concat(*(F.regexp_extract(tag, pattern, i) for i in (1, 2, 3)))


def _absolute(link: Column, page: Column) -> Column:
    """A link's URL as seen from its page; null if the page's has no host."""
    origin = F.regexp_extract(page, r"(?s)\A(.*?://[^/?#]*)", 1)
    scheme = F.regexp_extract(page, r"(?s)\A(.*?:)//", 1)
    folder = F.regexp_extract(page, r"(?s)\A.*?://[^/?#]*(/(?:[^?#]*/)?)", 1)
    link = F.replace(F.trim(link), F.lit("&amp;"), F.lit("&"))
    return (
        F.when(link == "", None)
        .when(link.contains("://"), link)
        .when(origin == "", None)
        .when(link.startswith("//"), F.concat(scheme, link))
        .when(link.startswith("/"), F.concat(origin, link))
        .otherwise(F.concat(origin, F.when(folder == "", "/").otherwise(folder), link))
    )


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Edges that pages declare themselves: their canonical link, and a refresh
    that sends the reader on.  Columns ``url, target``."""
    canonical = F.regexp_extract(html, r"""(?is)<link\b[^<>]*\brel\s*=\s*["']?canonical\b[^<>]*>""", 0)
    refresh = F.regexp_extract(html, r"""(?is)<meta\b[^<>]*\bhttp-equiv\s*=\s*["']?refresh\b[^<>]*>""", 0)
    sent = F.regexp_extract(_attribute(refresh, "content"), r"""(?is);\s*url\s*=\s*['"]?([^'"]*)""", 1)
    targets = F.array(_absolute(_attribute(canonical, "href"), F.col(url)), _absolute(sent, F.col(url)))
    return pages.select(F.col(url).alias("url"), F.explode(targets).alias("target")).where("target is not null")


def judged_urls(
    pages: DataFrame, rules: Iterable[UrlRule], edges: DataFrame, url: str = "url", keep: list[str] | None = None
) -> DataFrame:
    """The columns ``keep`` of every row with its ``host``, ``path``, ``rule``
    and ``verdict``.

    The longest rule that fits decides.  A URL without a rule takes the decision
    of the URLs that ``edges`` (``url, target``: redirects and canonical links)
    connect it with, over any number of steps: allow if any of them is
    explicitly allowed, else block if any is blocked.  What is left is allowed,
    null URLs included.  Clashing input columns must be left out of ``keep``.
    """
    rules = list(rules)
    keep = pages.columns if keep is None else keep
    links = edges.select(resource(F.col("url")).alias("a"), resource(F.col("target")).alias("b"))
    groups = stage(connected_components(links), "urls-groups")
    own = groups.select("root", rule_of(rules, host_of(F.col("node")), path_of(F.col("node")), "verdict").alias("v"))
    decided = own.groupBy("root").agg(
        F.max(F.when(F.col("v") == "allow", True)).alias("allowed"), F.max(F.when(F.col("v") == "block", True)).alias("blocked")
    )
    blocked = decided.where("allowed is null and blocked").select(F.col("root").alias("blocked_root"))
    aliases = groups.join(stage(blocked, "urls-blocked"), groups["root"] == F.col("blocked_root"), "left_semi")
    aliases = stage(aliases.select(F.col("node").alias("blocked_url")), "urls-aliases")
    node = free_name(keep, "resource")
    host, path = host_of(F.col(url)), path_of(F.col(url))
    rows = pages.select(
        *keep,
        resource(F.col(url)).alias(node),
        host.alias("host"),
        path.alias("path"),
        rule_of(rules, host, path, "name").alias("rule"),
        rule_of(rules, host, path, "verdict").alias("verdict"),
    )
    found = rows.join(aliases, F.col(node) == F.col("blocked_url"), "left")
    verdict = F.coalesce("verdict", F.when(F.col("blocked_url").isNotNull(), "block").otherwise("allow"))
    return found.select(*keep, "host", "path", "rule", verdict.alias("verdict"))
