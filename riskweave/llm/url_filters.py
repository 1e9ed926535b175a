"""URL block lists that also hold for aliases, with built-in functions only.

Pages name other addresses of themselves: the canonical link and the target of a refresh redirect.
Addresses that such links connect are one resource, however long the chain.  A rule decides the
addresses that it fits.  The others take over what rules say about their aliases, where an allowed
alias counts more than a blocked one.
"""

from __future__ import annotations

from html.entities import html5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.components import connected_components
from riskweave.llm.storage import materialize, read_table

#: (host and path prefix, verdict)
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as struct<size, verdict, rule>, or null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    fits = []
    for rule, verdict in rules:
        name, slash, rest = rule.partition("/")
        own = (host == name) | host.endswith(f".{name}")
        fits.append(F.when(own & path.startswith(slash + rest), F.struct(F.lit(len(rule)).alias("size"), F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.array_max(F.array(*fits))


def address(url: Column) -> Column:
    """One name for spellings of one address: no scheme, fragment, campaign parameter or final slash."""
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.startswith("utm_")), "&")
    return F.concat(host_of(url), F.regexp_replace(path_of(url), "/+$", ""), F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))


#: Code points of the named character references, as "name:number,name:number".
_NAMED = ",".join(f"{name[:-1]}:{ord(char)}" for name, char in html5.items() if name.endswith(";") and len(char) == 1)


def _unescape(text: Column) -> Column:
    """``text`` with its character references, such as ``&amp;`` and ``&#38;``, replaced by their characters."""
    def decoded(part: Column) -> Column:
        name = F.regexp_extract(part, r"^([A-Za-z][A-Za-z0-9]*|#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6});", 1)
        number = F.when(name.rlike("^#[xX]"), F.conv(F.substring(name, 3, 6), 16, 10)).when(name.startswith("#"), F.substring(name, 2, 7))
        code = F.coalesce(number, F.try_element_at(F.str_to_map(F.lit(_NAMED), F.lit(","), F.lit(":")), name)).cast("long")
        char = F.when(code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF), F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"))
        return F.coalesce(F.concat(char, F.substring(part, F.length(name) + 2, F.length(part))), F.concat(F.lit("&"), part))

    parts = F.split(text, "&")
    return F.when(F.instr(text, "&") == 0, text).otherwise(F.concat(parts[0], F.array_join(F.transform(F.slice(parts, 2, F.size(parts)), decoded), "")))


def alias_links(pages: DataFrame) -> DataFrame:
    """(url, target): the canonical link and the refresh redirect of each page, as absolute addresses."""
    attribute = lambda tag, name: F.regexp_extract(tag, rf"(?is)\b{name}\s*=\s*[\"']?([^\"'>\s]+)", 1)
    canonical = attribute(F.regexp_extract("html", r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0), "href")
    refresh = F.regexp_extract(F.regexp_extract("html", r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", 0), r"(?is)\burl\s*=\s*[\"']?([^\"'>\s]+)", 1)
    links = pages.select("url", F.explode(F.array(canonical, refresh)).alias("to")).where("to != ''").withColumn("to", _unescape(F.col("to")))
    to, root = F.col("to"), F.concat(F.lit("http://"), host_of(F.col("url")))
    target = (
        F.when(F.instr(to, "://") > 0, to)
        .when(to.startswith("//"), F.concat(F.lit("http:"), to))
        .when(to.startswith("/"), F.concat(root, to))
        .otherwise(F.concat(root, F.regexp_replace(path_of(F.col("url")), "[^/]*$", ""), to))
    )
    return links.select("url", target.alias("target"))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, links: DataFrame | None = None) -> DataFrame:
    """``pages`` with host, path, rule (null if none fits) and verdict (allow or block).

    ``links`` (url, target) adds redirects known from elsewhere, such as a crawl log.  A null url has
    an empty host and path, fits no rule, has no aliases and is allowed; so is any page without rules among its aliases.
    """
    found = alias_links(pages)
    found = found if links is None else found.unionByName(links.select("url", "target"))
    found = materialize(found.where((address(F.col("url")) != "") & (address(F.col("target")) != "")), "aliases")
    ends = found.select(F.explode(F.array("url", "target")).alias("url")).distinct()
    known = ends.select(address(F.col("url")).alias("node"), rule_for(host_of(F.col("url")), path_of(F.col("url")), rules)["verdict"].alias("verdict"))
    groups = connected_components(found.select(address(F.col("url")).alias("a"), address(F.col("target")).alias("b")))
    # "allow" sorts before "block", and null counts last: the smallest verdict is the one that holds
    verdicts = groups.join(known, "node").groupBy("component").agg(F.min("verdict").alias("_alias_verdict"))
    aliases = groups.join(verdicts, "component").select(F.col("node").alias("_node"), "_alias_verdict")
    named = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url")), "_node": address(F.col("url"))})
    own = named.withColumn("_own", rule_for(F.col("host"), F.col("path"), rules)).join(aliases, "_node", "left")
    verdict = F.coalesce(F.col("_own.verdict"), "_alias_verdict", F.lit("allow"))
    return own.withColumns({"rule": F.col("_own.rule"), "verdict": verdict}).drop("_node", "_own", "_alias_verdict")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's address."""
    return judge_urls(read_table(spark, folder, "pages")).select("page_id", "host", "path", "rule", "verdict")
