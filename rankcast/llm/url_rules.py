"""Allow and block rules for urls, carried over to aliases of the same page.

A rule names a host and the beginning of a path. Pages that a rule fits follow it. Other pages follow their aliases: urls
that differ only in what web servers redirect away, and urls that a page names as its canonical address or sends its readers to. These edges
form groups; a blocked url blocks its group's other urls, unless a url of the group is
explicitly allowed. Everything is done with built-in functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast.llm.components import components
from rankcast.llm.storage import stored

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def redirect_form(url: Column) -> Column:
    """The address that servers commonly redirect ``url`` to, without its scheme: no ``www.`` or ``m.`` before a domain of two labels or more, no slash at the end, no tracking parameters or fragment.

    Null for a null url and for one without a host.
    """
    host = F.regexp_replace(url_host(url), r"^(www|m)\.(?=[^.]+\.)", "")
    query = F.regexp_replace(F.regexp_extract(url, _PARTS, 3), r"(?<=[?&])(utm_[^=&]*|ref|fbclid|gclid)=[^&]*(&|$)", "")
    form = F.concat(host, F.regexp_replace(url_path(url), "/+$", ""), F.regexp_replace(query, "[?&]$", ""))
    return F.when(host != "", form)


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct ``host`` and ``path``.

    ``rules`` has ``rule`` (host and beginning of the path, such as ``example.org/en/``) and ``action`` (``allow`` or ``block``). A rule fits its host and
    all subdomains. Of rules of one length, allow goes first. Pairs that no rule fits are left out.
    """
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    own = rules.select(F.substring_index("rule", "/", 1).alias("end"), F.regexp_extract("rule", "(/.*)$", 1).alias("start"), "rule", "action")
    rank = F.struct(F.length("rule").alias("length"), (F.col("action") == "allow").alias("allow"), "rule", "action")
    fits = urls.select("host", "path").distinct().withColumn("end", F.explode(ends)).join(own, "end").filter(F.col("path").startswith(F.col("start")))
    return fits.groupBy("host", "path").agg(F.max(rank).alias("best")).select("host", "path", "best.rule", "best.action")


def resolved(link: Column, url: Column) -> Column:
    """The address that ``link`` means on the page at ``url``. An ampersand may be written as a character reference."""
    link = F.regexp_replace(link, "(?i)&(amp|#0*38|#x0*26);", "&")
    path, query = F.regexp_extract(link, "^([^?#]*)(.*)$", 1), F.regexp_extract(link, "^([^?#]*)(.*)$", 2)
    folder = F.regexp_extract(url_path(url), "^(.*/)?", 0)
    path = F.when(path.startswith("/"), path).when(path == "", url_path(url)).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), path))
    # ".." takes back the part before it, "." nothing.
    up = lambda parts, p: F.when(p == "..", F.slice(parts, F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1)))).when(p == ".", parts).otherwise(F.concat(parts, F.array(p)))
    parts = F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), up)
    return F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link).when(link.startswith("//"), F.concat(F.lit("http:"), link)).otherwise(
        F.concat(F.lit("http://"), url_host(url), F.array_join(parts, "/"), query)
    )


def alias_edges(pages: DataFrame) -> DataFrame:
    """Edges (from_url, to_url) from each page to the canonical address and the redirect target in its html."""
    links = F.array(F.regexp_extract("html", _CANONICAL, 1), F.regexp_extract("html", _REFRESH, 1))
    to = pages.select("url", F.explode(links).alias("to")).filter("to <> ''")
    return to.select(F.col("url").alias("from_url"), resolved(F.col("to"), F.col("url")).alias("to_url"))


def _placed(urls: DataFrame, groups: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``urls`` (``url``) with the host, path and alias group of each url."""
    url = F.col("url")
    own = urls.select(*columns, url_host(url).alias("host"), url_path(url).alias("path"), redirect_form(url).alias("node"))
    return own.join(groups, "node", "left").withColumn("alias_group", F.coalesce("component", "node")).drop("node", "component")


def judged_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Allow or block every row of ``pages`` (``page_id``, ``url``, ``html``).

    ``redirects`` may add edges seen by a crawler, as ``from_url`` and ``to_url``. Returns ``page_id``, ``host``, ``path``, ``rule`` (null if
    none fits), ``verdict`` and ``alias_group``. Urls that neither a rule nor an alias decides are allowed, and so are null urls
    and texts that are not urls, which have no aliases. Null html has no edges. Repeated rows are all returned. Rules also count for
    addresses that are only the end of an edge and no row of ``pages``.
    """
    edges = alias_edges(pages)
    if redirects is not None:
        edges = edges.union(redirects.select("from_url", "to_url"))
    edges = stored(edges, "alias-edges")
    groups = components(edges.select(redirect_form(F.col("from_url")).alias("a"), redirect_form(F.col("to_url")).alias("b")))
    own = _placed(pages, groups, "page_id")
    own = stored(own.join(fitting_rules(own, rules), ["host", "path"], "left"), "judged-urls")
    ends = _placed(edges.select(F.explode(F.array("from_url", "to_url")).alias("url")).distinct(), groups)
    ends = ends.join(fitting_rules(ends, rules), ["host", "path"])
    decided = own.select("alias_group", "action").union(ends.select("alias_group", "action")).groupBy("alias_group").agg(F.bool_or(F.col("action") == "allow").alias("allowed"), F.bool_or(F.col("action") == "block").alias("blocked"))
    blocked = decided.filter("blocked and not allowed").select("alias_group", F.lit("block").alias("passed_on"))
    verdict = F.coalesce("action", "passed_on", F.lit("allow"))
    return own.join(blocked, "alias_group", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"), "alias_group")
