"""URL rules matched over host-suffix and path-prefix expressions.

A rule names a host and the beginning of a path. Every URL is expanded into the
combinations of its host's suffixes and its path's prefixes, so that matching a
list of any length is an equi-join. The join uses the first bytes of each
expression's digest; the full digest and the rule's own path confirm a match,
and the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DIGEST_PREFIX = 8  # hex digits


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                      F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _folder(path: Column) -> Column:
    """A path up to and including its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def _expressions(host: Column, path: Column, labels: int, slashes: int) -> Column:
    """Every (host suffix, path prefix) that a rule of the given size could name."""
    parts = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))),
                        lambda n: F.array_join(F.slice(parts, -n, n), "."))
    # One past the last slash wanted is enough: the rest of the path is not split.
    steps = F.split(path, "/", slashes + 1)
    paths = F.transform(
        F.sequence(F.lit(1), F.size(steps)),
        lambda n: F.when(n == 1, "").otherwise(
            F.concat(F.array_join(F.slice(steps, 1, n - 1), "/"), F.lit("/"))))
    return F.flatten(F.transform(hosts, lambda h: F.transform(
        paths, lambda p: F.struct(h.alias("host"), p.alias("path")))))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """``pages`` with columns ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has (host, path, verdict). A rule fits its host and all
    subdomains when the URL's path starts with the rule's. The longest fitting
    rule wins, of equally long ones ``block``; without one ``rule`` is null and
    the verdict is ``otherwise``. A null URL or one without ``://`` has an
    empty host and path. Each distinct URL is judged once.
    """
    url = F.col("_url")
    size = rules.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")) - 1)
                     ).first()
    keyed = rules.dropna().select(
        F.concat("host", "path").alias("rule"), F.col("path").alias("_rule_path"), "verdict",
        _digest(F.col("host"), _folder(F.col("path"))).alias("_rule_digest"))
    keyed = keyed.withColumn("_key", F.substring("_rule_digest", 1, _DIGEST_PREFIX))

    urls = pages.select(F.col(url_col).alias("_url")).where(url.isNotNull()).distinct()
    places = urls.select("_url", url_path(url).alias("_path"), F.explode(_expressions(
        url_host(url), url_path(url), size[0] or 1, size[1] or 0)).alias("e"))
    places = places.select("_url", "_path", _digest(F.col("e.host"), F.col("e.path")).alias("_d"))
    fits = (F.col("_d") == F.col("_rule_digest")) & F.col("_path").startswith(F.col("_rule_path"))
    decided = (places.withColumn("_key", F.substring("_d", 1, _DIGEST_PREFIX))
               .join(keyed, "_key").where(fits)
               .groupBy("_url").agg(F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("_w"))
               .select("_url", "_w"))
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return pages.join(decided, pages[url_col] == decided["_url"], "left").select(
        *[pages[c] for c in own], url_host(pages[url_col]).alias("host"),
        url_path(pages[url_col]).alias("path"), F.col("_w.rule").alias("rule"),
        F.coalesce("_w.verdict", F.lit(otherwise)).alias("verdict"))
