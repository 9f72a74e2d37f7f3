"""Allow and block rules for URLs, with blocks propagated to the aliases of a page.

Uses only built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    explode_outer,
    greatest,
    inline,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    translate,
    trim,
    when,
)

from reqsift.llm.components import find_component_roots
from reqsift.llm.frames import Steps, whole_text
from reqsift.operators.lookups import join_lookup
from reqsift.validation import require_columns

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_TRACKING_PARAMETER = r"(?i)(?:^|&)(?:utm_[a-z]+|gclid|fbclid)=[^&]*"
# HTML comments, scripts and styles, whose contents must not be parsed as tags.
_INERT_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1|\z)"


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A to Z."""
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return translate(
        regexp_extract(url, _HOST_PATH_QUERY, 1), uppercase, uppercase.lower()
    )


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``."""
    return regexp_extract(url, _HOST_PATH_QUERY, 2)


def normalize_url(url: Column) -> Column:
    """Strip scheme, default port, trailing slash, tracking params and fragment; null if no host."""
    host = regexp_replace(extract_host(url), r":(?:80|443)\z", "")
    query = regexp_replace(
        regexp_extract(url, _HOST_PATH_QUERY, 3), _TRACKING_PARAMETER, ""
    )
    host_and_path = concat(host, regexp_replace(extract_path(url), r"/\z", ""))
    query = nullif(btrim(query, lit("&")), lit(""))
    return when(host != "", concat_ws("?", host_and_path, query))


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build the rule table for ``apply_url_rules`` from a few (verdict, host, path) tuples."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rules))


def extract_aliases(pages: DataFrame) -> DataFrame:
    """Return the page ``url`` and absolute ``target`` of every canonical link and meta refresh."""
    markup = regexp_replace(whole_text("html"), _INERT_MARKUP, "")
    tags = regexp_extract_all(markup, lit(r"(?i)<(?:link|meta)\s[^<>]*+>"), 0)
    tag = col("tag")
    refresh_url = regexp_extract(
        _extract_attribute(tag, "content"), r"""(?i)url\s*=\s*['"]?([^'"]*)""", 1
    )
    link = when(
        _extract_attribute(tag, "rel").rlike(r"(?i)\bcanonical\b"),
        _extract_attribute(tag, "href"),
    ).when(lower(_extract_attribute(tag, "http-equiv")) == "refresh", refresh_url)
    links = (
        pages.select("url", explode_outer(tags).alias("tag"))
        .select("url", replace(trim(link), lit("&amp;"), lit("&")).alias("link"))
        .filter(col("link") != "")
    )
    return links.select("url", _resolve_url(col("url"), col("link")).alias("target"))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, aliases: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_via`` per page.

    A rule matches its host and all subdomains by path prefix. The longest match takes precedence;
    ties go to allow rules, then to lexicographic order. Rules with a null field or an unknown
    verdict are ignored. A null URL, or one without ``://``, has an empty host and path.

    ``aliases`` has ``url`` and ``target``, from a crawler's redirects or, by default, from
    ``extract_aliases``. Aliases and equal normalised URLs form connected components. A page with
    no matching rule is blocked if any URL in its component is, crawled or not, and ``blocked_via``
    holds the lexicographically first such rule. An explicitly allowed URL is never blocked, and
    blocks do not propagate through it. Everything else is allowed. Duplicate rows are preserved.
    """
    require_columns(pages, ["page_id", "url"], "the pages")
    aliases = extract_aliases(pages) if aliases is None else aliases
    with Steps(pages.sparkSession) as store:
        crawled = pages.select("page_id", whole_text("url").alias("url"))
        aliases = store.save(aliases.select("url", "target").dropna().distinct())
        alias_urls = aliases.select(explode(array("url", "target")))
        urls = store.save(crawled.select("url").union(alias_urls).distinct())
        urls_with_rules = store.save(
            _with_matching_rule(urls, rules).withColumn(
                "node", normalize_url(col("url"))
            )
        )

        blockable_urls = urls_with_rules.filter(
            col("node").isNotNull() & ~col("verdict").eqNullSafe(ALLOW)
        )
        edges = aliases.join(blockable_urls.select("url", "node"), "url").join(
            blockable_urls.select(
                col("url").alias("target"), col("node").alias("other")
            ),
            "target",
        )
        roots = find_component_roots(edges.select("node", "other"), store)
        urls_with_roots = store.save(
            urls_with_rules.join(roots, "node", "left").withColumn(
                "root", coalesce("root", "node")
            )
        )
        blocked_roots = urls_with_roots.filter(col("verdict") == BLOCK).groupBy("root")
        blocked_roots = store.save(
            blocked_roots.agg(F.min("rule").alias("blocked_via"))
        )
        inherited_rule = when(col("rule").isNull(), col("blocked_via"))
        fallback_verdict = when(inherited_rule.isNull(), ALLOW).otherwise(BLOCK)
        page_verdicts = crawled.join(
            urls_with_roots.join(blocked_roots, "root", "left"), "url"
        ).select(
            "page_id",
            extract_host(col("url")).alias("host"),
            extract_path(col("url")).alias("path"),
            "rule",
            coalesce("verdict", fallback_verdict).alias("verdict"),
            inherited_rule.alias("blocked_via"),
        )
        return store.result(page_verdicts)


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return distinct URLs with their best ``rule`` and its ``verdict``, both null if unmatched."""
    rules = rules.filter(
        col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")
    ).select(
        "verdict", extract_host(concat(lit("://"), "host")).alias("suffix"), "path"
    )
    # A host suffix with more domain labels than any rule cannot match.
    max_labels = rules.agg(F.max(size(split("suffix", r"\.")))).first()[0] or 1
    suffixes = array(
        *(substring_index("host", ".", -n) for n in range(1, max_labels + 1))
    )
    candidates = urls.withColumn("host", extract_host(col("url"))).select(
        "url", explode(array_distinct(suffixes)).alias("suffix")
    )
    rule = concat("suffix", "path").alias("rule")
    sort_key = struct(-length(rule), "verdict", rule)
    path_matches = extract_path(col("url")).startswith(col("path"))
    rules_by_url = join_lookup(
        candidates, rules.distinct(), ["suffix"], "url", "left"
    ).groupBy("url")
    return rules_by_url.agg(F.min(when(path_matches, sort_key)).alias("won")).select(
        "url", "won.rule", "won.verdict"
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s>]*)""", 1)
    return btrim(value, lit("\"'"))


def _resolve_url(base_url: Column, link: Column) -> Column:
    """Resolve a link to an absolute URL against the URL of its page."""
    origin = regexp_extract(base_url, r"^[^/?#]*://[^/?#]*", 0)
    link_path = regexp_extract(link, r"^[^?#]*", 0)
    merged_path = concat(
        regexp_extract(extract_path(base_url), r"(?s)^.*/", 0), link_path
    )
    path = when(link_path == "", extract_path(base_url)).when(
        link_path.startswith("/"), link_path
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(path.otherwise(merged_path), "^/", ""), "/")
    resolved_path = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    return (
        when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(substring_index(base_url, "//", 1), link))
        .otherwise(
            concat(origin, lit("/"), resolved_path, substr(link, length(link_path) + 1))
        )
    )
