"""URL allowlist and blocklist filtering, with blocks propagated to URL aliases.

Redirects and canonical links identify two URLs as the same page and form an alias graph. If a
connected component contains a blocked URL, all of its URLs are blocked unless explicitly allowed.
Uses only built-in Spark functions.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.llm.columns import pack_columns, unpack_columns
from viewmill.operators.components import connected_components
from viewmill.sources.scratch import materialise

ALLOW, BLOCK = "allow", "block"

_TRACKING_PARAMETER = r"(?<=[?&])(?:utm_[^&=]*|gclid|fbclid)(?:=[^&]*)?(?:&|\z)"
_INERT_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_LINK_OR_META = r"(?i)<(?:link|meta)\s[^<>]*+>"


def _extract_url_part(url: Column | str, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host (after the first ``://``, up to ``/``, ``?`` or ``#``), or an empty string."""
    return _ascii_lower(_extract_url_part(url, "://([^/?#]*)"))


def url_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``), or an empty string."""
    return _extract_url_part(url, "://[^/?#]*([^?#]*)")


def _normalise_url(url: Column | str) -> Column:
    """Strip the scheme, fragment and tracking parameters, which do not identify the page. Null if there is no host."""
    query = F.regexp_replace(
        _extract_url_part(url, r"://[^?#]*(\?[^#]*)?"), _TRACKING_PARAMETER, ""
    )
    path = F.when(url_path(url) == "", "/").otherwise(url_path(url))
    return F.when(
        url_host(url) != "",
        F.concat(F.lit("://"), url_host(url), path, F.rtrim(query, F.lit("?&"))),
    )


def _extract_attribute(tag: str, name: str) -> Column:
    value = _extract_url_part(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""")
    return F.btrim(F.replace(value, F.lit("&amp;"), F.lit("&")), F.lit("\"' \t\r\n"))


def _resolved(reference: Column, base_url: str) -> Column:
    """Resolve a link reference against the base URL to get an absolute URL."""
    origin = F.concat(F.lit("://"), url_host(base_url))
    path = url_path(base_url)
    return (
        F.when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), F.concat(F.lit(":"), reference))
        .when(reference.startswith("/"), F.concat(origin, reference))
        .when(reference.startswith("?"), F.concat(origin, path, reference))
        .when(
            reference.rlike("^[^#]"),
            F.concat(
                origin, F.lit("/"), _extract_url_part(path, "(?s)^/(.*/)"), reference
            ),
        )
    )


def _remove_dot_segments(url: str) -> Column:
    """Resolve ``.`` and ``..`` segments in the URL path, as a browser does."""

    def apply_segment(stack: Column, segment: Column) -> Column:
        parent = F.slice(stack, 1, F.greatest(F.size(stack) - 1, F.lit(1)))
        return (
            F.when(segment == ".", stack)
            .when(segment == "..", parent)
            .otherwise(F.array_append(stack, segment))
        )

    segments = F.split(F.regexp_replace(url_path(url), r"/\.\.?\z", "$0/"), "/")
    path = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
    rebuilt = F.concat(
        _extract_url_part(url, "(?s)^(.*?://[^/?#]*)"),
        path,
        _extract_url_part(url, "(?s)://[^?#]*(.*)"),
    )
    return F.when(url_path(url).contains("/."), rebuilt).otherwise(F.col(url))


def extract_aliases(pages: DataFrame) -> DataFrame:
    """Extract a (``url``, ``alias``) pair for each canonical link and meta refresh in a page's full ``html``."""
    markup = F.regexp_replace("html", _INERT_MARKUP, "")
    tags = pages.filter(F.col("html").rlike("(?i)canonical|refresh")).select(
        "url",
        F.explode(F.regexp_extract_all(markup, F.lit(_LINK_OR_META), 0)).alias("tag"),
    )
    refresh_target = _extract_url_part(
        _extract_attribute("tag", "content"),
        r"""(?i)[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)""",
    )
    reference = F.when(
        _extract_attribute("tag", "rel").rlike(r"(?i)(^|\s)canonical($|\s)"),
        _extract_attribute("tag", "href"),
    ).when(
        F.lower(_extract_attribute("tag", "http-equiv")) == "refresh", refresh_target
    )
    references = materialise(tags.select("url", reference.alias("reference"))).dropna()
    aliases = references.select(
        "url", _resolved(F.col("reference"), "url").alias("alias")
    )
    return materialise(
        aliases.withColumn("alias", _remove_dot_segments("alias"))
    ).dropna()


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame of ``verdict``, ``host`` and ``path`` from a small list of rules."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(0, 1, 1, 1).select(F.inline(typed_rules))


def _with_matching_rule(df: DataFrame, rules: DataFrame, max_depth: int) -> DataFrame:
    """Add the longest matching ``rule`` for each ``host`` and ``path``, along with its ``allows`` flag."""
    levels = F.sequence(
        F.lit(1), F.least(F.lit(max_depth), F.size(F.split("host", r"\.")))
    )
    domains = F.transform(
        levels,
        lambda level: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -level
        ),
    )
    best_matches = (
        df.select("host", "path")
        .distinct()
        .withColumn("domain", F.explode(domains))
        .join(rules, "domain")
        .filter(F.col("path").startswith(F.col("prefix")))
        .groupBy("host", "path")
        .agg(
            F.max(F.struct(F.length("rule").alias("length"), "allows", "rule")).alias(
                "best"
            )
        )
    )
    return df.join(
        materialise(best_matches.select("host", "path", "best.rule", "best.allows")),
        ["host", "path"],
        "left",
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` based on each row's ``url``.

    ``rules`` (verdict, host, path) may be of any size. A rule matches its host and all subdomains by
    path prefix. The longest match wins, and allow rules win ties. A URL with no matching rule is
    blocked if ``aliases`` (url, alias) link it transitively to a blocked URL, whether or not the
    linked URLs were crawled; ``blocked_alias`` then holds that URL. Otherwise it is allowed.
    Aliases come from crawler redirects and from ``extract_aliases``.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Rules and aliases
    containing nulls are ignored. Duplicate rows get the same verdict. Other columns are preserved
    unless they share a name with an output column. Empty input produces empty output.
    """
    rules = materialise(
        rules.filter(
            F.col("verdict").isin(ALLOW, BLOCK)
            & (F.col("host") != "")
            & F.col("path").isNotNull()
        ).select(
            _ascii_lower("host").alias("domain"),
            F.col("path").alias("prefix"),
            F.concat(_ascii_lower("host"), "path").alias("rule"),
            (F.col("verdict") == ALLOW).alias("allows"),
        )
    )
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    edges = materialise(
        aliases.select(
            _normalise_url("url").alias("a"), _normalise_url("alias").alias("b")
        )
    ).dropna()
    nodes = materialise(
        connected_components(edges).withColumns(
            {"host": url_host("node"), "path": url_path("node")}
        )
    )
    directly_blocked = _with_matching_rule(nodes, rules, max_depth).filter(
        ~F.col("allows")
    )
    blocked_components = directly_blocked.groupBy("component").agg(
        F.min("node").alias("cause")
    )
    blocked_nodes = materialise(
        nodes.join(materialise(blocked_components), "component").select("node", "cause")
    )

    packed = pack_columns(
        pages, host=url_host("url"), path=url_path("url"), node=_normalise_url("url")
    )
    joined = _with_matching_rule(packed, rules, max_depth).join(
        blocked_nodes, "node", "left"
    )
    return unpack_columns(
        joined,
        host="host",
        path="path",
        rule="rule",
        verdict=F.when(F.coalesce("allows", F.isnull("cause")), ALLOW).otherwise(BLOCK),
        blocked_alias=F.when(
            F.isnull("rule"), F.substr("cause", F.lit(len("://") + 1))
        ),
    )
