"""Column functions for resolving URLs and extracting listing IDs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    substring_index,
    when,
)

from flatlake.functions.text import null_if_empty

_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*:"


def strip_query(url: Column) -> Column:
    """Remove everything from the first question mark onwards."""
    return substring_index(url, "?", 1)


def token_id(url: Column) -> Column:
    """Extract the token from ``...-ID<token>.html``, falling back to the full URL."""
    return coalesce(
        null_if_empty(regexp_extract(url, r"-ID([A-Za-z0-9]+)\.html", 1)), url
    )


def slug_id(url: Column) -> Column:
    """Extract the last segment of the URL path, ignoring trailing slashes."""
    path = regexp_extract(url, rf"^(?:{_SCHEME})?(?://[^/?#]*)?([^?#]*)", 1)
    return substring_index(rtrim(path, lit("/")), "/", -1)


def resolve_url(href: Column, origin: str) -> Column:
    """Resolve a link to an absolute URL against the root of ``origin`` (scheme and host)."""
    scheme = origin.partition("//")[0]
    root_relative_url = regexp_replace(href, "^/?", "/")
    return (
        when(href.rlike(f"^{_SCHEME}"), href)
        .when(href.startswith("//"), concat(lit(scheme), href))
        .when(
            root_relative_url.contains("/."),
            concat(lit(origin), _remove_dot_segments(root_relative_url)),
        )
        .otherwise(concat(lit(origin), root_relative_url))
    )


def _remove_dot_segments(url: Column) -> Column:
    """Resolve the ``.`` and ``..`` segments of a root-relative URL."""

    def apply_segment(path: Column, segment: Column) -> Column:
        return (
            when(segment == "/..", regexp_replace(path, r"/[^/]*\z", ""))
            .when(segment == "/.", path)
            .otherwise(concat(path, segment))
        )

    path = regexp_replace(regexp_extract(url, "^[^?#]*", 0), r"/\.\.?\z", "$0/")
    segments = regexp_extract_all(path, lit("/[^/]*"), 0)
    return concat(
        aggregate(segments, lit(""), apply_segment),
        regexp_extract(url, "(?s)[?#].*", 0),
    )
