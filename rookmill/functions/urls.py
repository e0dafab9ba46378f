"""Resolve and normalize URLs with built-in expressions, so that processing stays in the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME_PATTERN = r"[A-Za-z][A-Za-z0-9+.\-]*+:"
_ORIGIN_PATTERN = rf"\A(?:{_SCHEME_PATTERN})?+(?://[^/]*+)?+"
_UNMATCHED_BRACKET_PATTERN = (
    rf"\A(?:{_SCHEME_PATTERN})?+//(?:(?=[^/]*\[)(?![^/]*\])|(?=[^/]*\])(?![^/]*\[))"
)


def normalize_url(url: Column) -> Column:
    """Return the canonical URL used to store a page, or null if its host has an unmatched bracket.

    Lowercases the scheme and strips the fragment, the query, the last segment's ``;parameters`` and
    all trailing slashes. Everything else is preserved, including the host's case and the port.
    """
    return _canonicalize_url(_strip_query(url))


def to_absolute_url(href: Column, base_url: Column) -> Column:
    """Normalize a link, first resolving it against ``base_url`` (RFC 3986) if it has no scheme."""
    return _canonicalize_url(
        _once(
            _strip_query(href),
            lambda link: _resolve_relative_url(link, _strip_query(base_url)),
        )
    )


def url_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and the next slash; empty if ``://`` is absent."""
    return F.regexp_extract(url, "://([^/]*)", 1)


def _once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _strip_query(url: Column) -> Column:
    """Strip the query and fragment, plus the characters that browsers ignore.

    These are leading spaces and control characters, and tabs and line breaks anywhere.
    """
    return F.regexp_replace(url, r"(?s)\A[\x00-\x20]+|[\t\r\n]|[?#].*", "")


def _resolve_relative_url(link: Column, base_url: Column) -> Column:
    origin = F.regexp_extract(base_url, _ORIGIN_PATTERN, 0)
    directory = F.regexp_extract(base_url, rf"(?s){_ORIGIN_PATTERN}(?:.*(?=/))?", 0)
    prefix = (
        F.when(
            link.startswith("//"),
            F.regexp_extract(base_url, rf"\A{_SCHEME_PATTERN}", 0),
        )
        .when(link.startswith("/"), origin)
        .otherwise(F.concat(directory, F.lit("/")))
    )
    return (
        F.when(link.rlike(rf"\A{_SCHEME_PATTERN}"), link)
        .when(link == "", base_url)
        .otherwise(_once(F.concat(prefix, link), _remove_dot_segments))
    )


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(path: Column, segment: Column) -> Column:
        return (
            F.when(segment == "/.", path)
            .when(segment == "/..", F.regexp_replace(path, r"/[^/]*+\z", ""))
            .otherwise(F.concat(path, segment))
        )

    # A path that ends in a dot segment refers to a directory, so it keeps a trailing slash.
    path = F.regexp_replace(
        F.regexp_replace(url, _ORIGIN_PATTERN, ""), r"/\.\.?\z", "$0/"
    )
    normalized_path = F.aggregate(
        F.regexp_extract_all(path, F.lit("/[^/]*"), 0), F.lit(""), apply_segment
    )
    origin = F.regexp_extract(url, _ORIGIN_PATTERN, 0)
    return F.when(url.contains("/."), F.concat(origin, normalized_path)).otherwise(url)


def _canonicalize_url(url: Column) -> Column:
    def normalize_scheme(trimmed_url: Column) -> Column:
        scheme = F.regexp_extract(trimmed_url, rf"\A{_SCHEME_PATTERN}", 0)
        lowercase_scheme = F.translate(
            scheme, string.ascii_uppercase, string.ascii_lowercase
        )
        return (
            F.when(trimmed_url.rlike(_UNMATCHED_BRACKET_PATTERN), None)
            .when(trimmed_url.rlike(r"\A[a-z]++:"), trimmed_url)
            .otherwise(F.overlay(trimmed_url, lowercase_scheme, 1))
        )

    url_without_params = F.regexp_extract(
        url, rf"(?s){_ORIGIN_PATTERN}(?:.*/)?+[^;]*+", 0
    )
    return _once(F.rtrim(url_without_params, F.lit("/")), normalize_scheme)
