"""URL resolution per RFC 3986, section 5, preserving case and encoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PART_NAMES = ("scheme", "authority", "path", "query", "fragment")
UrlParts = dict[str, Column]

_URL_PATTERN = (
    r"(?s)\A[\x00-\x20]*+"
    r"([a-zA-Z][a-zA-Z0-9+.-]*+:)?+(//[^/?#]*+)?+([^?#]*+)(\?[^#]*+)?+(#.*+)?+"
)


def split_url(url: Column) -> UrlParts:
    """Split a URL into its five components, ignoring leading spaces and control characters.

    Each component keeps its delimiter, so '' means the component is absent.
    """
    groups = enumerate(PART_NAMES, start=1)
    return {name: F.regexp_extract(url, _URL_PATTERN, group) for group, name in groups}


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "/..", F.regexp_replace(acc, r"/?[^/]*+\z", ""))
            .when(segment == "/.", acc)
            .otherwise(F.concat(acc, segment))
        )

    stripped_path = F.regexp_replace(path, r"\A(?:\.\.?(?:/|\z))++", "")
    terminated_path = F.regexp_replace(stripped_path, r"/\.\.?\z", "$0/")
    segments = F.regexp_extract_all(terminated_path, F.lit(r"/[^/]*+|[^/]++"), 0)
    may_have_dots = path.startswith(".") | path.contains("/.")
    return F.when(
        may_have_dots, F.aggregate(segments, F.lit(""), apply_segment)
    ).otherwise(path)


def _brackets_match(authority: Column) -> Column:
    """Check that the square brackets in the host are balanced, ignoring any in the userinfo."""

    def update_depth(depth: Column, bracket: Column) -> Column:
        return F.when(bracket == "[", depth + 1).when(depth > 0, depth - 1)

    brackets = F.regexp_extract_all(
        F.substring_index(authority, "@", -1), F.lit(r"[\[\]]"), 0
    )
    return F.aggregate(brackets, F.lit(0), update_depth).eqNullSafe(0)


def resolve_url(base: UrlParts, link: UrlParts) -> Column:
    """Resolve ``link`` against ``base`` to an absolute URL. Both come from :func:`split_url`.

    Returns null if neither has a scheme, or if the host has an unmatched square bracket. As in
    browsers, a link with the same scheme as the base but no host is treated as relative.
    """
    scheme_differs = (link["scheme"] != "") & (
        F.lower(link["scheme"]) != F.lower(base["scheme"])
    )
    has_origin = scheme_differs | (link["authority"] != "")
    is_same_page = ~has_origin & (link["path"] == "")

    scheme = F.when(has_origin & (link["scheme"] != ""), link["scheme"]).otherwise(
        base["scheme"]
    )
    authority = F.when(has_origin, link["authority"]).otherwise(base["authority"])
    base_dir = (
        F.when(has_origin | link["path"].startswith("/"), "")
        .when((base["authority"] != "") & (base["path"] == ""), "/")
        .otherwise(F.regexp_extract(base["path"], r"(?s)\A.*/", 0))
    )
    path = F.when(is_same_page, base["path"]).otherwise(
        _remove_dot_segments(F.concat(base_dir, link["path"]))
    )
    query = F.when(is_same_page & (link["query"] == ""), base["query"]).otherwise(
        link["query"]
    )

    is_valid = (scheme != "") & _brackets_match(authority)
    return F.when(is_valid, F.concat(scheme, authority, path, query, link["fragment"]))


def file_name(url: Column) -> Column:
    """Return everything after the last '/', or the whole string if there is none."""
    return F.substring_index(url, "/", -1)
