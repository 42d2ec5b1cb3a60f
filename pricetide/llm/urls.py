"""Column expressions for parsing and normalizing URLs."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    translate,
    when,
)

_URL_PARTS = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Query parameters that only track the traffic source.
_TRACKING_PARAM = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid|mc_cid|mc_eid)(=|$)"


def host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Only ASCII letters are lowercased. Returns an empty string if there is no host.
    """
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def path(url: Column | str) -> Column:
    """Extract the path, up to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def address(url: Column | str) -> Column:
    """Normalize a URL: drop the scheme, fragment and tracking parameters, and sort the query.

    The result starts with ``://``, so ``host`` and ``path`` work on it. Null if there is no host.
    """
    params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM),
    )
    query = nullif(array_join(sort_array(params), "&"), lit(""))
    return when(
        host(url) != "", concat_ws("?", concat(lit("://"), host(url), path(url)), query)
    )


def infer_redirect_target(normalized_url: Column | str) -> Column:
    """Infer the likely redirect by stripping ``www.`` or ``m.``, index file and trailing slash."""
    without_prefix = regexp_replace(
        normalized_url, r"^://(?:www|m)\.(?=[^/?.]+\.)", "://"
    )
    return regexp_replace(
        without_prefix, r"^(://[^?]*?)/(?:index\.(?:html?|php))?(?=\?|\z)", "$1"
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS, group)
