"""URL expressions for source pages and filed forms."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.defaults import BASE_URL, FORM_LINK_MARKER, MAX_ROWS_PER_SOURCE
from ledgerlake.functions.common import ColumnOrName, let
from ledgerlake.functions.markup import first_link, link_target, sanitize
from ledgerlake.functions.text import strip_whitespace

# Query parameter that holds the form URL in a ticker link.
_FORM_PARAMETER = "form4url="


def page_url(
    url_path: ColumnOrName,
    base_url: str = BASE_URL,
    max_rows: int = MAX_ROWS_PER_SOURCE,
) -> Column:
    """Build the URL of a source's page, including the row limit."""
    separator = F.when(F.contains(url_path, F.lit("?")), "&").otherwise("?")
    limit = F.lit(f"maxrows={max_rows}")
    return F.concat(
        F.lit(base_url.strip("/")), strip_whitespace(url_path), separator, limit
    )


def absolute_url(href: ColumnOrName, base_url: str = BASE_URL) -> Column:
    """Prepend `base_url` to links that start with a slash, leaving other links unchanged."""
    prefix = F.lit(base_url.strip("/"))
    return let(
        href,
        lambda url: F.when(url.startswith("/"), F.concat(prefix, url)).otherwise(url),
    )


def extract_form_url(href: ColumnOrName, marker: str = FORM_LINK_MARKER) -> Column:
    """Extract the form URL from a ticker link containing `marker`; return null for other links."""
    target = F.substring_index(href, _FORM_PARAMETER, -1)
    return F.when(F.contains(href, F.lit(marker)) & target.startswith("http"), target)


def first_link_url(html: ColumnOrName, base_url: str = BASE_URL) -> Column:
    """Return the first link's URL in an HTML fragment, or null if the link or `href` is missing."""
    return absolute_url(link_target(first_link(sanitize(html))), base_url)
