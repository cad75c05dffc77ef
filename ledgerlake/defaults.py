"""Default scraper settings. Each can be overridden by a parameter where it is used."""

from dataclasses import dataclass

BASE_URL = "http://screener.example/"
"""Base URL of the site that lists the trades."""

FORM_LINK_MARKER = "secform4url"
"""Substring that identifies a ticker link pointing to the filed form."""

MAX_ROWS_PER_SOURCE = 100
"""Maximum number of rows requested and kept from each source's page."""

HEAD_ROWS = 20
"""Number of table rows inspected by an update check."""

CHECK_INTERVAL_SECONDS = 600
"""Interval between update checks of a source."""

FULL_REFRESH_INTERVAL_SECONDS = 14_400
"""Interval between unconditional scrapes of a source."""

PAGE_FRESH_SECONDS = 3_600
"""Cache TTL: how long a stored page can be reused before its URL is fetched again."""

REQUEST_PAUSE_SECONDS = 1.0
"""Minimum delay between requests, to avoid overloading the site."""


@dataclass(frozen=True)
class SiteConfig:
    """URL and parsing settings for the site's pages."""

    base_url: str = BASE_URL
    form_link_marker: str = FORM_LINK_MARKER
    head_rows: int = HEAD_ROWS
    extra_headers: tuple[tuple[str, str], ...] = ()
    """Additional (header, field) mappings, applied after the defaults."""


DEFAULT_SITE_CONFIG = SiteConfig()
