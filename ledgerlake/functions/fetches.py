"""HTTP status classification for fetch attempts. A null status indicates a network error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.common import first_matching_label

HTTP_OK = 200
HTTP_MIN_ERROR_STATUS = 400
HTTP_TOO_MANY_REQUESTS = 429

# Transient server errors for which a retry may succeed.
_RETRYABLE_STATUSES = (500, 502, 503, 504)


def has_failed(status_col: str) -> Column:
    """Return whether the attempt failed with a network or HTTP error; never null."""
    return F.isnull(status_col) | (F.col(status_col) >= HTTP_MIN_ERROR_STATUS)


def is_rate_limited(status_col: str) -> Column:
    """Return whether the attempt was rate limited (HTTP 429); never null."""
    return F.col(status_col).eqNullSafe(HTTP_TOO_MANY_REQUESTS)


def classify_status(status_col: str) -> Column:
    """Classify a status as `network_error`, `ok`, `rate_limited`, `retryable` or `fatal`."""
    return first_matching_label(
        {
            "network_error": F.isnull(status_col),
            "ok": ~has_failed(status_col),
            "rate_limited": is_rate_limited(status_col),
            "retryable": F.col(status_col).isin(*_RETRYABLE_STATUSES),
        },
        otherwise="fatal",
    )
