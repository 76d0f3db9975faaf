"""Classify HTTP responses as usable or by failure type."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Phrases that identify a block page, regardless of HTTP status.
BLOCK_PHRASES = ("Access Denied", "Robot or Virus Scan")


def is_success() -> Column:
    """Return whether `status` is 2xx. A null status counts as a failure."""
    return col("status").isNotNull() & col("status").between(200, 299)


def is_block_page() -> Column:
    """Return whether `body` contains any of `BLOCK_PHRASES` (case-sensitive)."""
    body = col("body")
    return body.isNotNull() & reduce(
        or_, [body.contains(phrase) for phrase in BLOCK_PHRASES]
    )


def is_usable() -> Column:
    """Return whether the response has a 2xx `status` and a non-null `body` that isn't a block page."""
    return is_success() & col("body").isNotNull() & ~is_block_page()


def response_outcome() -> Column:
    """Return `ok` for a usable response, otherwise the first matching failure reason."""
    return (
        when(col("status").isNull(), "transport_error")
        .when(~is_success(), "http_error")
        .when(col("body").isNull(), "no_body")
        .when(is_block_page(), "blocked")
        .otherwise("ok")
    )
