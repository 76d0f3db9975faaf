"""Column expressions for string replacement, case conversion and hashing."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, conv, lit, md5, substring, translate, when


def replace_values(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in `replacements`, leaving other values and nulls unchanged."""
    return coalesce(
        *[when(text == old, new) for old, new in replacements.items()], text
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def md5_bucket(text: Column | str, buckets: int) -> Column:
    """Return the MD5 digest of the text's UTF-8 bytes, as an unsigned integer, modulo `buckets`."""
    if not 0 < buckets < 2**31:
        raise ValueError(f"buckets must be a positive 32-bit integer, not {buckets}")
    digest = md5(text)

    def parse_hex_digits(start: int, length: int) -> Column:
        return conv(substring(digest, start, length), 16, 10).cast("long")

    if 16 % buckets == 0:
        return (parse_hex_digits(32, 1) % buckets).cast("int")
    # Spark has no 128-bit integer type, so compute the remainder incrementally over four 32-bit chunks.
    remainder = lit(0)
    for start in (1, 9, 17, 25):
        remainder = (remainder * 2**32 + parse_hex_digits(start, 8)) % buckets
    return remainder.cast("int")
