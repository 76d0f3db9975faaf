"""Detect duplicate records that are redelivered in a later file and would be double-counted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from webtally.operators.groups import lookup
from webtally.runtime import materialize
from webtally.schemas import NUMBER_COLUMNS, SESSION_COLUMNS


def record_digest() -> Column:
    """Return the SHA-256 digest of a row's session column values. Adding 0 normalises -0.0 to 0.0."""
    values = [
        (col(name) + 0).alias(name) if name in NUMBER_COLUMNS else name
        for name in SESSION_COLUMNS
    ]
    return unhex(sha2(to_json(struct(*values)), 256))


def find_resent_files(records: DataFrame) -> DataFrame:
    """Return files that duplicate records from earlier files, with the duplicated revenue and earliest source file.

    `records` holds typed session rows with `file_name` and `delivered_at`. Files are ordered by delivery time,
    then name. Duplicates within a single file are not resends. Rows priced at 0 contribute no revenue because
    cleaning drops them. Digests are shuffled instead of full rows, once per file that contains them.
    """
    revenue = when(~col("productPrice").eqNullSafe(0), col("totalTransactionRevenue"))
    file_digests = materialize(
        records.groupBy(
            record_digest().alias("digest"), "delivered_at", "file_name"
        ).agg(count("*").alias("copies"), F.sum(revenue).alias("revenue"))
    )
    earliest_file = F.min(struct("delivered_at", "file_name")).alias("source")
    duplicates = (
        file_digests.groupBy("digest")
        .agg(earliest_file, count("*").alias("files"))
        .filter("files > 1")
    )
    is_resent = col("source.file_name") != col("file_name")
    by_file = lookup(file_digests, duplicates, ["digest"]).groupBy("file_name")
    report = by_file.agg(
        F.sum("copies").alias("records"),
        F.sum(when(is_resent, col("copies"))).alias("resent_records"),
        zeroifnull(F.sum(when(is_resent, col("revenue")))).alias("resent_revenue"),
        F.min(when(is_resent, col("source")))["file_name"].alias("first_source"),
    )
    return report.filter("resent_records > 0")
