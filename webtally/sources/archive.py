"""Unpack an archive table (`file_name`, `content`) into a folder of files."""

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, sha2, when

from webtally.operators.groups import lookup
from webtally.sources.files import Folder, arrow_location

# Other names could allow path traversal, or be treated by Spark as hidden or compressed files.
_SAFE_FILE_NAME = r"\A[A-Za-z0-9][A-Za-z0-9_.-]{0,200}\.csv\z"


def _unpacked_name() -> Column:
    name = col("file_name")
    return when(name.rlike(_SAFE_FILE_NAME), name).otherwise(
        concat(lit("~"), sha2(name, 256), lit(".csv"))
    )


def unpack_archive(archive: DataFrame, folder: str) -> None:
    """Write each row to a file from the executors. Task retries are idempotent."""
    target = Folder(archive.sparkSession, folder)
    target.create()
    uri = quote(target.path, safe=":/@")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = arrow_location(uri)
        for batch in batches:
            for name, content in zip(*batch.columns):
                with filesystem.open_output_stream(f"{root}/{name}") as file:
                    file.write(content.as_buffer())
            yield batch.select(["name"])

    files = archive.select(_unpacked_name().alias("name"), "content")
    files.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()


def with_archive_names(df: DataFrame, archive: DataFrame) -> DataFrame:
    """Restore the original `file_name` on rows whose file was renamed during unpacking."""
    name_mapping = archive.select(
        _unpacked_name().alias("file_name"), col("file_name").alias("archived")
    )
    name_mapping = name_mapping.filter("file_name <> archived")
    if name_mapping.isEmpty():
        return df
    restored = lookup(df, name_mapping, ["file_name"]).withColumn(
        "file_name", coalesce("archived", "file_name")
    )
    return restored.drop("archived")
