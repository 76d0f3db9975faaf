"""From raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents` and `benchmark`
tables. All stages except the last preserve their input columns, regardless of name. Every stage processes long texts
without truncation and returns an empty DataFrame for empty input. Nulls outside `text` and `doc_id` have no effect.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from webtally.llm.decontamination import drop_contaminated
from webtally.llm.jaccard_join import drop_near_duplicates
from webtally.llm.packing import pack_documents
from webtally.llm.quality_classifier import QualityClassifier
from webtally.llm.substring_dedup import remove_repeated_words
from webtally.llm.tokens import resolve_tokenizer_path
from webtally.runtime import (
    Workspace,
    build_session,
    materialize,
    shuffle_cleanup,
    repartition_if_small,
)
from webtally.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the weak-label classifier on these documents and drop those it rejects.

    Null and blank texts are dropped. Each row is scored only on its full text, so duplicates and null ids may remain.
    """
    docs = repartition_if_small(docs)
    return QualityClassifier.fit(docs).accepted(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster connected by Jaccard similarity >= 0.8 on five-word shingles.

    Duplicate rows are kept once, null ids sort last, and texts with no words never match another document.
    """
    return drop_near_duplicates(
        repartition_if_small(docs), shingle_words=5, min_percent=80
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 35-word sequence that occurs more than once, and drop documents that lose all their words.

    `n_chars` is recomputed when the text changes. Rows with nothing removed pass through unchanged, including
    duplicates and rows with no words.
    """
    deduped_df = remove_repeated_words(
        repartition_if_small(docs).select(struct("*").alias("row"), "doc_id", "text"),
        min_words=35,
    )
    updated_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    row = when(col("n_removed") > 0, updated_row).otherwise(col("row"))
    return (
        deduped_df.filter("n_removed = 0 OR n_removed < n_words")
        .select(row.alias("row"))
        .select("row.*")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the words overlap benchmark passages.

    Null texts and texts with no words are kept. Rows are evaluated independently, so duplicates and null ids get no
    special handling.
    """
    return drop_contaminated(
        repartition_if_small(docs), read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1024-token sequences and return the document segments with their ids.

    A null or empty text yields only the end token. Duplicate rows and rows with null ids are packed like any others.
    """
    return pack_documents(
        docs,
        resolve_tokenizer_path("byte_bpe_50k.json"),
        end_id=0,
        sequence_length=1024,
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to the shared directory as Parquet and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    with Workspace(spark, "pipeline") as workspace, shuffle_cleanup(spark):
        for _, stage in filter_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
