"""Corpus queries taking `(spark, data_dir)`. Each runs one operator over full tables and summarises its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    get,
    regexp_replace,
    sha2,
    size,
    trim,
)

from webtally.llm.decontamination import find_contamination
from webtally.llm.jaccard_join import similarity_components
from webtally.llm.licences import scan_licences
from webtally.llm.packing import pack_documents
from webtally.llm.quality_classifier import QualityClassifier
from webtally.llm.quality_rules import assess_quality
from webtally.llm.substring_dedup import remove_repeated_words
from webtally.llm.suffix_dedup import remove_repeated_bytes
from webtally.llm.token_files import TokenFiles
from webtally.llm.tokens import resolve_tokenizer_path
from webtally.llm.toxicity import fit_toxicity, score_toxicity
from webtally.runtime import create_scratch_folder, repartition_if_small
from webtally.sources.tables import read_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read document ids and texts, repartitioning if needed to use all cores."""
    return repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus and summarise the result per document."""
    return remove_repeated_bytes(read_documents(spark, data_dir), min_bytes=100).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word sequences that occur more than once in the corpus and summarise the result per document."""
    normalised_text = trim(
        regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_words(read_documents(spark, data_dir), min_words=35).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 1024-token sequences and return the sequence and offset of each document chunk."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path("byte_bpe_50k.json"),
        end_id=0,
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def huffman_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Huffman-coded token files, then read them back and summarise each document."""
    files = TokenFiles(spark, create_scratch_folder(spark, "token-files"))
    files.write(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path("word_bpe_49k.json"),
        end_id=2,
    )
    return files.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarise the matching benchmark items."""
    contamination_df = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return similarity_components(
        read_documents(spark, data_dir), shingle_words=3, min_percent=90
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licences in each document and return the best match, the strictest terms and all matches."""
    best_match = get("licences", 0)
    return scan_licences(read_documents(spark, data_dir)).select(
        "doc_id",
        best_match["licence"].alias("licence"),
        best_match["dice"].alias("dice"),
        "terms",
        "licences",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a weakly supervised classifier trained on the same corpus."""
    docs = read_documents(spark, data_dir)
    scored_df = QualityClassifier.fit(docs).score(docs)
    return scored_df.select(
        "doc_id", col("quality").alias("score"), (col("quality") >= 0.5).alias("kept")
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics and whether it passes the weighted quality rules."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored_df = assess_quality(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        with_text=False,
    )
    return scored_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "quality_probability"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels of 80% of the ids, holding out the rest, and score every document."""
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
