"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string"

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "né",
    "su",
    "tra",
    "vü",
    "ben",
    "or",
    "pli",
    "da",
    "wen",
    "ix",
    "ho",
    "ruk",
    "ze",
)
_STOP_WORDS = ("the", "of", "and", "to", "in", "is", "that", "with")


def words(seed: int, n_words: int) -> list[str]:
    """Generate random words that are unlikely to form duplicate sequences of any length."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5))) for _ in range(n_words)
    ]


def generate_passage(seed: int, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences and paragraphs of random words mixed with stop words."""
    rng = random.Random(seed)
    parts = []
    is_sentence_start = True
    for _ in range(n_words):
        word = (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        separator = rng.choices([" ", ", ", ". ", ".\n"], [80, 8, 10, 2])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts).rstrip(" ,.\n") + "."


def generate_overlapping_documents(seed: int, n_docs: int) -> list[tuple[int, str]]:
    """Generate documents that mix unique text, slices of a few shared passages and repeating word patterns."""
    rng = random.Random(seed)
    shared_passages = [words(seed * 100 + i, 120) for i in range(4)]

    def generate_segment() -> list[str]:
        kind, start = rng.random(), rng.randrange(60)
        if kind < 0.5:
            return rng.choice(shared_passages)[start : start + rng.randrange(70)]
        if kind < 0.65:
            return words(rng.randrange(3), rng.randint(1, 3)) * rng.randrange(45)
        return words(rng.getrandbits(40), rng.randrange(50))

    def generate_document() -> str:
        doc_words = [
            word for _ in range(rng.randrange(5)) for word in generate_segment()
        ]
        return "".join(
            word + rng.choices([" ", "\n", " \t"], [60, 1, 1])[0] for word in doc_words
        )

    return list(
        zip(
            rng.sample(range(-n_docs, 5 * n_docs), n_docs),
            (generate_document() for _ in range(n_docs)),
        )
    )


# Edge cases: null, blank, no separators, NUL characters and non-ASCII separators.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r\x0b\x0c",
    "x",
    "é" * 3000,
    "\0" * 300,
    "a\xa0b\u2003c\x85d",
    "\U0001f600 " * 90,
)


def make_edge_case_documents(first_id: int) -> list[tuple[int, str | None]]:
    return list(enumerate(EDGE_CASE_TEXTS, first_id))


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    return create_df(spark, DOCUMENTS_SCHEMA, rows).repartition(num_partitions)


def generate_corrupted_text(seed: int, n_words: int) -> str:
    """Generate prose with one of four types of corruption, selected by the seed."""
    clean_words = generate_prose(seed, n_words).split()
    corrupted_variants = [
        [f"{word}{'#$*&'[i % 4] * 2}" for i, word in enumerate(clean_words)],
        [f"{word.upper()}!!!" for word in clean_words],
        [word for word in clean_words[: n_words // 6] for _ in range(6)],
        [f"{word} |" for word in clean_words],
    ]
    return " ".join(corrupted_variants[seed % 4])
