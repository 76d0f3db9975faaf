"""Rule-based quality filtering with weighted voting, using only built-in Spark functions.

Requiring every rule to pass would drop good documents over a single anomaly. Instead, each rule votes or abstains,
its accuracy is estimated from rule agreement across the corpus, and documents are filtered on the posterior
probability.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    log,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
)

from webtally.llm.documents import with_struct_fields
from webtally.llm.weak_labels import LabelModel, vote, vote_by_threshold
from webtally.runtime import materialize

_WORD = r"[^\x20\x09-\x0D]+"


def assess_quality(
    docs: DataFrame,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    with_text: bool = True,
) -> DataFrame:
    """Add the metrics from `measure`, the per-rule `votes`, `quality_probability`, `base_failed` and `kept`.

    A document fails outright if it has fewer than `min_words` words or more than `max_repeat_percent` of its words
    are in repeated windows. Otherwise it is kept if its probability is at least `min_probability`. The rows and their
    metrics are materialized once for both fitting and scoring; `with_text=False` drops the text from that copy and
    from the result.

    Null and empty texts have no words and fail; long texts are not truncated. Each row is scored individually
    regardless of id and counts once in the fit. Empty input returns an empty result. Other columns are preserved
    unless an output column has the same name.
    """
    metrics_df = measure(docs)
    votes_df = materialize(
        metrics_df if with_text else metrics_df.drop("text")
    ).withColumn("votes", rule_votes())
    model = LabelModel.fit(votes_df.select("votes.*"))
    n_words = col("n_words")
    failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    scored_df = votes_df.withColumns(
        {"quality_probability": model.posterior(col("votes")), "base_failed": failed}
    )
    return scored_df.withColumn(
        "kept", ~failed & (col("quality_probability") >= min_probability)
    )


def measure(docs: DataFrame) -> DataFrame:
    """Add the text metrics used by the rules, without a shuffle. Words are split on ASCII whitespace.

    `word_chars` counts code points in words, `n_dup_lines` counts non-blank lines that duplicate an earlier line, and
    `n_repeat_words` counts words in three-word windows that occur more than once in the text.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))

    def build_metrics(words: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(r"[#*$%&|<>]")),
            "n_dup_lines": _let(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": when(
                size(words) > 3, _count_words_in_repeated_windows(words)
            ).otherwise(0),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_punctuation": regexp_count(text, lit(r"\p{Punct}")),
            "n_stray_marks": regexp_count(text, lit(r"[\s\p{Punct}]\p{Punct}(?!\S)")),
            "n_sentence_ends": regexp_count(text, lit(r"[.!?。]")),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in metrics.items()]
        )

    return with_struct_fields(
        docs, _let(regexp_extract_all(text, lit(_WORD), 0), build_metrics)
    )


def rule_votes() -> Column:
    """Build a struct of votes from the `measure` columns. The rules overlap by design and are language-agnostic."""

    def ratio(numerator: str, denominator: str) -> Column:
        return try_divide(numerator, denominator)

    mean_word_length = ratio("word_chars", "n_words")
    lexical_diversity = try_divide(log("n_distinct_words"), log("n_words"))
    rules = {
        "symbols": vote_by_threshold(ratio("n_symbols", "n_words"), 0.02, 0.1),
        "punctuation": vote_by_threshold(
            ratio("n_punctuation", "word_chars"), 0.1, 0.22
        ),
        "stray_marks": vote_by_threshold(ratio("n_stray_marks", "n_words"), 0.05, 0.2),
        "capitals": vote_by_threshold(ratio("n_capitals", "word_chars"), 0.15, 0.4),
        "repeated_phrases": vote_by_threshold(
            ratio("n_repeat_words", "n_words"), 0.2, 0.5
        ),
        "repeated_lines": vote_by_threshold(ratio("n_dup_lines", "n_lines"), 0.1, 0.5),
        "sentence_length": vote_by_threshold(
            col("n_words") / (col("n_sentence_ends") + 1), 50, 150
        ),
        "word_length": vote(
            mean_word_length.between(3, 10), ~mean_word_length.between(2, 20)
        ),
        "word_variety": vote(lexical_diversity > 0.8, lexical_diversity < 0.65),
    }
    return struct(*[rule_vote.alias(name) for name, rule_vote in rules.items()])


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so it is evaluated once, however often `body` or its nested functions reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count words in repeated trigrams, sorting position-tagged trigrams so that duplicates are adjacent."""
    positions = sequence(lit(1), size(words) - 2)
    tagged_windows = transform(
        positions, lambda pos: concat_ws(" ", F.slice(words, pos, 3), pos)
    )

    def find_duplicates(sorted_entries: Column) -> Column:
        def filter_adjacent_matches(windows: Column) -> Column:
            return F.filter(
                sorted_entries,
                lambda _, i: windows[i].isin(get(windows, i - 1), get(windows, i + 1)),
            )

        return _let(
            transform(sorted_entries, lambda entry: substring_index(entry, " ", 3)),
            filter_adjacent_matches,
        )

    duplicates = _let(sort_array(tagged_windows), find_duplicates)
    starts = transform(
        duplicates, lambda entry: substring_index(entry, " ", -1).cast("int")
    )
    return size(
        array_distinct(
            flatten(transform(starts, lambda pos: array(pos, pos + 1, pos + 2)))
        )
    )
