"""Flag low-quality documents with interpretable rules on text statistics, using Spark built-ins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.decision_list import DecisionList, learn_decision_list
from starloom.llm.frames import (
    let,
    evaluate_once,
    restore_input_columns,
    add_working_columns,
)
from starloom.llm.text import WORD_PATTERN, coalesce_to_empty, words

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOL_PATTERN = "[#*$%&|<>]"

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Features available to rules. Each is a ratio of two counts, to normalize for document length.
FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "sentence_ends_per_word": ("n_sentence_ends", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
}


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    min_precision: float = 0.9,
) -> DecisionList:
    """Learn a decision list over `FEATURES` that identifies documents labelled `quality` 0.

    Samples at most `max_labelled` labelled documents by `doc_id` hash and collects their features
    to the driver. Documents that fail the base rules are excluded from training. Null labels and
    ids are ignored, and a document with conflicting labels counts as bad. The list is empty unless
    there are both good and bad examples.
    """
    sample_hash = F.xxhash64("doc_id")
    sampled_labels_df = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("quality") == 0).alias("bad"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(sample_hash)
        .limit(max_labelled)
    )
    labelled_df = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    examples = (
        _with_quality_metrics(labelled_df)
        .select(sample_hash.alias("draw"), "base_failed", "bad", *FEATURES)
        .orderBy("draw", *FEATURES)
        .take(max_labelled)
    )
    examples = [row for row in examples if not row.base_failed]
    features = {
        name: np.array([row[name] for row in examples], float) for name in FEATURES
    }
    is_bad = np.array([row.bad for row in examples], bool)
    return learn_decision_list(features, is_bad, min_precision)


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Compute statistics for each `text` and apply the base rules, then `rules`, without a shuffle.

    Adds or replaces these columns:

    - `n_words`, `word_chars` (code points in those words) and `n_symbols`;
    - `n_dup_lines`: lines that contain a word and duplicate an earlier line;
    - `n_repeat_words`: words covered by 8-grams that occur more than once in the text;
    - `base_failed`: fewer than 20 words, or more than 30% of them repeated;
    - `rule`: the first of `rules` to reject a document that passed the base rules, else null;
    - `kept`: whether the document passed both sets of rules.

    Null text is treated as empty: its counts are 0 and it fails the base rules. Long texts are
    processed in full, in O(n log n) time. Each row is evaluated independently, regardless of
    duplicates or other columns. Empty input returns no rows.
    """
    evaluated_df = (
        _with_quality_metrics(add_working_columns(docs, text="text"))
        .withColumn("rule", F.when(~F.col("base_failed"), rules.first_match()))
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )
    return restore_input_columns(
        evaluated_df, *STATISTICS, "base_failed", "rule", "kept"
    )


def _with_quality_metrics(df: DataFrame) -> DataFrame:
    """Add all counts, features and `base_failed`. The optimizer prunes unused columns."""
    text = coalesce_to_empty("text")

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def equals_previous_word(word: Column, index: Column) -> Column:
        return word == F.get("words", index - 1)

    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": count_matches(SYMBOL_PATTERN),
        "n_sentence_ends": count_matches("[.!?]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_digits": count_matches("[0-9]"),
        "n_doubled_words": F.size(F.filter("words", equals_previous_word)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
    }
    ratios = {
        name: F.col(numerator) / F.greatest(denominator, F.lit(1))
        for name, (numerator, denominator) in FEATURES.items()
    }
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (
        df.withColumn("words", evaluate_once(words(text)))
        .withColumn(
            "lines",
            evaluate_once(
                F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
            ),
        )
        .withColumn(
            "n_repeat_words",
            evaluate_once(_count_repeated_words(F.col("words")).cast("long")),
        )
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .withColumns(
            {**ratios, "base_failed": (F.col("n_words") < MIN_WORDS) | too_repetitive}
        )
    )


def _count_repeated_words(word_array: Column) -> Column:
    """Count the words covered by duplicate n-grams of `REPEAT_WINDOW` words.

    As a fast path, most texts are ruled out because their n-gram hashes are all distinct. For the
    rest, the n-grams themselves are sorted so that duplicates are adjacent.
    """
    num_ngrams = F.size(word_array) - (REPEAT_WINDOW - 1)
    starts = F.sequence(F.lit(0), num_ngrams - 1)

    def build_ngram(start: Column) -> Column:
        ngram = F.concat_ws(
            " ", *(word_array[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return F.struct(ngram.alias("window"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram, next_ngram = (
                F.get(sorted_ngrams, index + offset)["window"] for offset in (-1, 1)
            )
            return (ngram["window"] == prev_ngram) | (ngram["window"] == next_ngram)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return F.least(
                start - F.get(duplicate_starts, index - 1), F.lit(REPEAT_WINDOW)
            )

        return F.aggregate(
            F.transform(duplicate_starts, count_newly_covered),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    hashes = F.slice(_window_hashes(word_array, REPEAT_WINDOW), 1, num_ngrams)
    return (
        F.when(num_ngrams < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == num_ngrams, 0)
        .otherwise(
            let(
                let(
                    F.sort_array(F.transform(starts, build_ngram)),
                    find_duplicate_starts,
                ),
                count_covered_words,
            )
        )
    )


def _window_hashes(word_array: Column, width: int) -> Column:
    """Hash the window of `width` words starting at each position.

    Hashes of half windows are combined recursively, so `width` must be a power of 2.
    """
    if width == 1:
        return F.transform(word_array, lambda word: F.xxhash64(word))
    half_width = width // 2

    def combine_halves(half_hashes: Column) -> Column:
        right_hashes = F.slice(half_hashes, half_width + 1, F.size(half_hashes))
        return F.zip_with(
            half_hashes,
            right_hashes,
            lambda a, b: F.shiftleft(a, half_width).bitwiseXOR(b),
        )

    return let(_window_hashes(word_array, half_width), combine_halves)
