"""Map free-text colour names to base colour families.

The standard reports use a name's first word as its main tone, so 'Dark Teal' maps to DARK and
'Blck' becomes a separate tone. This module instead matches each token against a vocabulary.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import first_matching_label
from starloom.functions.money import sales_measures, rollup_measures
from starloom.operators.frames import create_local_dataframe
from starloom.operators.joins import join_lookup_tables
from starloom.scratch import materialize
from starloom.star import Star

MULTICOLOUR, UNKNOWN = "Multicolour", "Unknown"

# Fashion colour terms by family, in lower case and without accents.
FAMILIES = {
    "Black": "black ebony jet onyx negro noir",
    "White": "white chalk ivory snow pearl blanco blanc",
    "Grey": "grey gray slate charcoal ash silver graphite smoke gris plata",
    "Beige": "beige sand ecru cream oatmeal taupe nude stone arena crema",
    "Brown": "brown cocoa chocolate coffee mocha camel tan chestnut bronze cafe marron",
    "Red": "red brick crimson scarlet burgundy wine cherry maroon ruby rojo rouge",
    "Pink": "pink rose blush fuchsia magenta salmon rosa",
    "Orange": "orange coral peach apricot rust amber copper terracotta naranja",
    "Yellow": "yellow mustard lemon gold ochre saffron amarillo jaune",
    "Green": "green olive mint moss sage emerald lime khaki jade verde vert",
    "Turquoise": "turquoise teal aqua cyan petrol turquesa",
    "Blue": "blue navy ink indigo cobalt denim azure sky azul anil bleu",
    "Purple": "purple plum lilac lavender violet mauve aubergine morado lila",
    MULTICOLOUR: "mixed multi multicolour multicolor assorted rainbow",
}
# Modifiers that describe a shade rather than a colour.
SHADE_KEYWORDS = {
    "Light": "light pale pastel soft claro",
    "Dark": "dark deep oscuro",
    "Bright": "bright neon vivid",
}
# Valid fashion words that are one edit away from a colour term and must not be corrected.
TYPO_EXCLUSIONS = (
    "back blank block brush bold cold gown line mink moose plus sale silk snob stole"
)

_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)
_COLOUR_SEPARATOR_PATTERN = r"[/&+,]|\band\b"
_MIN_TYPO_LENGTH = 3
# Above this article count, a word is a typo only if the correct term is at least twice as common.
_RARE_WORD_ARTICLE_THRESHOLD = 3


def assign_colour_families(
    articles: DataFrame,
    families: Mapping[str, str] = FAMILIES,
    shades: Mapping[str, str] = SHADE_KEYWORDS,
) -> DataFrame:
    """Return one row per article with its `colour_family`, `shade` and `match` type.

    The last colour term in a name takes precedence, as in 'Ink Blue' or 'Blue-grey'. A fuzzy match
    (edit distance 1) is used only if the word is rare in the catalogue and the name has no exact
    match. Names that list several families, like 'Black/White', are multicoloured. Each distinct
    name is parsed once.
    """
    article_colours = articles.select(
        "article_sk", "article_id_nk", F.col("colour_group_name").alias("colour")
    )
    vocabulary = [
        (kind, label, term)
        for kind, keywords_by_label in (("family", families), ("shade", shades))
        for label, keywords in keywords_by_label.items()
        for term in keywords.split()
    ]
    terms = create_local_dataframe(
        articles.sparkSession, vocabulary, "kind string, label string, term string"
    )
    tokens = materialize(
        _tokenize_names(article_colours.groupBy("colour").count()), "words"
    )
    max_term_length = max(len(term) for *_, term in vocabulary)
    colour_lookup = _resolve_family_and_shade(
        join_lookup_tables(
            tokens, {"word": _fuzzy_match_terms(tokens, terms, max_term_length)}
        )
    )
    match_type = first_matching_label(
        {"exact": F.col("slips") == 0, "corrected": F.col("slips") > 0}, "none"
    )
    return join_lookup_tables(
        article_colours, {"colour": materialize(colour_lookup, "colours")}, how="left"
    ).select(
        *article_colours.columns,
        F.coalesce("family", F.lit(UNKNOWN)).alias("colour_family"),
        "shade",
        match_type.alias("match"),
    )


def revenue_by_family(star: Star) -> DataFrame:
    """Aggregate articles sold, sales count and revenue by colour family and shade."""
    return (
        star.facts.groupBy("article_sk")
        .agg(*sales_measures())
        .join(assign_colour_families(star.articles), "article_sk")
        .groupBy("colour_family", "shade")
        .agg(F.count("*").alias("n_articles"), *rollup_measures())
    )


def _tokenize_names(colour_names: DataFrame) -> DataFrame:
    """Explode each name into words, with their `part` index and `position` within that part."""
    normalized = F.regexp_replace(
        F.translate(F.lower("colour"), _ACCENTED, _UNACCENTED), r"\p{M}", ""
    )
    tokens = F.regexp_extract_all("text", F.lit(r"\p{L}+"), 0)
    return (
        colour_names.select(
            "*",
            F.posexplode(F.split(normalized, _COLOUR_SEPARATOR_PATTERN)).alias(
                "part", "text"
            ),
        )
        .select("*", F.posexplode(tokens).alias("position", "word"))
        .drop("text")
    )


def _fuzzy_match_terms(
    tokens: DataFrame, terms: DataFrame, max_term_length: int
) -> DataFrame:
    """Return each `word` within one edit of a term, with the best match's `kind` and `label`.

    An edit is a deletion, insertion, substitution or adjacent transposition. In every case, word
    and term are equal after deleting at most one letter from each, so these deletion variants
    serve as the join key (symmetric delete matching).
    """
    word_counts = (
        tokens.filter(F.length("word") <= max_term_length + 1)
        .groupBy("word")
        .agg(F.sum("count").alias("word_uses"))
    )
    term_counts = terms.join(word_counts.toDF("term", "term_uses"), "term", "left")
    word_pos = F.col("word_gap")
    term_pos = F.col("term_gap")
    same_letter = F.substr("word", word_pos, F.lit(1)) == F.substr(
        "term", term_pos, F.lit(1)
    )
    is_transposition = (F.abs(word_pos - term_pos) == 1) & same_letter
    is_typo = (
        ((F.least(word_pos, term_pos) == 0) | (word_pos == term_pos) | is_transposition)
        & (F.length("word") >= _MIN_TYPO_LENGTH)
        & (
            F.col("word_uses")
            <= F.greatest(F.col("term_uses") / 2, F.lit(_RARE_WORD_ARTICLE_THRESHOLD))
        )
        & ~F.col("word").isin(TYPO_EXCLUSIONS.split())
    )
    # Break edit distance ties by term frequency, then by longest term: most typos omit a letter.
    match_priority = F.struct(
        "slips", -F.coalesce("term_uses", F.lit(0)), -F.length("term"), "term"
    )
    best_matches = (
        _with_deletion_variants(word_counts, "word")
        .join(_with_deletion_variants(term_counts, "term"), "remains")
        .withColumn("slips", (F.col("word") != F.col("term")).cast("int"))
        .filter((F.col("slips") == 0) | is_typo)
        .groupBy("word")
        .agg(F.min_by(F.struct("kind", "label", "slips"), match_priority).alias("term"))
    )
    return materialize(best_matches.select("word", "term.*"), "terms")


def _with_deletion_variants(df: DataFrame, text_col: str) -> DataFrame:
    """Explode `text_col` into its single-character deletion variants, stored in `remains`.

    `<text_col>_gap` is the 1-based position of the deleted character, or 0 for the original text.
    """
    deleted_pos = F.col(f"{text_col}_gap")
    return df.withColumn(
        f"{text_col}_gap", F.explode(F.sequence(F.lit(0), F.length(text_col)))
    ).withColumn(
        "remains",
        F.concat(
            F.left(text_col, deleted_pos - 1), F.substr(text_col, deleted_pos + 1)
        ),
    )


def _resolve_family_and_shade(matched_tokens: DataFrame) -> DataFrame:
    """Return each name's `family` and `shade`, with the family's edit distance in `slips`."""

    def select_best_match(kind: str) -> Column:
        precedence = F.when(
            F.col("kind") == kind, F.struct("slips", -F.col("position"))
        )
        return F.min_by(F.struct("label", "slips"), precedence).alias(kind)

    min_family = F.min("family.label")
    max_family = F.max("family.label")
    part_with_shade = F.when(F.col("shade").isNotNull(), F.col("part"))
    return (
        matched_tokens.groupBy("colour", "part")
        .agg(select_best_match("family"), select_best_match("shade"))
        .groupBy("colour")
        .agg(
            F.when(min_family != max_family, MULTICOLOUR)
            .otherwise(min_family)
            .alias("family"),
            F.min_by("shade.label", part_with_shade).alias("shade"),
            F.max("family.slips").alias("slips"),
        )
    )
