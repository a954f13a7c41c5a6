"""Detect each file's license from its text, falling back to the nearest license file up the tree.

Passages that mention licensing are matched to templates by the cosine similarity of sparse TF-IDF
vectors, computed as a join on terms. IDF weights come only from the templates, so a file's result
does not depend on which other files are scanned with it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.columns import nested_literal
from starloom.llm.frames import let, restore_input_columns, add_working_columns
from starloom.llm.license_templates import TEMPLATES
from starloom.operators.joins import broadcast_if_tiny, join_lookup_tables
from starloom.scratch import materialize

UNKNOWN_LICENSE = "LicenseRef-Unknown"
PROPRIETARY_LICENSE = "LicenseRef-Proprietary"

LICENSE_FILE_PATTERN = r"(?i)^(licen[cs]e|copying|unlicense)([-_][\w-]*(\.\d+)*|\.lesser)?(\.(txt|md|rst))?$"
# Lowercase substrings that mark a passage as a candidate for template matching.
LICENSE_KEYWORDS = (
    *(
        "licens",
        "licenc",
        "copyright",
        "rights",
        "permission",
        "redistribut",
        "warrant",
        "damage",
    ),
    *(
        "public domain",
        "creative commons",
        "cc by",
        "cc-by",
        "cc0",
        "gpl",
        "mpl 2",
        "mpl-2",
    ),
)
# Words that often surround a license name but do not help identify the license.
STOP_WORDS = (
    *(
        "a",
        "an",
        "available",
        "code",
        "distributed",
        "file",
        "identifier",
        "is",
        "library",
    ),
    *(
        "licensed",
        "of",
        "program",
        "project",
        "released",
        "spdx",
        "terms",
        "the",
        "this",
        "under",
    ),
    *("v", "version", "work"),
)
_SENTENCE_END_PATTERN = r"(?<=[.!?])\s(?![0-9])|\n[^\p{L}\p{N}\n]*+\n"


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_cosine: float = 0.7,
) -> DataFrame:
    """Annotate each row of `files` (path, text) with its license and drop the `text` column.

    A license header may appear anywhere in a text of any length. The candidate passages are the
    lines and sentences containing any of `LICENSE_KEYWORDS`, the span from the first such line to
    the last, and the full text of a license file. Among a file's matches that reach `min_cosine`,
    the one covering the most template text is selected, and a bare "All rights reserved" ranks
    below any license. A file without a match inherits from the nearest enclosing directory with a
    license file. An unrecognized license file propagates `UNKNOWN_LICENSE`.

    Adds or replaces these columns: `license`; `origin` ('header', 'license_file' or 'inherited');
    `license_path`, the file that declares the license; the `cosine` similarity; and the matched
    `notice`, which is null for inherited licenses. All are null if no license applies.

    Null text is treated as empty. A file with a null path inherits nothing. Duplicate rows are
    preserved. Ties are broken by license name, then path, in ascending order. Empty input gives an
    empty result.
    """
    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    is_license_file = (
        F.try_element_at(path_parts, F.lit(-1))
        .rlike(LICENSE_FILE_PATTERN)
        .eqNullSafe(True)
    )
    parsed_files = add_working_columns(
        files,
        without="text",
        file=F.monotonically_increasing_id(),
        path="path",
        directory=F.array_join(
            F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))), "/"
        ),
        is_license_file=is_license_file,
        passages=_extract_passages(F.col("text"), is_license_file),
    )
    parsed_files = materialize(parsed_files, "files")

    declared = materialize(
        _detect_declared_licenses(parsed_files, templates, min_cosine), "stated"
    )
    with_inherited = join_lookup_tables(
        parsed_files,
        {"directory": _resolve_inherited_licenses(parsed_files, declared)},
        "left",
    )
    with_licenses = join_lookup_tables(
        with_inherited, {"file": declared.select("file", "own")}, "left"
    )
    effective_license = F.coalesce("own", "inherited")
    result_cols = {
        name: effective_license[name] for name in declared.schema["own"].dataType.names
    }
    return restore_input_columns(with_licenses.withColumns(result_cols), *result_cols)


def _extract_passages(text: Column, is_license_file: Column) -> Column:
    def has_keyword(passage: Column) -> Column:
        keywords = F.array(*map(F.lit, LICENSE_KEYWORDS))
        return let(
            F.lower(passage),
            lambda lower: F.exists(keywords, lambda keyword: lower.contains(keyword)),
        )

    def extract_keyword_span(lines: Column) -> Column:
        match_indices = F.transform(
            lines, lambda line, index: F.when(has_keyword(line), index)
        )

        def join_lines(indices: Column) -> Column:
            first = F.array_min(indices)
            last = F.array_max(indices)
            return F.array_join(F.slice(lines, first + 1, last - first + 1), "\n")

        return let(match_indices, join_lines)

    lines = F.split(text, "\n")
    short_passages = F.filter(
        F.concat(lines, F.split(text, _SENTENCE_END_PATTERN)), has_keyword
    )
    long_passages = F.array(
        let(lines, extract_keyword_span), F.when(is_license_file, text)
    )
    return F.when(
        has_keyword(text),
        F.array_distinct(F.array_compact(F.concat(short_passages, long_passages))),
    )


def _detect_declared_licenses(
    parsed_files: DataFrame, templates: Mapping[str, Sequence[str]], min_cosine: float
) -> DataFrame:
    """Return the declared license (`own`) of each license file and each file with a match."""
    passages = parsed_files.select(
        "file", F.explode("passages").alias("notice")
    ).withColumn("passage", F.xxhash64("notice"))
    distinct_passages = passages.select(
        "passage", F.col("notice").alias("text")
    ).distinct()
    matches = _match_templates(distinct_passages, templates).filter(
        F.col("cosine") >= min_cosine
    )
    sort_key = F.when(F.col("license") == PROPRIETARY_LICENSE, 0.0).otherwise(
        -F.col("covered")
    )
    best_matches = (
        join_lookup_tables(passages, {"passage": materialize(matches, "matches")})
        .groupBy("file")
        .agg(
            F.min(
                F.struct(sort_key.alias("weakness"), "license", "cosine", "notice")
            ).alias("m")
        )
    )
    declared_license = F.struct(
        F.coalesce("m.license", F.lit(UNKNOWN_LICENSE)).alias("license"),
        F.when(F.col("is_license_file"), "license_file")
        .otherwise("header")
        .alias("origin"),
        F.col("path").alias("license_path"),
        "m.cosine",
        "m.notice",
    )
    return (
        parsed_files.filter(F.col("is_license_file") | F.col("passages").isNotNull())
        .join(best_matches, "file", "left")
        .filter(F.col("is_license_file") | F.col("m").isNotNull())
        .select(
            "file",
            "directory",
            "is_license_file",
            "m.weakness",
            declared_license.alias("own"),
        )
    )


def _match_templates(
    passages: DataFrame, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the `license`, `cosine` and `covered` weight of each passage's nearest template."""
    vocabulary, unseen_idf = _build_vocabulary(passages.sparkSession, templates)
    term_weights = (
        _compute_term_frequencies(passages, "passage")
        .join(broadcast_if_tiny(vocabulary), "term", "left")
        .withColumn("weight", F.col("tf") * F.coalesce("idf", unseen_idf))
    )
    norms = term_weights.groupBy("passage").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("own_norm")
    )
    similarities = (
        term_weights.select("passage", "weight", F.inline("postings"))
        .groupBy("passage", "license", "wording", "norm")
        .agg(F.sum(F.col("weight") * F.col("unit_weight")).alias("product"))
        .join(norms, "passage")
        # Round so that floating-point summation order does not affect tie-breaking.
        .withColumn("cosine", F.round(F.col("product") / F.col("own_norm"), 9))
    )
    covered_weight = F.round(F.col("cosine") * F.col("norm"), 6).alias("covered")
    nearest = F.min(
        F.struct(-F.col("cosine"), "license", "cosine", covered_weight)
    ).alias("nearest")
    return (
        similarities.groupBy("passage")
        .agg(nearest)
        .select("passage", "nearest.license", "nearest.cosine", "nearest.covered")
    )


def _build_vocabulary(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> tuple[DataFrame, Column]:
    """Return the template terms with their `idf` and `postings`, and the IDF for unseen terms."""

    def compute_idf(doc_freq: Column) -> Column:
        return F.log((sum(map(len, templates.values())) + 1) / (doc_freq + 0.5))

    template_texts = (
        spark.range(1, numPartitions=1)
        .select(
            F.explode(nested_literal(dict(templates), "map<string, array<string>>"))
        )
        .select(
            F.col("key").alias("license"),
            F.posexplode("value").alias("wording", "text"),
        )
    )
    weight = F.col("tf") * F.col("idf")
    posting = F.struct(
        "license", "wording", "norm", (weight / F.col("norm")).alias("unit_weight")
    )
    vocabulary = (
        _compute_term_frequencies(template_texts, "license", "wording")
        .withColumn("idf", compute_idf(F.count("*").over(Window.partitionBy("term"))))
        .withColumn(
            "norm",
            F.sqrt(F.sum(weight**2).over(Window.partitionBy("license", "wording"))),
        )
        .groupBy("term", "idf")
        .agg(F.collect_list(posting).alias("postings"))
    )
    return materialize(vocabulary, "vocabulary"), compute_idf(F.lit(0))


def _compute_term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute each text's log-scaled term frequencies (`tf`), normalizing versions (2.0 to 2)."""
    normalized_spelling = F.replace(F.lower("text"), F.lit("licenc"), F.lit("licens"))
    normalized_text = F.regexp_replace(normalized_spelling, r"(?<=[0-9])\.0\b", "")
    terms = F.regexp_extract_all(
        normalized_text, F.lit(r"cc0|\p{L}+|[0-9]+(?:\.[0-9]+)?"), 0
    )
    return (
        texts.select(*keys, F.explode(terms).alias("term"))
        .filter(~F.col("term").isin(*STOP_WORDS))
        .groupBy(*keys, "term")
        .agg((1 + F.log(F.count("*"))).alias("tf"))
    )


def _resolve_inherited_licenses(
    parsed_files: DataFrame, declared: DataFrame
) -> DataFrame:
    """Return the `inherited` license of each directory with a license file in or above it."""
    inherited_license = (
        F.col("own")
        .withField("origin", F.lit("inherited"))
        .withField("notice", F.lit(None).cast("string"))
    )
    sort_key = F.struct(
        F.coalesce("weakness", F.lit(1.0)), "own.license", "own.license_path"
    )
    directory_licenses = (
        declared.filter("is_license_file")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.min_by(inherited_license, sort_key).alias("inherited"))
    )
    path_parts = F.array_remove(F.split("directory", "/"), "")
    ancestors = (
        parsed_files.select("directory")
        .distinct()
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.array_size(path_parts))))
        .withColumn(
            "ancestor", F.array_join(F.slice(path_parts, 1, F.col("depth")), "/")
        )
    )
    nearest_licenses = (
        join_lookup_tables(ancestors, {"ancestor": directory_licenses})
        .groupBy("directory")
        .agg(F.max_by("inherited", "depth").alias("inherited"))
    )
    return materialize(nearest_licenses, "inherited")
