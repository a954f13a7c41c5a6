"""Block URLs by explicit rules, and by path templates whose labelled pages are mostly bad.

Each host's paths form a tree that is generalized top-down, one level at a time across all hosts.
In a template such as `shop.example/*/tag/#`:

- `#` matches a number;
- `*` matches any segment without its own branch: rare segments, which are treated as variables,
  and those whose bad rate does not differ significantly from the branch with the most labels;
- `~name` matches `name` and branches with a similar bad rate, when the rare segments' rate differs.

Merged branches pool their labels at all deeper levels.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import first_matching_label
from starloom.llm.frames import restore_input_columns, add_working_columns
from starloom.llm.text import ascii_lower, coalesce_to_empty
from starloom.operators.joins import join_lookup_tables
from starloom.scratch import materialize

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for building and scoring path templates.

    A segment is a variable if it appears in fewer than `min_paths` distinct paths, or if it is
    unlabelled and one of more than `max_fan_out` siblings. Branches merge when their bad rates are
    within `merge_z` standard errors. The last of the `levels` treats the rest of the path as one
    segment. A template's bad rate is smoothed with `prior_labels` pseudo-counts at its host's
    rate, which is in turn smoothed towards the corpus rate. A template is rejected when its
    smoothed rate is at least `reject_from`.
    """

    min_paths: int = 5
    max_fan_out: int = 20
    merge_z: float = 2.0
    levels: int = 6
    prior_labels: float = 4.0
    reject_from: float = 0.8

    def __post_init__(self) -> None:
        if self.levels < 1 or self.prior_labels <= 0:
            raise ValueError(f"Templates need a level and a positive prior: {self}.")


def classify_urls(
    pages: DataFrame,
    is_bad: str | Column = "bad",
    rules: Mapping[str, str] | None = None,
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Allow or block each page's `url`. `is_bad` is the label column, null for unlabelled pages.

    `rules` maps a host and path prefix, such as 'example.org/es/', to 'allow' or 'block'. Rules
    also match subdomains, and the longest matching rule overrides the template. Pass URLs without
    page contents, since every column of `pages` may be shuffled.

    Adds or replaces these columns: `host`, `path`, `template`, `bad_share` (the template's
    smoothed bad rate), `rule` (the matching rule, or null) and `verdict`.

    A null URL, or one without '://', has an empty host and path. Duplicate rows count as separate
    labels but as one path. A template with no labels is never rejected. Ties between matching
    rules of equal length go to the longer host. Empty input returns no rows.
    """
    rules = rules or {}
    if any(
        "/" not in rule or verdict not in ("allow", "block")
        for rule, verdict in rules.items()
    ):
        raise ValueError("Rules map 'host/path' to 'allow' or 'block'.")
    host, path = (
        F.regexp_extract(coalesce_to_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_df = add_working_columns(
        pages, host=ascii_lower(host), path=path, bad=is_bad
    )
    parsed_df = materialize(
        parsed_df.withColumn("address", F.concat("host", "path")), "urls"
    )

    paths_df = _with_templates(parsed_df, settings)
    scored_df = join_lookup_tables(
        paths_df, {"template": _score_templates(paths_df, settings)}
    )
    verdicts_df = materialize(
        scored_df.select("address", "template", "bad_share", "rejected"), "paths"
    )

    block_rules = [rule for rule, verdict in rules.items() if verdict == "block"]
    is_blocked = F.when(F.col("rule").isNull(), F.col("rejected")).otherwise(
        F.col("rule").isin(block_rules)
    )
    classified_df = (
        join_lookup_tables(parsed_df, {"address": verdicts_df})
        .withColumn("rule", _longest_matching_rule(list(rules)))
        .withColumn("verdict", F.when(is_blocked, "block").otherwise("allow"))
    )
    return restore_input_columns(
        classified_df, "host", "path", "template", "bad_share", "rule", "verdict"
    )


def _longest_matching_rule(rules: list[str]) -> Column:
    def matches_rule(rule: str) -> Column:
        host, _, path = rule.partition("/")
        host_matches = F.concat(F.lit("."), "host").endswith(
            ascii_lower(F.lit(f".{host}"))
        )
        return host_matches & F.col("path").startswith(f"/{path}")

    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule), rule.index("/")), reverse=True
    )
    return first_matching_label(
        {rule: matches_rule(rule) for rule in sorted_rules}
    ).cast("string")


def _with_templates(parsed_df: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return each distinct address with its `template` and its `labelled` and `bad` page counts."""
    normalized_path = F.btrim(F.regexp_replace("path", "[0-9]+", "#"), F.lit("/"))
    counts_df = parsed_df.groupBy("address", "host", "path").agg(
        F.count("bad").alias("labelled"), F.count_if("bad").alias("bad")
    )
    segments = F.array_remove(F.split(normalized_path, "/+", settings.levels), "")
    initial_df = counts_df.withColumns(
        {"segments": segments, "template": F.col("host")}
    )
    paths_df = materialize(initial_df.drop("path"), "paths")
    for level in range(paths_df.agg(F.max(F.size("segments"))).first()[0] or 0):
        paths_df = materialize(_extend_templates(paths_df, level, settings), "paths")
    return paths_df


def _extend_templates(
    paths_df: DataFrame, level: int, settings: TemplateSettings
) -> DataFrame:
    """Append the generalized segment at `level` to the template of each path that has one."""
    segment = F.get("segments", level)

    def append_segment(name: Column) -> Column:
        return F.concat("template", F.lit("/"), name)

    frequent_segment = F.when(F.col("paths") >= settings.min_paths, F.col("segment"))
    branches_df = materialize(
        paths_df.filter(segment.isNotNull())
        .groupBy("template", segment.alias("segment"))
        .agg(F.count("*").alias("paths"), *_label_sums())
        .groupBy("template", frequent_segment.otherwise("*").alias("segment"))
        .agg(*_label_sums()),
        "branches",
    )

    branch = F.struct("labelled", "segment", "bad")
    siblings_df = branches_df.groupBy("template").agg(
        F.count("*").alias("branches"),
        F.max(branch).alias("main"),
        F.max(F.when(F.col("segment") == "*", branch)).alias("rare"),
    )
    main, rare = F.col("main"), F.col("rare")
    name = (
        F.when(
            (F.col("labelled") == 0) & (F.col("branches") > settings.max_fan_out), "*"
        )
        .when(
            (F.col("branches") == 1) | ~_has_similar_bad_rate(branch, main, settings),
            F.col("segment"),
        )
        .when(rare.isNull() | _has_similar_bad_rate(rare, main, settings), "*")
        .otherwise(F.concat(F.lit("~"), main["segment"]))
    )
    names_df = join_lookup_tables(branches_df, {"template": siblings_df}).select(
        append_segment(F.col("segment")).alias("branch"), name.alias("name")
    )

    keyed_df = paths_df.withColumn("branch", append_segment(segment))
    joined_df = join_lookup_tables(
        keyed_df, {"branch": materialize(names_df, "branches")}, "left"
    )
    next_template = F.when(
        segment.isNotNull(), append_segment(F.coalesce("name", F.lit("*")))
    )
    return joined_df.withColumn(
        "template", F.coalesce(next_template, "template")
    ).select(*paths_df.columns)


def _has_similar_bad_rate(
    left: Column, right: Column, settings: TemplateSettings
) -> Column:
    """Compare bad rates with a two-proportion z-test. False if either branch has no labels."""
    pooled = F.try_divide(
        left["bad"] + right["bad"], left["labelled"] + right["labelled"]
    )
    rates = [
        F.try_divide(branch["bad"], branch["labelled"]) for branch in (left, right)
    ]
    variance = sum(
        F.try_divide(pooled * (1 - pooled), side["labelled"]) for side in (left, right)
    )
    return ((rates[0] - rates[1]) ** 2 <= settings.merge_z**2 * variance).eqNullSafe(
        True
    )


def _score_templates(paths_df: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return each template with its smoothed `bad_share` and a `rejected` flag."""

    def smooth_rate(prior: Column | float) -> Column:
        weight = settings.prior_labels
        return (F.col("bad") + weight * prior) / (F.col("labelled") + weight)

    num_labelled, num_bad = paths_df.agg(*_label_sums()).first()
    hosts_df = paths_df.groupBy("host").agg(*_label_sums())
    priors_df = hosts_df.select(
        "host",
        smooth_rate(num_bad / num_labelled if num_labelled else 0.0).alias("prior"),
    )
    templates_df = join_lookup_tables(
        paths_df.groupBy("host", "template").agg(*_label_sums()), {"host": priors_df}
    )
    bad_rate = smooth_rate(F.col("prior"))
    is_rejected = (F.col("labelled") > 0) & (bad_rate >= settings.reject_from)
    scores_df = templates_df.select(
        "template", bad_rate.alias("bad_share"), is_rejected.alias("rejected")
    )
    return materialize(scores_df, "templates")


def _label_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("labelled", "bad")]
