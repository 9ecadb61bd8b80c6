"""Rule-based license detection using only built-in Spark functions.

A single keyword prefilter pass selects the candidate rules for each text, and only those are evaluated. When matches
overlap, the higher priority wins. At equal priority, a match is suppressed by one that contains it, so that the Lesser
General Public License is not also detected as the General Public License.
"""

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    from_json,
    inline,
    lit,
    lower,
    map_keys,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    transform,
)

from tillflow.llm.license_rules import RULES, LicenseRule
from tillflow.llm.spans import interval_join, match_spans, text_key
from tillflow.llm.words import ascii_lower
from tillflow.sources.scratch import materialize

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Roughly the length of the longest match, in words.
_JOIN_BIN_SIZE = 32


def word_count(text_col: str = "text") -> Column:
    """Count words using the same tokenization as the match offsets."""
    return coalesce(regexp_count(text_col, lit(_WORD_PATTERN)), lit(0)).cast("bigint")


def find_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Return one row per license rule match in `(doc_id, text)`.

    The output columns are `doc_id`, `rule` (the rule number), `label`, `confidence`, `start` and `end` (zero-based word
    offsets, end exclusive) and `suppressed`, which is true if an overlapping match takes precedence. For identical
    spans with equal priority, the earlier rule wins. Matching ignores ASCII case and punctuation.

    Texts are searched in full regardless of length. Null or empty texts and empty tables produce no matches. Duplicate
    rows are reported once, and a null id is treated like any other id. Other columns are ignored.
    """
    # Duplicate rows share a key, so deduplicate first to avoid fan-out in the self-join.
    matches = materialize(_find_rule_matches(docs, rules).distinct())
    other_contains = (col("other.start") <= col("start")) & (
        col("end") <= col("other.end")
    )
    other_is_longer = col("other.end") - col("other.start") > col("end") - col("start")
    is_suppressed = (col("other.priority") > col("priority")) | (
        (col("other.priority") == col("priority"))
        & other_contains
        & (other_is_longer | (col("other.rule") < col("rule")))
    )
    # Every match overlaps itself, so the join drops no matches.
    return (
        interval_join(matches, matches, ["key"], reach=0, cell=_JOIN_BIN_SIZE)
        .groupBy(*matches.columns)
        .agg(bool_or(is_suppressed).alias("suppressed"))
        .where(col("label").isNotNull())
        .select(
            "key.doc_id", "rule", "label", "confidence", "start", "end", "suppressed"
        )
    )


def _find_rule_matches(docs: DataFrame, rules: Sequence[LicenseRule]) -> DataFrame:
    rules_by_keyword: dict[str, list[int]] = {}
    for rule in rules:
        for keyword in rule.keywords:
            rules_by_keyword.setdefault(keyword, []).append(rule.number)
    rule_lookup = from_json(
        lit(json.dumps(rules_by_keyword)), "map<string, array<bigint>>"
    )
    keywords = array_intersect(split(lower("text"), "[^a-z]+"), map_keys(rule_lookup))
    # Filter on the output of `explode` so that Spark does not evaluate the keyword expression again for the filter.
    candidate_docs = docs.select(
        "doc_id", "text", explode(array(keywords)).alias("keywords")
    ).where(size("keywords") > 0)

    words = concat(
        array_join(regexp_extract_all(ascii_lower("text"), lit(_WORD_PATTERN), 0), " "),
        lit(" "),
    )
    candidate_rules = array_distinct(
        flatten(transform("keywords", lambda keyword: rule_lookup[keyword]))
    )
    doc_rule_pairs = candidate_docs.select(
        text_key(), words.alias("words"), "keywords"
    ).withColumn("number", explode(candidate_rules))

    rules_df = docs.sparkSession.createDataFrame(
        pa.Table.from_pylist([rule._asdict() for rule in rules])
    )
    whole_word_pattern = concat(lit("(?<![^ ])(?:"), "pattern", lit(") "))
    spans = match_spans(
        col("words"),
        whole_word_pattern,
        measure=lambda segment: regexp_count(segment, lit(" ")),
    )
    return doc_rule_pairs.join(broadcast(rules_df), "number").select(
        "key",
        col("number").alias("rule"),
        "priority",
        "label",
        "confidence",
        inline(spans),
    )
