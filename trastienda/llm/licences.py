"""Rule-based licence detection (German, Manabe and Inoue, "A sentence-matching method", 2010).

Legal sentences are normalised and mapped to sentence ids, and rules are matched against the id sequence.
The scan is a single projection of built-in functions, with no shuffle and no Python on the executors.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.llm.corpus import read_corpus
from trastienda.llm.licence_rules import (
    LEGAL_KEYWORDS,
    SENTENCE_OPENERS,
    RULES,
    SENTENCE_PATTERNS,
    LicenceRule,
)

UNKNOWN = "unknown"
# Don't split on a single line break, because notices are usually line-wrapped, or on the dot in "v. 2.0".
_SENTENCE_BOUNDARY = rf"\s(?:(?<=[.!?]\s)(?<!\s[vV]\.\s)|(?<=\n)[ \t\r#*/;-]*+\n|(?={'|'.join(SENTENCE_OPENERS)}))"


def _has_legal_keyword(text: Column, keywords: Sequence[str]) -> Column:
    return F.exists(
        F.array(F.lower(text)),
        lambda lowered: reduce(or_, map(lowered.contains, keywords)),
    )


def normalise(sentence: Column) -> Column:
    """Lower-case, collapse non-alphanumerics to single spaces, drop a list number and respell "licence" as "license"."""
    words = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    return F.replace(
        F.regexp_replace(words, r"^\d ", ""), F.lit("licenc"), F.lit("licens")
    )


def sentence_ids(
    text: Column,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    keywords: Sequence[str] = LEGAL_KEYWORDS,
) -> Column:
    """Return the id of each legal sentence in a text, in order. Sentences that match no pattern are `UNKNOWN`."""

    def classify(sentence: Column) -> Column:
        matches = (
            F.when(sentence.rlike(rf"^(?:{pattern})(?: |$)"), name)
            for name, pattern in patterns.items()
        )
        return F.coalesce(*matches, F.lit(UNKNOWN))

    legal_sentences = F.filter(
        F.split(text, _SENTENCE_BOUNDARY),
        lambda sentence: _has_legal_keyword(sentence, keywords),
    )
    return F.when(
        _has_legal_keyword(text, keywords),
        F.transform(F.transform(legal_sentences, normalise), classify),
    ).otherwise(F.array())


def _rule_struct(rule: LicenceRule) -> Column:
    """Build a struct of the rule's regex, for id sequences encoded as `<first><second>`, and its classification."""
    pattern = re.sub(r"(\w+)(\??) ?", r"(?:<\1>)\2", rule.sentences)
    classification = F.struct(
        F.lit(rule.licence).alias("licence"), F.lit(rule.category).alias("category")
    )
    return F.struct(F.lit(pattern).alias("pattern"), classification.alias("verdict"))


def match_rules(ids: Column, rules: Sequence[LicenceRule] = RULES) -> Column:
    """Return the distinct `licence` and `category` of the matching rules. Rules run in order and consume their matches."""

    def apply_rule(state: Column, rule: Column) -> Column:
        matches = F.array_append(state["found"], rule["verdict"]).alias("found")
        remaining = F.regexp_replace(state["left"], rule["pattern"], "<>").alias("left")
        return F.when(
            F.rlike(state["left"], rule["pattern"]), F.struct(remaining, matches)
        ).otherwise(state)

    rule_array = F.array(*map(_rule_struct, rules))
    no_matches = F.array().cast("array<struct<licence: string, category: string>>")
    initial_state = F.struct(
        F.format_string("<%s>", F.array_join(ids, "><")).alias("left"),
        no_matches.alias("found"),
    )
    return F.when(
        F.size(ids) > 0,
        F.array_distinct(F.aggregate(rule_array, initial_state, apply_rule)["found"]),
    ).otherwise(no_matches)


def scan_licences(
    documents: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = RULES,
    keywords: Sequence[str] = LEGAL_KEYWORDS,
) -> DataFrame:
    """Detect the licences declared anywhere in the text of each row of `documents(doc_id, text)`.

    `licences` lists the matches in rule order; `licence` and `category` describe the first one.
    `n_unknown` counts unrecognised legal sentences, which are worth reviewing: one inside a notice breaks
    its sequence. A null or empty text yields empty arrays and a null `licence`. Duplicate rows are
    preserved. Every sentence matched by `patterns` must contain one of the `keywords`.
    """
    ids = sentence_ids(F.col("text"), patterns, keywords).alias("sentence_ids")
    scanned = documents.select("doc_id", ids).withColumn(
        "found", match_rules(F.col("sentence_ids"), rules)
    )
    first_match = F.get("found", 0)
    return scanned.select(
        "doc_id",
        first_match["licence"].alias("licence"),
        first_match["category"].alias("category"),
        F.col("found.licence").alias("licences"),
        "sentence_ids",
        F.size(
            F.filter("sentence_ids", lambda sentence_id: sentence_id == UNKNOWN)
        ).alias("n_unknown"),
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licences(read_corpus(spark, data_dir, "documents"))
