"""Detect licence statements by sentence matching.

Each text is split into sentences. Licensing sentences are normalised and mapped to known sentence ids, and the id
sequence is matched against ordered rules. Matching therefore ignores line wrapping, comment markers and case, but is
sensitive to missing clauses. Only built-in expressions are used, and no shuffle is needed.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    get,
    lit,
    lower,
    position,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    rlike,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from funnelcast.llm.licence_catalogue import (
    CATEGORIES,
    GRANT_PATTERN,
    KEYWORDS,
    NAMED_LICENCES,
    RULES,
    SENTENCE_PATTERNS,
    UNKNOWN,
    LicenceRule,
)

# A blank line is a sentence boundary. A single line break is not, nor is a full stop before a digit, as in "v. 2.0".
_SENTENCE_END_PATTERN = r"[.!?]\s++(?!\d)|\n[ \t\r#*/;]*+\n"


def _has_keyword(text: Column) -> Column:
    return reduce(or_, (text.contains(keyword) for keyword in KEYWORDS))


def _normalise_sentence(sentence: Column) -> Column:
    standardised = regexp_replace(
        regexp_replace(sentence, "licenc", "licens"), "©", " copyright "
    )
    return regexp_replace(
        concat(lit(" "), standardised, lit(" ")), r"[^\p{L}\p{N}]+", " "
    )


def _match_known_sentences(sentence: Column) -> Column:
    """Return the ids matched in a normalised sentence, in order. Lines without full stops can yield several."""

    def match_licence_name(suffix: Column) -> Column:
        cases = (
            when(suffix.rlike(f"^{spec.pattern} "), f"under:{name}")
            for name, spec in NAMED_LICENCES.items()
        )
        return struct(
            position(suffix, sentence).alias("at"), coalesce(*cases).alias("id")
        )

    candidates = (
        struct(
            regexp_instr(sentence, lit(f" {pattern} ")).alias("at"),
            lit(sentence_id).alias("id"),
        )
        for sentence_id, pattern in SENTENCE_PATTERNS.items()
    )
    grants = transform(
        regexp_extract_all(sentence, lit(rf"(?<!\S){GRANT_PATTERN} (?=(.{{1,160}}))")),
        match_licence_name,
    )
    matches = F.filter(
        concat(array(*candidates), grants),
        lambda x: (x["at"] > 0) & x["id"].isNotNull(),
    )

    def resolve_ids(ids: Column) -> Column:
        is_unknown = (size(ids) == 0) & sentence.rlike(" (licensed?|copyright) ")
        # Without licensing context, "or later" is a false positive, as in "sooner or later".
        only_or_later = array_distinct(ids) == lit(["or-later"])
        is_false_positive = only_or_later & ~sentence.rlike(
            " (licensed?|copyright|at your option|later version) "
        )
        return (
            when(is_unknown, lit([UNKNOWN]))
            .when(is_false_positive, array())
            .otherwise(ids)
        )

    return transform(array(sort_array(matches)["id"]), resolve_ids)[0]


def _extract_sentence_ids(lowered: Column) -> Column:
    sentences = transform(
        F.filter(split(lowered, _SENTENCE_END_PATTERN), _has_keyword),
        _normalise_sentence,
    )
    return when(
        _has_keyword(lowered), flatten(transform(sentences, _match_known_sentences))
    ).otherwise(array())


def _build_rule_pattern(rule: LicenceRule) -> str:
    """Build a regex that matches the rule against a sequence of space-prefixed sentence ids.

    The regex also consumes leading copyright lines, where "all rights reserved" is not a separate restriction.
    """
    parts = (
        f"(?: {re.escape(name.rstrip('?'))}){'?' * name.endswith('?')}"
        for name in rule.sentences.split()
    )
    return rf"(?: copyright(?: copyright| rights-reserved| {UNKNOWN}){{1,16}})?{''.join(parts)}(?!\S)"


def _match_rules(sentence_ids: Column) -> Column:
    """Return every matching rule, with its ``licence`` and category ``rank``."""
    rules = array(
        *(
            struct(
                lit(rule.licence).alias("licence"),
                lit(CATEGORIES.index(rule.category)).alias("rank"),
                lit(_build_rule_pattern(rule)).alias("pattern"),
                lit(rule.sentences.split()[-1]).alias("last_sentence"),
            )
            for rule in RULES
        )
    )

    def apply_rule(state: Column, rule: Column) -> Column:
        remaining_ids = regexp_replace(state["rest"], rule["pattern"], lit(" -"))
        next_state = struct(
            remaining_ids.alias("rest"),
            array_append(state["found"], rule).alias("found"),
        )
        # A non-literal regex is compiled for every row, so run a cheap substring check first.
        is_match = state["rest"].contains(rule["last_sentence"]) & rlike(
            state["rest"], rule["pattern"]
        )
        return when(is_match, next_state).otherwise(state)

    id_sequence = concat(lit(" "), array_join(sentence_ids, " "))
    initial_state = struct(
        id_sequence.alias("rest"), F.slice(rules, 1, 0).alias("found")
    )
    candidate_rules = when(size(sentence_ids) > 0, rules).otherwise(array())
    return aggregate(candidate_rules, initial_state, apply_rule)["found"]


def scan_licences(documents: DataFrame) -> DataFrame:
    """Scan each document's full text and add ``licences``, their strictest ``category``, and ``sentence_ids``.

    Licences are sorted by name. The category is ``unknown`` if the text mentions licensing but matches no rule, and
    ``none`` if it does not mention licensing or is null or empty. Only ``text`` is read, so nulls in other columns and
    duplicate rows pass through. Empty input gives empty output.
    """
    sentence_ids = transform(
        array(lower(col("text").cast("string"))), _extract_sentence_ids
    )
    with_sentence_ids = documents.withColumn("sentence_ids", explode(sentence_ids))
    with_matches = with_sentence_ids.withColumn(
        "licences", explode(array(_match_rules(col("sentence_ids"))))
    )
    fallback_category = when(size("sentence_ids") > 0, UNKNOWN).otherwise("none")
    return with_matches.withColumns(
        {
            "licences": sort_array(array_distinct("licences.licence")),
            "category": coalesce(
                get(lit(list(CATEGORIES)), array_max("licences.rank")),
                fallback_category,
            ),
        }
    )
