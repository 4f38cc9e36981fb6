"""Heuristic quality rules, kept as a ledger.

The texts are read once. The *ledger* holds each document's measurements and one failure bit per rule. A *policy* is
a mask over those bits, so applying another version of it, or asking what a rule contributes, never reads a text
again. Everything here is a built-in expression, and the texts are not shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from funnelcast.errors import InvalidInput

# When a document fails each rule. A rule's place is its bit in stored ledgers, so new rules go at the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "few_lettered_words": "100 * n_letterless_words > 30 * n_words",
    "mostly_capitals": "100 * n_capital_words > 60 * n_words",
    "mostly_repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "some_repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "some_symbols": "100 * n_symbols > 10 * n_words",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "many_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
    "too_many_words": "n_words > 100000",
}
_RULE_BITS = {rule: 1 << place for place, rule in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A named version of the rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - set(RULES):
            raise InvalidInput(f"Unknown quality rules: {', '.join(sorted(unknown))}")

    @property
    def mask(self) -> int:
        return sum(_RULE_BITS[rule] for rule in set(self.rules))

    def failures(self, failure_bits: Column) -> Column:
        return failure_bits.bitwiseAND(self.mask)


BASE_POLICY = QualityPolicy("base-1", ("too_few_words", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    "standard-1",
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "few_lettered_words",
        "mostly_capitals",
        "mostly_repeated_lines",
        "odd_word_length",
    ),
)
STRICT_POLICY = QualityPolicy(
    "strict-1",
    (
        *STANDARD_POLICY.rules,
        "some_repeated_lines",
        "some_symbols",
        "mostly_bullets",
        "many_ellipses",
        "too_many_words",
    ),
)


def _let_binding_sql(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``value`` worked out once. The optimizer could copy an alias into every use."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _duplicate_items_sql(items: str, key: str) -> str:
    """SQL for those of ``items`` that share their ``key``, a template of an item, with another once they are sorted."""
    own, before, after = (
        key.format(item)
        for item in ("item", "get(sorted, i - 1)", "get(sorted, i + 1)")
    )
    return _let_binding_sql(
        "sorted",
        f"sort_array({items})",
        f"filter(sorted, (item, i) -> {own} = {before} OR {own} = {after})",
    )


def _repeated_ngram_words_sql() -> str:
    """Windows are first sorted as numbers, a hash above their place. Only those that collide are compared as text."""
    hashed = (
        "(third, at) -> shiftleft(xxhash64(words[at], words[at + 1], third), 32) + at"
    )
    suspects = _duplicate_items_sql(
        f"transform(slice(words, 3, size(words)), {hashed})", "shiftright({}, 32)"
    )
    places = f"transform({suspects}, number -> int(number & {2**32 - 1}))"
    phrase = "concat_ws(' ', words[at], words[at + 1], words[at + 2])"
    phrases = f"transform({places}, at -> struct({phrase} AS phrase, at))"
    covered = f"transform({_duplicate_items_sql(phrases, '{}.phrase')}, one -> array(one.at, one.at + 1, one.at + 2))"
    return f"size(array_distinct(flatten({covered})))"


# In Java's patterns, \s is exactly the space and the ASCII characters 9 to 13.
QUALITY_METRICS = {
    "n_words": "size(words)",
    "word_chars": "length(array_join(words, ''))",
    "n_symbols": "octet_length(whole) - octet_length(regexp_replace(whole, '[#*$%&|<>]+', ''))",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": _repeated_ngram_words_sql(),
    "n_lines": "size(lines)",
    "n_letterless_words": r"regexp_count(' ' || whole, r'\s[^\s\p{L}]++(?!\S)')",
    "n_capital_words": r"regexp_count(whole, r'\p{Lu}\p{Lu}\S*+')",
    "n_bullet_lines": r"size(filter(lines, line -> line RLIKE r'^\s*+[-*•‣◦]\s'))",
    "n_ellipsis_lines": "size(filter(lines, line -> endswith(rtrim(line), '...') OR endswith(rtrim(line), '…')))",
}


def _compute_quality_metrics() -> Column:
    fields = ", ".join(
        f"bigint({value}) AS {name}" for name, value in QUALITY_METRICS.items()
    )
    measured = _let_binding_sql(
        "lines",
        r"filter(split(whole, r'\n'), line -> line RLIKE r'\S')",
        f"struct({fields})",
    )
    measured = _let_binding_sql(
        "words", r"array_remove(split(whole, r'\s+'), '')", measured
    )
    return expr(_let_binding_sql("whole", "coalesce(string(text), '')", measured))


def with_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add the ``MEASUREMENTS`` of each whole text, and its ``failure_bits`` for all ``RULES``.

    A null or empty text measures 0 throughout and fails only ``too_few_words``. A value exactly on a rule's limit
    passes. Only ``text`` is read, so nulls elsewhere and repeated rows pass through, and no rows give no rows.
    """
    measured = documents.drop(*QUALITY_METRICS).select(
        "*", inline(array(_compute_quality_metrics()))
    )
    bits = " | ".join(
        f"if({failed}, {_RULE_BITS[rule]}L, 0L)" for rule, failed in RULES.items()
    )
    return measured.withColumn("failure_bits", expr(bits))


def apply_policy(
    entries: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add to a ledger whether each document is ``kept``, its ``failed_rules`` and the ``policy`` version."""
    failures = policy.failures(col("failure_bits"))
    names = (
        when(failures.bitwiseAND(bit) != 0, rule) for rule, bit in _RULE_BITS.items()
    )
    return entries.withColumns(
        {
            "kept": failures == 0,
            "failed_rules": array_compact(array(*names)),
            "policy": lit(policy.version),
        }
    )


def compute_rule_ablations(
    entries: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """For each rule, how many documents of a ledger fail it, and the documents and words whose fate hangs on it.

    Those are what the policy would regain by dropping one of its rules, or lose by taking on another. The ledger is
    first reduced to its distinct bit patterns. An empty ledger gives no rows.
    """
    patterns = entries.groupBy("failure_bits").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = array(
        *(
            struct(lit(rule).alias("rule"), lit(bit).alias("bit"))
            for rule, bit in _RULE_BITS.items()
        )
    )
    decides = f"failure_bits & ({policy.mask} | bit) = bit"
    return (
        patterns.select("*", inline(rules))
        .groupBy("rule", (policy.failures(col("bit")) != 0).alias("in_policy"))
        .agg(
            expr("sum(if(failure_bits & bit != 0, documents, 0)) AS n_failed"),
            expr(f"sum(if({decides}, documents, 0)) AS n_decided"),
            expr(f"sum(if({decides}, words, 0)) AS words_decided"),
        )
    )


def drop_rejected(
    documents: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """The documents that ``policy`` keeps, with their columns as they were."""
    entries = with_quality_metrics(
        documents.select("text", struct("*").alias("document"))
    )
    return apply_policy(entries, policy).filter("kept").select("document.*")
