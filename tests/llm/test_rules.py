"""Tests for quality metrics, rule-based filtering and licence detection."""

import random
import re
from collections import Counter

import pytest

from funnelcast.errors import InvalidInput
from funnelcast.llm import licence_catalogue, licences
from funnelcast.llm.licences import scan_licences
from funnelcast.llm.quality_rules import (
    BASE_POLICY,
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    QualityPolicy,
    compute_rule_ablations,
    apply_policy,
    drop_rejected,
    with_quality_metrics,
)
from funnelcast.sources.scratch import checkpoint
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    junk,
    prose,
    split,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, get_query_plan, collect_records


def compute_expected_metrics(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_distinct_words(n):
    return [f"word{i}" for i in range(n)]


def test_quality_metrics_match_python_reference(spark):
    rng = random.Random(1)
    fuzz_texts = (
        "".join(rng.choices("abA<  \n", k=rng.randrange(60))) for _ in range(300)
    )
    texts = [
        *2 * EDGE_CASE_TEXTS,
        *fuzz_texts,
        *(junk(rng, 60) for _ in range(12)),
        prose(rng, 200_000),
    ]
    metrics_df = with_quality_metrics(
        with_conflicting_columns(
            documents(spark, texts),
            "n_words",
            "words",
            "whole",
            "lines",
            "at",
            "sorted",
        )
    )
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert_rows_equal(
        metrics_df.select(*columns),
        [(i, *compute_expected_metrics(text)) for i, text in enumerate(texts)],
    )
    assert not re.search("Python|Arrow|Exchange", get_query_plan(metrics_df))


def test_each_rule_flags_expected_texts(spark):
    words = make_distinct_words(100)
    cases = {
        None: ["too_few_words"],
        " ".join(words[:49]): ["too_few_words"],
        " ".join(words[:50]): [],
        " ".join(words[:75] + words[:25]): [],
        " ".join(words[:74] + words[:26]): ["repeated_phrases"],
        " ".join(words) + "#" * 25: ["some_symbols"],
        " ".join(words) + "#" * 26: ["many_symbols", "some_symbols"],
        " ".join([*map(str, range(31)), *words[:69]]): ["few_lettered_words"],
        " ".join(words).upper(): ["mostly_capitals"],
        " ".join(words) + "\nend" * 4: ["mostly_repeated_lines", "some_repeated_lines"],
        " ".join(word * 3 for word in words): ["odd_word_length"],
        "- " + " ".join(words): ["mostly_bullets"],
        " ".join(words) + "... ": ["many_ellipses"],
        " ".join(make_distinct_words(100_001)): ["too_many_words"],
    }
    actual = collect_by_id(
        apply_policy(with_quality_metrics(documents(spark, cases)), STRICT_POLICY)
    )
    assert [actual[i]["failed_rules"] for i in range(len(cases))] == list(
        cases.values()
    )
    assert all(
        row["kept"] != bool(row["failed_rules"]) and row["policy"] == "strict-1"
        for row in actual.values()
    )
    assert {rule for rules in cases.values() for rule in rules} == set(RULES)


def test_ablations_match_toggling_each_rule(spark):
    rng = random.Random(2)
    texts = [
        make_text(rng, rng.randrange(30, 120))
        for make_text in (prose, junk)
        for _ in range(40)
    ]
    metrics_df = checkpoint(with_quality_metrics(documents(spark, texts)).drop("text"))
    records = collect_records(apply_policy(metrics_df, STRICT_POLICY))

    def get_passing_docs(rules):
        return {
            (row["doc_id"], row["n_words"])
            for row in records
            if not rules & set(row["failed_rules"])
        }

    for policy in (BASE_POLICY, STANDARD_POLICY):
        expected = []
        for rule in RULES:
            affected_docs = get_passing_docs(set(policy.rules)) ^ get_passing_docs(
                set(policy.rules) ^ {rule}
            )
            n_failed = sum(rule in row["failed_rules"] for row in records)
            expected.append(
                (
                    rule,
                    rule in policy.rules,
                    n_failed,
                    len(affected_docs),
                    sum(n for _, n in affected_docs),
                )
            )
        assert_rows_equal(compute_rule_ablations(metrics_df, policy), expected)


def test_filtering_preserves_schema_and_duplicate_rows(spark):
    valid_text = " ".join(make_distinct_words(60))
    rows = [(1, valid_text), (1, valid_text), (None, valid_text), (2, None), (3, "")]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows), "kept", "n_words", "document"
    )
    assert drop_rejected(docs).dtypes == docs.dtypes
    assert_rows_equal(drop_rejected(docs).select("doc_id"), [(1,), (1,), (None,)])


def test_policy_rejects_unknown_rules():
    with pytest.raises(InvalidInput, match="too_short"):
        QualityPolicy("mine", ("too_short",))


# The copyright holders in these licence headers are fictional.
BSD_PREAMBLE = """/* Copyright (c) 2001 Nobody in Particular.
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above\n *    copyright notice.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products derived from this software.\n"
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, to deal in it. THE ABOVE COPYRIGHT NOTICE AND THIS PERMISSION NOTICE
SHALL BE INCLUDED IN ALL COPIES."""
GPL = """# This program is free software: you can redistribute it and/or modify it under the terms of the GNU
# General Public License as published by the Free Software Foundation, either version 2 of the License, or
# (at your option) any later version."""

LICENCE_CASES = [
    (
        BSD_PREAMBLE + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        BSD_PREAMBLE + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE,
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        BSD_PREAMBLE + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE,
        ["all-rights-reserved"],
        "proprietary",
    ),
    (MIT, ["MIT"], "permissive"),
    (GPL, ["GPL-2.0-or-later"], "copyleft"),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    (
        "Distributed under the GNU Lesser General Public Licence v2.1",
        ["LGPL-2.1"],
        "weak-copyleft",
    ),
    (
        "// SPDX-License-Identifier: AGPL-3.0-or-later",
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    (
        "no full stop\nLicensed under the Apache License, Version 2.0.\nmore",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak-copyleft",
    ),
    (
        "Available under a Creative Commons Attribution-ShareAlike 3.0 licence",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (
        "Released under the MIT License\nLicensed under CC BY-NC 4.0.",
        ["CC-BY-NC-4.0", "MIT"],
        "non-commercial",
    ),
    (
        "All rights reserved. Released under the MIT License.",
        ["MIT", "all-rights-reserved"],
        "proprietary",
    ),
    (
        "© 2020 Nobody. All rights reserved. Released under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    (
        f"Copyright (c) Nobody. All rights reserved. Copyright 2020 No One. {MIT}",
        ["MIT"],
        "permissive",
    ),
    (
        "Nobody licenses this file to You under the Apache License, Version 2.0",
        ["Apache-2.0"],
        "permissive",
    ),
    ("Released under the MIT License. " * 500, ["MIT"], "permissive"),
    (
        prose(random.Random(3), 100_000) + " ALL RIGHTS RESERVED",
        ["all-rights-reserved"],
        "proprietary",
    ),
    ("This work is subject to CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "non-commercial"),
    ("Use of this file is governed by the GPL v3.", ["GPL-3.0"], "copyleft"),
    (
        "Released under the GPL v2. Or, at your option, any later version.",
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    (
        "Released under the GPL v2. Sooner or later it will rain.",
        ["GPL-2.0"],
        "copyleft",
    ),
    (
        "Sooner or later, prices are subject to change. They are governed by demand.",
        [],
        "none",
    ),
    ("This is not licensed under the MIT License.", [], "unknown"),
    (
        "They studied at MIT, under a tree. Nothing was available under mitigation.",
        [],
        "none",
    ),
    *((text, [], "none") for text in EDGE_CASE_TEXTS),
]


def test_detects_licences_from_ordered_sentence_matches(spark):
    docs = with_conflicting_columns(
        documents(spark, [text for text, *_ in LICENCE_CASES]),
        "licences",
        "category",
        "sentence_ids",
    )
    scanned_df = scan_licences(docs.union(docs))
    actual = collect_by_id(scanned_df)
    assert [
        (actual[i]["licences"], actual[i]["category"]) for i in range(len(actual))
    ] == [c[1:] for c in LICENCE_CASES]
    assert actual[1]["sentence_ids"] == [
        "copyright",
        "rights-reserved",
        "bsd-grant",
        "bsd-source",
        "bsd-binary",
    ]
    assert scanned_df.count() == 2 * len(LICENCE_CASES)
    assert not re.search("Python|Arrow|Exchange", get_query_plan(scanned_df))


def expand_pattern(pattern):
    """Return a sample string for every combination of alternatives and optional groups in a catalogue regex."""
    pattern = re.sub(r"\(\?<![^()]*\)|\^", "", pattern).replace(r"\d{4}", "2020")
    pattern = re.sub(r"\.\{1,\d+\}", "thing", re.sub(r"(\w)\?", r"(?:\1)?", pattern))
    if not (group := re.search(r"\(\?:([^()]*)\)(\??)", pattern)):
        return {pattern}
    choices = group[1].split("|") + [""] * len(group[2])
    return set().union(
        *(
            expand_pattern(pattern[: group.start()] + choice + pattern[group.end() :])
            for choice in choices
        )
    )


def test_keyword_prefilter_has_no_false_negatives_for_catalogue_patterns(
    spark, monkeypatch
):
    cases = [
        (f"{grant} gpl v3", "under:GPL-3.0")
        for grant in sorted(expand_pattern(licence_catalogue.GRANT_PATTERN))
    ]
    cases += [
        (text, name)
        for name, pattern in licence_catalogue.SENTENCE_PATTERNS.items()
        for text in sorted(expand_pattern(pattern))
    ]
    docs = documents(spark, [text for text, _ in cases])
    filtered = collect_by_id(scan_licences(docs))
    monkeypatch.setattr(licences, "_has_keyword", lambda text: text.isNotNull())
    unfiltered = collect_by_id(scan_licences(docs))
    false_negatives = [
        row["text"] for i, row in filtered.items() if row != unfiltered[i]
    ]
    assert (
        not false_negatives
    ), f"{len(false_negatives)} of {len(cases)} wordings are hidden"
    unrecognised = {
        text
        for i, (text, name) in enumerate(cases)
        if name not in filtered[i]["sentence_ids"]
    }
    assert unrecognised == {"or later", "or any later"}


def test_licence_rules_reference_only_known_sentence_ids():
    known_ids = {
        *licence_catalogue.SENTENCE_PATTERNS,
        *(f"under:{name}" for name in licence_catalogue.NAMED_LICENCES),
    }
    known_ids.add(licence_catalogue.UNKNOWN)
    assert {
        name.rstrip("?")
        for rule in licence_catalogue.RULES
        for name in rule.sentences.split()
    } <= known_ids


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    for result in (
        drop_rejected(empty_df),
        compute_rule_ablations(with_quality_metrics(empty_df)),
        scan_licences(empty_df),
    ):
        assert_rows_equal(result, [])
