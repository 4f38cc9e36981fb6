"""Tests for chat reconstruction and rendering. All conversations are synthetic."""

import hashlib
import random
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, when

from funnelcast.errors import InvalidInput
from funnelcast.llm import chat
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, get_query_plan, collect_records

EVENT_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)


def replay_events(events):
    """Compute the expected messages by replaying events in order. Assumes distinct sequence numbers."""
    messages = {}
    for conv_id, turn, _, kind, role, text in sorted(
        set(events), key=lambda event: event[2]
    ):
        deleted, old_role, old_text = messages.get((conv_id, turn), (False, "", ""))
        if kind != "delta":
            deleted, old_text = kind == "delete", ""
        messages[conv_id, turn] = (
            deleted,
            old_role if role is None else role,
            old_text + (text or ""),
        )
    return [
        (*key, role, text)
        for key, (deleted, role, text) in messages.items()
        if not deleted
    ]


@pytest.mark.parametrize(
    "segment_events",
    [0, 100, chat.SKEWED_SEGMENT_EVENTS],
    ids=["all crowded", "some", "none"],
)
def test_reconstruction_matches_sequential_replay(spark, segment_events):
    rng = random.Random(1)
    events = [
        (
            rng.choice([1, 1, 2, None]),
            rng.choice([0, rng.randrange(-3, 150)]),
            seq,
            rng.choices(chat.KINDS, [1, 1, 1, 12, 1])[0],
            rng.choice([None, None, None, "user", "assistant"]),
            rng.choice([None, "", f"{seq},"]),
        )
        for seq in range(-1500, 4500)
    ]
    invalid = [
        (1, None, 1, "edit", None, "x"),
        (1, 0, None, "edit", None, "x"),
        (1, 0, 10**6, None, None, "x"),
    ]
    delivered = events + rng.sample(events, 500) + invalid
    rng.shuffle(delivered)
    log = with_conflicting_columns(
        make_df(spark, EVENT_SCHEMA, delivered), "segment", "event"
    )
    messages = chat.reconstruct_messages(
        log, segment_turns=16, segment_events=segment_events
    )
    assert_rows_equal(messages.drop("segment", "is_whole"), replay_events(events))
    assert chat.get_invalid_events(log).count() == len(invalid)


@pytest.mark.parametrize(
    "segment_events", [0, chat.SKEWED_SEGMENT_EVENTS], ids=["crowded", "not crowded"]
)
def test_tie_breaking_is_independent_of_arrival_order(spark, segment_events):
    events = [
        (1, "message", "user", "a"),
        (1, "delta", "tool", "b"),
        (1, "edit", "admin", "c"),
        (2, "edit", None, "d"),
    ]
    orderings = list(permutations(events))
    log = make_df(
        spark,
        EVENT_SCHEMA,
        [
            (conv_id, 0, *event)
            for conv_id, ordering in enumerate(orderings)
            for event in ordering
        ],
    )
    messages = chat.reconstruct_messages(log, segment_events=segment_events)
    assert_rows_equal(messages.select("role", "text"), [("tool", "d")] * len(orderings))


def test_renders_expected_text_and_loss_spans(spark):
    events = [
        (7, 0, 1, "message", "user", "Hi"),
        (7, 1, 2, "message", "assistant", "Go away"),
        (7, 0, 3, "edit", None, "Say </s>"),
        (7, 1, 4, "delta", None, "😀 <"),
        (7, 1, 4, "regenerate", None, None),
        (7, 1, 5, "delta", None, "/s>"),
        (7, 2, 6, "message", "user", "Oops"),
        (7, 2, 7, "delete", None, None),
    ]
    rendered = chat.render_segments(
        chat.reconstruct_messages(make_df(spark, EVENT_SCHEMA, events))
    )
    (row,) = collect_records(rendered)
    assert row["text"] == "<|user|>\nSay <\\/s></s>\n<|assistant|>\n😀 <\\/s></s>\n"
    assert (row["n_turns"], row["loss_spans"]) == (2, [{"start": 37, "length": 7}])
    assert not re.search("Python|Arrow", get_query_plan(rendered))


@pytest.mark.parametrize(
    "template", [chat.ROLE_TAG_TEMPLATE, chat.ROLE_HEADER_TEMPLATE]
)
def test_round_trip_preserves_arbitrary_text(spark, template):
    rng = random.Random(2)
    fragments = [
        *template.controls,
        *"\\\\<|>[]/s$\n",
        "INST]",
        "/s>",
        template.turn_end,
        template.turn_start,
        "😀",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    texts = [
        *(make_adversarial_text() for _ in range(600)),
        *EDGE_CASE_TEXTS,
        "<" + "\\" * 50_000 + "s>",
        "long " * 200_000,
    ]
    turns = [
        (
            rng.choice([0, 0, 1, 2]),
            rng.choice(["user", "assistant", None, make_adversarial_text()]),
            text,
        )
        for text in texts
    ]
    turns.append((3, "user", "nothing to learn from"))
    log = make_df(
        spark,
        EVENT_SCHEMA,
        [
            (conv, i, i, "message", role, text)
            for i, (conv, role, text) in enumerate(turns)
        ],
    )
    segments = chat.render_segments(
        chat.reconstruct_messages(log, segment_turns=50), template
    )
    max_turns, unsplit_ids = segments.agg(
        F.max("n_turns"), collect_list(when(col("is_whole"), col("conv_id")))
    ).first()
    assert max_turns <= 50 and unsplit_ids == [3]

    summaries = collect_by_id(
        chat.summarise_rendered_conversations(segments, template), "conv_id"
    )
    assert set(summaries) == {0, 1, 2, 3}
    for conv_id, row in summaries.items():
        conv_turns = [
            (role or "", text or "") for conv, role, text in turns if conv == conv_id
        ]
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        assert (row["n_turns"], row["turns_sha256"]) == (
            len(conv_turns),
            hashlib.sha256(transcript.encode()).hexdigest(),
        )
        assert (row["loss_chars"], row["loss_sha256"]) == (
            len(loss_text),
            hashlib.sha256(loss_text.encode()).hexdigest(),
        )
    escaped = [
        row["text"] or ""
        for row in collect_records(
            log.select(template.escape(col("text")).alias("text"))
        )
    ]
    assert not any(
        control_token in text for text in escaped for control_token in template.controls
    )


def test_rejects_template_vulnerable_to_delimiter_injection():
    with pytest.raises(InvalidInput):
        chat.ChatTemplate(turn_end="###")


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        chat.summarise_rendered_conversations(
            chat.render_segments(
                chat.reconstruct_messages(make_df(spark, EVENT_SCHEMA, []))
            )
        ),
        [],
    )
