"""Reconstruct chat transcripts for training from a chat service's event log.

Each event has a ``conv_id``, the ``turn`` of the message it applies to, a sequence number ``seq``, a ``kind``, a
``role`` and a ``text``. Events are applied in ``seq`` order:

- ``message``, ``edit`` and ``regenerate`` overwrite the message text;
- ``delta`` appends a streamed chunk;
- ``delete`` removes the message, unless a later event overwrites it.

The log is shuffled once, by conversation and segment (a range of turns), then merged and rendered within each
partition. Consecutive events merge into one equivalent event, so skewed segments are pre-aggregated in chunks across
many tasks. Neither a long conversation nor a long edit history is ever held in memory in full. Only built-in
expressions are used.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    floor,
    isnull,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from funnelcast.errors import InvalidInput
from funnelcast.llm.joins import broadcast_ids_if_small
from funnelcast.sources.scratch import checkpoint

MESSAGE, EDIT, REGENERATE, DELTA, DELETE = KINDS = (
    "message",
    "edit",
    "regenerate",
    "delta",
    "delete",
)

EVENTS_PER_CHUNK = 1024
TURNS_PER_SEGMENT = 256
SKEWED_SEGMENT_EVENTS = 16_384

_MESSAGE_KEY = ("conv_id", "segment", "turn")


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format that renders each turn as ``turn_start``, the role, ``role_end``, the text and ``turn_end``.

    Control strings in roles and texts are escaped by inserting a backslash after their first character. Already
    escaped control strings get one more backslash, which makes escaping reversible and leaves other text untouched.
    """

    turn_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>\n"
    controls: tuple[str, ...] = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if not all(
            marker.startswith(self.controls)
            for marker in (self.turn_start, self.role_end, self.turn_end)
        ):
            raise InvalidInput(
                "Each marker must begin with a control string, or a text could forge it"
            )
        prefixes = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or prefixes & set(control[1:-1])
            for control in self.controls
        ):
            raise InvalidInput(
                "A control string needs two characters, no backslash and no other's start inside it"
            )

    def _in_controls(self, infix: str) -> str:
        parts = (
            (re.escape(control[0]), re.escape(control[1:])) for control in self.controls
        )
        return "|".join(rf"(?<={first}){infix}(?=\\*+{rest})" for first, rest in parts)

    def escape(self, text: Column) -> Column:
        prefixes = re.escape("".join(sorted({control[0] for control in self.controls})))
        return regexp_replace(text, f"[{prefixes}](?:{self._in_controls('')})", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(
            text, r"(?=\\)(?:{})".format(self._in_controls(r"\\")), ""
        )

    def parse(self, text: Column) -> Column:
        """Parse rendered text into an array of ``role`` and ``text`` structs, one per turn."""

        def parse_turn(turn_text: Column) -> Column:
            parts = F.split(
                substr(turn_text, lit(len(self.turn_start) + 1)),
                re.escape(self.role_end),
                2,
            )
            return struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return transform(
            array_remove(F.split(text, re.escape(self.turn_end)), ""), parse_turn
        )

    def under_mask(self, text: Column, loss_spans: Column) -> Column:
        """Return the parts of the rendered text covered by the loss mask, unescaped and concatenated."""
        parts = transform(
            loss_spans,
            lambda span: self.unescape(substr(text, span["start"] + 1, span["length"])),
        )
        return array_join(parts, "")


ROLE_TAG_TEMPLATE = ChatTemplate()
ROLE_HEADER_TEMPLATE = ChatTemplate(
    "<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>"
)


def _is_valid_event() -> Column:
    return (
        col("turn").isNotNull()
        & col("seq").isNotNull()
        & col("kind").isin(*KINDS).eqNullSafe(True)
    )


def get_invalid_events(events: DataFrame) -> DataFrame:
    """Return the events that :func:`reconstruct_messages` ignores: those missing a turn, ``seq`` or known kind."""
    return events.filter(~_is_valid_event())


def _merge_events() -> Column:
    """Build an aggregate expression that deduplicates a group's events and merges them into one."""
    return expr(f"""aggregate(
            sort_array(collect_set(struct(seq, kind = '{DELTA}' AS appends, kind, role, text))),
            struct(0L AS seq, '{DELTA}' AS kind, string(NULL) AS role, '' AS text),
            (so_far, event) -> struct(
                event.seq AS seq,
                if(event.appends, so_far.kind, event.kind) AS kind,
                coalesce(event.role, so_far.role) AS role,
                if(event.appends, concat(so_far.text, event.text), event.text) AS text
            )
        ) AS event""")


def _preaggregate_skewed_segments(
    events: DataFrame, skewed_segments: DataFrame
) -> DataFrame:
    """Return an equivalent event log in which the events of ``skewed_segments`` are merged in chunks."""
    key = xxhash64("conv_id", "segment").alias("key")
    keyed = events.select("*", key)
    skewed_keys = broadcast_ids_if_small(skewed_segments.select(key))
    chunks = keyed.join(skewed_keys, "key", "left_semi").groupBy(
        *_MESSAGE_KEY, expr(f"seq div {EVENTS_PER_CHUNK}")
    )
    non_skewed = keyed.join(skewed_keys, "key", "left_anti").drop("key")
    return non_skewed.unionByName(
        chunks.agg(_merge_events()).select(*_MESSAGE_KEY, "event.*")
    )


def _with_single_segment_flag(messages: DataFrame, segments: DataFrame) -> DataFrame:
    """Add ``is_whole``, which flags messages whose conversation has only one segment in ``segments``."""
    key = xxhash64("conv_id")
    split = broadcast_ids_if_small(
        segments.groupBy(key.alias("split")).count().filter("count > 1").select("split")
    )
    return (
        messages.join(split, key == col("split"), "left")
        .withColumn("is_whole", isnull("split"))
        .drop("split")
    )


def reconstruct_messages(
    events: DataFrame,
    segment_turns: int = TURNS_PER_SEGMENT,
    segment_events: int = SKEWED_SEGMENT_EVENTS,
) -> DataFrame:
    """Replay the event log and return the final state of each message.

    The output columns are ``conv_id``, ``segment``, ``turn``, ``role``, ``text`` and ``is_whole``. A ``segment`` is a
    range of ``segment_turns`` turns, and ``is_whole`` guarantees that the conversation has only one segment.

    Each message takes its latest non-null role, or an empty string if it has none. Null text is treated as empty.
    Ties on ``seq`` are broken by putting deltas last, then by kind, role and text. A null ``conv_id`` is treated as a
    regular conversation. Other columns and invalid events (see :func:`get_invalid_events`) are ignored, and empty
    input gives empty output. ``segment_events`` only affects how the work is distributed, never the result.
    """
    valid_events = events.filter(_is_valid_event()).select(
        "conv_id",
        floor(col("turn") / segment_turns).alias("segment"),
        "turn",
        col("seq").cast("long"),
        "kind",
        col("role").cast("string"),
        coalesce("text", lit("")).alias("text"),
    )
    segments = checkpoint(valid_events.groupBy("conv_id", "segment").count())
    message_window = Window.partitionBy(*_MESSAGE_KEY)
    effective_events = (
        _preaggregate_skewed_segments(
            valid_events, segments.filter(col("count") > segment_events)
        )
        .repartition("conv_id", "segment")
        .withColumns(
            {
                "replaced_at": F.max(when(col("kind") != DELTA, col("seq"))).over(
                    message_window
                ),
                "named_at": F.max(when(col("role").isNotNull(), col("seq"))).over(
                    message_window
                ),
            }
        )
        .filter("replaced_at IS NULL OR seq >= replaced_at OR seq = named_at")
    )
    non_deleted = (
        effective_events.groupBy(*_MESSAGE_KEY)
        .agg(_merge_events())
        .filter(col("event.kind") != DELETE)
    )
    messages = non_deleted.select(
        *_MESSAGE_KEY, coalesce("event.role", lit("")).alias("role"), "event.text"
    )
    return _with_single_segment_flag(messages, segments)


def render_segments(
    messages: DataFrame, template: ChatTemplate = ROLE_TAG_TEMPLATE
) -> DataFrame:
    """Render each segment from :func:`reconstruct_messages` as one row with ``n_turns``, ``text`` and ``loss_spans``.

    Concatenating the segment texts in order gives the full conversation; most conversations have a single segment.
    Each span holds the zero-based ``start`` and the ``length``, in code points, of one message from the trained role.
    """
    header = concat(
        lit(template.turn_start), template.escape(col("role")), lit(template.role_end)
    )
    parts = messages.withColumns(
        {"heading": header, "body": template.escape(col("text"))}
    )
    turn_text = concat("heading", "body", lit(template.turn_end))
    turn_end_offset = F.sum(length(turn_text)).over(
        Window.partitionBy("conv_id", "segment").orderBy("turn")
    )
    with_offsets = parts.withColumn(
        "start", turn_end_offset - len(template.turn_end) - length("body")
    )
    span = when(
        col("role") == template.trained_role,
        struct("start", length("body").alias("length")),
    )
    turns = sort_array(collect_list(struct("turn", turn_text.alias("text"))))
    return with_offsets.groupBy("conv_id", "segment", "is_whole").agg(
        count("*").alias("n_turns"),
        array_join(turns["text"], "").alias("text"),
        sort_array(collect_list(span)).alias("loss_spans"),
    )


def summarise_rendered_conversations(
    segments: DataFrame, template: ChatTemplate = ROLE_TAG_TEMPLATE
) -> DataFrame:
    """Compute counts and checksums for each rendered conversation, for reconciliation against the source.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline, and ``loss_sha256`` hashes the
    text covered by the loss mask. Single-segment conversations are hashed before the shuffle. SHA-256 digests cannot
    be combined, so unlike :func:`render_segments`, this audit concatenates the segments of a longer conversation and
    requires the result to fit in a single value.
    """

    def hash_if(condition: Column, text: Column) -> Column:
        return when(condition, sha2(text, 256)).otherwise(text)

    is_single_segment = col("is_whole")
    turns = template.parse(col("text"))
    parsed = segments.withColumns(
        {
            "turns": transform(
                turns,
                lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n")),
            ),
            "trained": template.under_mask(col("text"), col("loss_spans")),
        }
    )
    part = struct(
        "segment",
        hash_if(is_single_segment, array_join("turns", "")).alias("turns"),
        hash_if(is_single_segment, col("trained")).alias("trained"),
    )
    conversations = parsed.groupBy("conv_id", "is_whole").agg(
        sort_array(collect_list(part)).alias("parts"),
        F.sum(size("turns")).alias("n_turns"),
        F.sum(length("trained")).alias("loss_chars"),
        F.sum(length("text")).alias("formatted_chars"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        hash_if(~is_single_segment, array_join("parts.turns", "")).alias(
            "turns_sha256"
        ),
        "loss_chars",
        hash_if(~is_single_segment, array_join("parts.trained", "")).alias(
            "loss_sha256"
        ),
        "formatted_chars",
    )
