"""Deduplicate logged conversations and render them for training, using only Spark SQL functions.

A chat service logs the full history with every reply, so most logged conversations are
snapshots: prefixes of a longer one. A 128-bit rolling hash identifies every prefix of every conversation,
and an anti-join keeps the conversations that are not a proper prefix of another. Deduplication shuffles
only digests; the text is shuffled once, for rendering.

The input has one row per turn: `conv_id`, `turn`, `role` and `text`. Other columns are ignored.
Turns are ordered by `turn` (nulls last), then by role and the SHA-256 of the text. Only their order
matters, not the turn numbers. Duplicate rows count once, a null role becomes "unknown", a null text
becomes an empty string, and rows with a null `conv_id` are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    col,
    collect_set,
    concat,
    exists,
    expr,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from scanlane.operators.skew import estimate_hot_keys, with_running_aggregates
from scanlane.sources.scratch import stage, staged_result

_HASH_COLUMNS = ("hash_high", "hash_low")


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters placed before a turn's role, between role and text, and after the text. Defaults to ChatML."""

    before: str = "<|im_start|>"
    between: str = "\n"
    after: str = "<|im_end|>\n"

    def render(self, turn: Column) -> Column:
        return concat(
            lit(self.before),
            turn["role"],
            lit(self.between),
            turn["text"],
            lit(self.after),
        )

    def has_marker(self, text: Column) -> Column:
        """Check whether the text contains a turn's start or end marker, ignoring whitespace around the marker."""
        markers = [
            lit(marker.strip())
            for marker in (self.before, self.after)
            if marker.strip()
        ]
        return (
            exists(array(*markers), lambda marker: text.contains(marker))
            if markers
            else lit(False)
        )


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    reply_roles: Sequence[str] = ("assistant",),
    part_turns: int | None = None,
) -> DataFrame:
    """Render each conversation that is not a prefix of a longer one, keeping the lowest id among duplicates.

    Returns `conv_id`, `part`, `n_turns` and `text`. By default a conversation is one row (part 0), regardless of length.
    If conversations are too long for one row, set `part_turns` to split them into parts of at most that many turns.

    Two more columns support training. `reply_spans` defines the loss mask: the character offsets in `text`
    (end exclusive) of the content and end marker of each turn whose role is in `reply_roles`.
    Roles and texts are not escaped, so `has_markers` flags rows in which one of them could inject a turn.
    """
    if part_turns is not None and part_turns < 1:
        raise ValueError("part_turns must be positive")
    turns = _extract_turns(conversations)
    prefixes = _compute_prefix_hashes(turns)
    maximal = _filter_maximal(prefixes)
    group_keys = ["conv_id"]
    if part_turns:
        turn_parts = prefixes.selectExpr(
            "conv_id", "turn_key", f"int((position - 1) div {part_turns}) as part"
        )
        turns = turns.join(
            stage(turn_parts.filter("part > 0")), ["conv_id", "turn_key"], "left"
        ).fillna({"part": 0})
        maximal = maximal.selectExpr(
            "conv_id",
            f"explode(sequence(0, int((n_turns - 1) div {part_turns}))) as part",
        )
        group_keys = ["conv_id", "part"]
    parts = turns.groupBy(*group_keys).agg(
        collect_set(struct("turn", "role", "text")).alias("turns")
    )
    keyed_turns = transform(
        "turns",
        lambda turn: struct(
            _turn_key(turn).alias("key"), template.render(turn).alias("text")
        ),
    )
    has_markers = exists(
        "turns",
        lambda turn: template.has_marker(turn["role"])
        | template.has_marker(turn["text"]),
    )
    rendered = parts.join(maximal, group_keys, "left_semi").withColumn(
        "ordered", sort_array(keyed_turns)
    )
    return rendered.select(
        "conv_id",
        "part" if part_turns else lit(0).alias("part"),
        size("turns").cast("bigint").alias("n_turns"),
        array_join(col("ordered.text"), "").alias("text"),
        _reply_spans(col("ordered"), template, reply_roles).alias("reply_spans"),
        has_markers.alias("has_markers"),
    )


def find_maximal_conversations(conversations: DataFrame) -> DataFrame:
    """Return `conv_id` and `n_turns` for the conversations that `format_chats` renders."""
    return _filter_maximal(_compute_prefix_hashes(_extract_turns(conversations)))


def _reply_spans(
    sorted_turns: Column, template: ChatTemplate, roles: Sequence[str]
) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        role = turn["key"]["role"]
        end = acc["end"] + length(turn["text"])
        start = acc["end"] + len(template.before) + length(role) + len(template.between)
        appended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(role.isin(list(roles)), appended).otherwise(acc["spans"])
        return struct(end.alias("end"), spans.alias("spans"))

    initial = expr(
        "struct(0L as end, cast(array() as array<struct<start: bigint, end: bigint>>) as spans)"
    )
    return aggregate(sorted_turns, initial, accumulate_spans)["spans"]


def _extract_turns(conversations: DataFrame) -> DataFrame:
    turns = conversations.filter("conv_id is not null").selectExpr(
        "conv_id",
        "turn",
        "coalesce(role, 'unknown') as role",
        "coalesce(text, '') as text",
    )
    return turns.withColumn("turn_key", _turn_key(struct("turn", "role", "text")))


def _turn_key(turn: Column) -> Column:
    """Build the key that identifies and orders a turn within its conversation."""
    return struct(
        turn["turn"].isNull().alias("unnumbered"),
        turn["turn"].alias("turn"),
        turn["role"].alias("role"),
        unhex(sha2(turn["text"], 256)).alias("digest"),
    )


@staged_result
def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute each turn's 1-based `position` and the hash of the conversation prefix that ends with it."""
    keys = stage(turns.select("conv_id", "turn_key").distinct())
    hot_keys = estimate_hot_keys(keys, ["conv_id"])
    numbered = with_running_aggregates(
        keys,
        ["conv_id"],
        ["turn_key"],
        hot=hot_keys,
        position=(F.sum, lit(1).cast("bigint")),
    )
    hash_aggs = {
        hash_col: (bit_xor, _turn_hash_term(hash_col)) for hash_col in _HASH_COLUMNS
    }
    return with_running_aggregates(
        numbered, ["conv_id"], ["turn_key"], hot=hot_keys, **hash_aggs
    )


def _turn_hash_term(hash_col: str) -> Column:
    """Return a turn's term in the rolling hash. It includes the position, so the XOR is order-sensitive."""
    return xxhash64(lit(hash_col), "position", "turn_key.role", "turn_key.digest")


def _filter_maximal(prefixes: DataFrame) -> DataFrame:
    distinct_conversations = (
        prefixes.groupBy("conv_id")
        .agg(F.max(struct("position", *_HASH_COLUMNS)).alias("last"))
        .groupBy("last.position", *(f"last.{hash_col}" for hash_col in _HASH_COLUMNS))
        .agg(F.min("conv_id").alias("conv_id"))
    )
    # XORing out a turn's term gives the hash of the preceding prefix, a proper prefix of that conversation.
    previous_hashes = (
        col(hash_col).bitwiseXOR(_turn_hash_term(hash_col)).alias(hash_col)
        for hash_col in _HASH_COLUMNS
    )
    proper_prefixes = (
        prefixes.filter("position > 1").select(*previous_hashes).distinct()
    )
    return distinct_conversations.join(
        proper_prefixes, list(_HASH_COLUMNS), "left_anti"
    ).selectExpr("conv_id", "position as n_turns")
