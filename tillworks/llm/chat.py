"""Convert conversation logs into training transcripts using only DataFrame functions.

Services often log a conversation again after every reply, which would duplicate its early turns in
the training data. A rolling hash over each conversation's turns identifies logs that are a prefix
of a longer one. They are dropped by an anti-join on those hashes, before any text is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    floor,
    length,
    lit,
    md5,
    replace,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillworks.llm.arrays import let, prefix_sums
from tillworks.llm.steps import lookup, stored
from tillworks.operators.ordering import (
    apply_window_steps,
    group_aggregate,
    running_total,
)
from tillworks.operators.skew import join_before_grouping

# Sort order of roles that share a turn number. Unlisted roles sort first.
ROLE_ORDER = ("system", "user", "assistant", "tool")

_TURN_COLUMNS = ["conv_id", "slot", "content"]
_PREFIX_KEY = ["position", "hash_a", "hash_b"]


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: `opening`, role, `after_role`, text, `closing`, `between`."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    between: str = "\n"
    trained_role: str = "assistant"

    def head(self, role: Column) -> Column:
        return concat(lit(self.opening), self._defused(role), lit(self.after_role))

    def body(self, text: Column) -> Column:
        return concat(self._defused(text), lit(self.closing))

    def _defused(self, content: Column) -> Column:
        """Escape template markers by inserting a space, so that content cannot inject a turn."""
        for marker in (self.opening, self.closing):
            if len(marker) > 1:
                content = replace(
                    content, lit(marker), lit(f"{marker[0]} {marker[1:]}")
                )
        return content


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Deduplicate and render the conversations in `turns` (conv_id, turn, role, text).

    Conversations that are a prefix of a longer one are dropped, and among exact duplicates the
    lowest conv_id is kept. Comparison uses the sequence of roles and texts, not turn numbers.
    Returns conv_id, `part`, `n_turns`, `text` and `trained_spans`, the (start, end) code point
    offsets of the trained role's messages. Each conversation is one row, unless it exceeds
    `turns_per_part` and is split into consecutive parts numbered from 0.

    Turns are ordered by number (nulls first), then by `ROLE_ORDER`, then by content hash. Duplicate
    rows count once. A null role becomes "unknown" and a null text becomes empty. Rows with a null
    conv_id are dropped. Empty input returns no rows. Other columns are ignored.
    """
    turns = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    content_hash = unhex(md5(concat_ws(" ", length("role"), "role", "text")))
    role_rank = array_position(lit(list(ROLE_ORDER)), col("role"))
    sort_key = struct("turn", role_rank.alias("speaker"))
    turns = turns.withColumns({"content": content_hash, "slot": sort_key})
    prefixes = _compute_prefix_hashes(turns)
    redundant_ids = lookup(_find_redundant_conversations(prefixes))

    # Only turns after a conversation's first part need a lookup entry; the rest default to part 0.
    part = floor((col("position") - 1) / turns_per_part).alias("part")
    part_lookup = lookup(prefixes.select(*_TURN_COLUMNS, part).filter(col("part") > 0))
    retained_turns = join_before_grouping(turns, redundant_ids, "conv_id", "left_anti")
    turns_with_part = retained_turns.join(part_lookup, _TURN_COLUMNS, "left").fillna(
        0, "part"
    )
    rendered_turn = struct(
        "slot",
        "content",
        template.head(col("role")).alias("head"),
        template.body(col("text")).alias("body"),
        (col("role") == template.trained_role).alias("trained"),
    )
    sorted_turns = sort_array(collect_set(rendered_turn))
    parts = turns_with_part.groupBy("conv_id", "part").agg(sorted_turns.alias("turns"))
    texts = transform(
        "turns", lambda t: concat(t["head"], t["body"], lit(template.between))
    )
    return parts.select(
        "conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        array_join(texts, "").alias("text"),
        _training_spans(col("turns"), len(template.between)).alias("trained_spans"),
    )


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Return each distinct turn with its 1-based position and two rolling prefix hashes."""
    counts = {
        "position": running_total(lit(1)),
        "n_turns": group_aggregate(F.sum, lit(1)),
    }
    rolling_hashes = {
        name: running_total(
            xxhash64(lit(name), "position", "content").cast("decimal(20, 0)")
        )
        for name in _PREFIX_KEY[1:]
    }
    distinct_turns = stored(turns.select(_TURN_COLUMNS).distinct())
    return stored(
        apply_window_steps(
            distinct_turns,
            counts,
            rolling_hashes,
            by=["conv_id"],
            order=["slot", "content"],
        )
    )


def _find_redundant_conversations(prefixes: DataFrame) -> DataFrame:
    """Find conversations that are a prefix of a longer one or duplicate one with a lower id."""
    is_last_turn = col("position") == col("n_turns")
    full_hashes = (
        prefixes.filter(is_last_turn)
        .groupBy(_PREFIX_KEY)
        .agg(F.min("conv_id").alias("conv_id"))
    )
    proper_prefixes = prefixes.filter(~is_last_turn).select(_PREFIX_KEY).distinct()
    maximal = full_hashes.join(proper_prefixes, _PREFIX_KEY, "left_anti")
    return (
        prefixes.filter(is_last_turn)
        .join(maximal, "conv_id", "left_anti")
        .select("conv_id")
    )


def _training_spans(turns: Column, separator_len: int) -> Column:
    def build_span(turn: Column, start: Column, next_start: Column) -> Column:
        bounds = (start + length(turn["head"])).alias("start"), (
            next_start - separator_len
        ).alias("end")
        return when(turn["trained"], struct(*bounds))

    lengths = transform(
        turns, lambda turn: length(turn["head"]) + length(turn["body"]) + separator_len
    )
    spans = let(
        prefix_sums(lengths),
        lambda starts: transform(
            turns, lambda turn, i: build_span(turn, starts[i], starts[i + 1])
        ),
    )
    return array_compact(spans)
