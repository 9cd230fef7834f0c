"""Format chat logs as training text, dropping snapshots that are a prefix of a longer conversation.

Services often re-log the entire conversation after every turn. Only built-in DataFrame functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.staging import Stage, staging, stored
from riskloom.operators.skew import join_lookup

PART_KEYS = ["conv_id", "part"]
# Two 64-bit hashes with different seeds form a 128-bit hash.
HASH_LANES = ("low", "high")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``before_role`` + role + ``before_text`` + text + ``after_text``. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), dropping prefixes of longer ones.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies`` (the number of identical conversations, of which the
    smallest id is kept), ``text`` and ``loss_spans`` (end-exclusive code point ranges of the trained role's messages).
    Each conversation is one row unless its turn numbers cross a multiple of ``turns_per_part``, in which case it is
    split into parts so that no task collects an unbounded conversation. Conversations are always compared in full.

    Comparisons use only the relative order of turn numbers. Nulls sort first and ties are broken by role, then text.
    Duplicate rows count once, null text is treated as empty and a null role becomes ``unknown``. Rows with a null
    ``conv_id`` are dropped. Other columns are ignored, and empty input produces an empty result.
    """
    turns = turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        F.expr(f"coalesce(CAST(turn AS bigint), 0) div {turns_per_part}").alias("part"),
        F.col("turn").cast("bigint"),
        F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    with staging(turns.sparkSession) as stage:
        prefixes = stage(_prefix_hashes(turns, stage))
        deduplicated = stage(_drop_prefix_conversations(prefixes))
        retained_parts = stored(
            join_lookup(
                prefixes.filter("place = 0").select(PART_KEYS), deduplicated, "conv_id"
            )
        )
    return _render_parts(
        _collect_turns(turns.join(retained_parts, PART_KEYS), "n_copies"), template
    )


def _collect_turns(turns: DataFrame, *extra_keys: str) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_set(F.struct("turn", "role", "text")))
    return turns.groupBy(*PART_KEYS, *extra_keys).agg(sorted_turns.alias("turns"))


def _prefix_hashes(turns: DataFrame, stage: Stage) -> DataFrame:
    """Hash the conversation prefix ending at each turn, as a running XOR of turn hashes salted by position.

    The running XOR is computed within each part, then combined with earlier parts via a window over one row per part.
    """
    content_hashes = F.transform(
        "turns", lambda turn: F.unhex(F.md5(F.to_json(F.array(turn.role, turn.text))))
    )
    parts = stage(
        _collect_turns(turns).select(
            *PART_KEYS,
            content_hashes.alias("contents"),
            F.size("turns").alias("n_turns"),
        )
    )
    conv_window = Window.partitionBy("conv_id").orderBy("part")
    preceding_parts = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    part_offsets = parts.select(
        *PART_KEYS,
        F.coalesce(F.sum("n_turns").over(preceding_parts), F.lit(0)).alias("start"),
        F.isnull(F.lead("part").over(conv_window)).alias("is_last_part"),
    )
    exploded = parts.join(part_offsets, PART_KEYS).select(
        "*", F.posexplode("contents").alias("place", "content")
    )
    salted_hashes = [
        F.xxhash64(F.lit(lane), F.col("start") + F.col("place"), "content").alias(lane)
        for lane in HASH_LANES
    ]
    turn_hashes = stage(
        exploded.select(
            *PART_KEYS,
            "place",
            F.expr("is_last_part AND place = n_turns - 1 AS is_whole"),
            *salted_hashes,
        )
    )
    carry_hashes = turn_hashes.groupBy(PART_KEYS).agg(
        *[F.bit_xor(lane).alias(lane) for lane in HASH_LANES]
    )
    carry_hashes = carry_hashes.select(
        *PART_KEYS,
        *[
            F.coalesce(F.bit_xor(lane).over(preceding_parts), F.lit(0)).alias(
                f"carried_{lane}"
            )
            for lane in HASH_LANES
        ],
    )
    running_window = (
        Window.partitionBy(PART_KEYS)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_hashes = [
        F.bit_xor(lane)
        .over(running_window)
        .bitwiseXOR(F.col(f"carried_{lane}"))
        .alias(lane)
        for lane in HASH_LANES
    ]
    return turn_hashes.join(carry_hashes, PART_KEYS).select(
        *PART_KEYS, "place", "is_whole", *running_hashes
    )


def _drop_prefix_conversations(prefixes: DataFrame) -> DataFrame:
    """Deduplicate conversations and drop those that are a proper prefix of another.

    Both sides of the anti-join are unique by hash, so a common prefix or conversation cannot create a hot key.
    """
    by_full_hash = prefixes.filter("is_whole").groupBy(*HASH_LANES)
    unique_conversations = by_full_hash.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    proper_prefixes = prefixes.filter("NOT is_whole").select(*HASH_LANES).distinct()
    return unique_conversations.join(
        proper_prefixes, list(HASH_LANES), "left_anti"
    ).select("conv_id", "n_copies")


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_header(turn: Column) -> Column:
        return F.concat(
            F.lit(template.before_role), turn.role, F.lit(template.before_text)
        )

    def render_body(turn: Column) -> Column:
        return F.concat(turn.text, F.lit(template.after_text))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.length + F.length(render_header(turn))
        end = start + F.length(render_body(turn))
        appended_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn.role == template.trained_role, appended_spans).otherwise(
            acc.spans
        )
        return F.struct(end.alias("length"), spans.alias("spans"))

    initial_acc = F.expr(
        "struct(0L AS length, CAST(array() AS array<struct<start: bigint, end: bigint>>) AS spans)"
    )
    return parts.select(
        *PART_KEYS,
        F.size("turns").cast("bigint").alias("n_turns"),
        "n_copies",
        F.array_join(
            F.transform(
                "turns", lambda turn: F.concat(render_header(turn), render_body(turn))
            ),
            "",
        ).alias("text"),
        F.aggregate(
            "turns", initial_acc, accumulate_spans, lambda acc: acc.spans
        ).alias("loss_spans"),
    )
