"""Conversion of chat logs to training text, using only built-in Spark functions.

A chat service that logs each request stores a new snapshot of the conversation after every exchange. Training on all
snapshots would repeat the early turns many times, so only conversations that are not a prefix of another are rendered.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    col,
    collect_list,
    concat,
    count,
    equal_null,
    expr,
    isnull,
    lag,
    left,
    length,
    lit,
    replace,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from shelflink.llm.frames import freeing_shuffles
from shelflink.operators.joins import lookup_join
from shelflink.operators.ranking import number_rows
from shelflink.storage.scratch import (
    materialize,
    scratch_path,
    scratch_scope,
    write_table,
)

# ChatML special tokens.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_HASH_COLUMNS = ["hash_high", "hash_low"]
_PREFIX_CHARS = 8


def clean_turns(conversations: DataFrame) -> DataFrame:
    """Select ``conv_id``, ``turn``, ``role`` and ``text``, dropping rows with a null ``conv_id``.

    A null role becomes ``unknown`` and a null text becomes an empty string.
    """
    valid_turns = conversations.filter("conv_id IS NOT NULL")
    return valid_turns.selectExpr(
        "conv_id",
        "turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
    )


def _order() -> Column:
    """Build a compact sort key that identifies a turn within its conversation, to avoid shuffling the full text."""
    hashes = (
        xxhash64(lit(name), "role", length("role"), "text").alias(name)
        for name in _HASH_COLUMNS
    )
    text_prefix = left("text", lit(_PREFIX_CHARS)).alias("opening")
    return struct(
        isnull("turn").alias("is_last"), "turn", "role", text_prefix, *hashes
    ).alias("order")


def deduplicate_conversations(
    turns: DataFrame, hash_chunk_size: int = 1024
) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_copies`` for conversations that are not a prefix of a longer one.

    Among exact duplicates, the smallest id is kept. The rolling hash of a prefix is the XOR of its turns' 128-bit
    hashes of position, role and text. It is computed within chunks of ``hash_chunk_size`` turns and combined with the
    hash of the preceding chunks, so that a long conversation is distributed across tasks.
    """
    numbered_turns = number_rows(
        turns.select("conv_id", _order()).distinct(), ["conv_id"], ["order"]
    )
    hashes = (
        xxhash64("position", f"order.{name}").alias(name) for name in _HASH_COLUMNS
    )
    turn_hashes = numbered_turns.select(
        "conv_id", "position", expr(f"position DIV {hash_chunk_size} AS part"), *hashes
    )
    xor_aggs = [bit_xor(name).alias(name) for name in _HASH_COLUMNS]
    chunk_hashes = materialize(
        turn_hashes.groupBy("conv_id", "part").agg(
            *xor_aggs, count("*").alias("n_turns")
        )
    )

    def xor_preceding(name: str, window: Window) -> Column:
        return bit_xor(name).over(window).bitwiseXOR(col(name))

    chunk_window = Window.partitionBy("conv_id").orderBy("part")
    turn_window = Window.partitionBy("conv_id", "part").orderBy("position")
    preceding_hashes = chunk_hashes.select(
        "conv_id",
        "part",
        *(
            xor_preceding(name, chunk_window).alias(f"carried_{name}")
            for name in _HASH_COLUMNS
        ),
    )
    prefix_hashes = turn_hashes.join(preceding_hashes, ["conv_id", "part"]).select(
        *(
            xor_preceding(name, turn_window)
            .bitwiseXOR(col(f"carried_{name}"))
            .alias(name)
            for name in _HASH_COLUMNS
        )
    )
    conversation_hashes = chunk_hashes.groupBy("conv_id").agg(
        *xor_aggs, F.sum("n_turns").alias("n_turns")
    )
    deduplicated = conversation_hashes.groupBy(*_HASH_COLUMNS, "n_turns").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    return deduplicated.join(
        prefix_hashes.distinct(), _HASH_COLUMNS, "left_anti"
    ).select("conv_id", "n_turns", "n_copies")


def _escape_special_tokens(text: Column) -> Column:
    for token in (TURN_START, TURN_END):
        text = replace(text, lit(token), lit(token.replace("<", "<\u200b")))
    return text


def render_chatml(
    turns: DataFrame, key: Sequence[str] = ("conv_id",), trained_role: str = "assistant"
) -> DataFrame:
    """Render the turns for each ``key`` as ChatML ``text``, with its ``trained_spans``.

    Each span holds the ``start`` and ``end`` character offsets of a ``trained_role`` message, including the end token.
    """
    turn_window = Window.partitionBy(*key).orderBy("order")
    ordered_turns = turns.withColumn("order", _order()).withColumn(
        "order_before", lag("order").over(turn_window)
    )
    header = concat(
        lit(TURN_START), _escape_special_tokens(translate("role", "\n", " ")), lit("\n")
    )
    body = concat(_escape_special_tokens(col("text")), lit(TURN_END))
    rendered_turns = ordered_turns.filter(
        ~equal_null("order", "order_before")
    ).withColumns({"written": concat(header, body, lit("\n")), "n_body": length(body)})
    span = struct((col("end") - col("n_body")).alias("start"), "end")
    with_offsets = rendered_turns.withColumn(
        "end", F.sum(length("written")).over(turn_window) - 1
    )
    return with_offsets.groupBy(*key).agg(
        array_join(
            sort_array(collect_list(struct("end", "written")))["written"], ""
        ).alias("text"),
        sort_array(collect_list(when(col("role") == trained_role, span))).alias(
            "trained_spans"
        ),
    )


def format_chats(
    conversations: DataFrame,
    turns_per_part: int | None = None,
    hash_chunk_size: int = 1024,
) -> DataFrame:
    """Deduplicate and render the conversations in a table of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per maximal conversation, regardless of length: ``conv_id``, ``n_turns``, ``n_copies``, ``text``
    and ``trained_spans``. If a conversation may be too large for one row, set ``turns_per_part`` to get one row per
    ``part`` of that many turns.

    Turns are sorted by ``turn`` (nulls last), then by role, text prefix and hash. Duplicate rows count once; see
    ``clean_turns`` for null handling. Texts are not truncated or modified, except that the two special tokens are
    escaped with a zero-width space after their ``<``, so that content cannot inject another turn. Other columns are
    dropped, and empty input produces no rows.
    """
    spark = conversations.sparkSession
    turns = clean_turns(conversations)
    path = scratch_path(spark)
    with scratch_scope(spark), freeing_shuffles(spark):
        deduplicated = write_table(
            deduplicate_conversations(turns, hash_chunk_size), path
        )
    if turns_per_part is None:
        return render_chatml(
            turns.repartition("conv_id").join(deduplicated, "conv_id"),
            deduplicated.columns,
        )
    retained_turns = (
        lookup_join(turns, deduplicated, "conv_id")
        .distinct()
        .withColumn("order", _order())
    )
    with_parts = number_rows(retained_turns, ["conv_id"], ["order"]).withColumn(
        "part", expr(f"position DIV {turns_per_part}")
    )
    return render_chatml(with_parts, [*deduplicated.columns, "part"])
