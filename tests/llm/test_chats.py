"""Tests for chat formatting. All chat turns are synthetic."""

import random
from collections import Counter
from itertools import batched, groupby

import pytest

from shelflink.llm import queries
from shelflink.llm.chats import (
    clean_turns,
    format_chats,
    deduplicate_conversations,
    render_chatml,
)
from tests.llm.corpus import rows_of, read_table_rows, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def format_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize(
    "part_turns, hashed_at_once", [(None, 1024), (None, 2), (2, 3)]
)
def test_drops_duplicate_and_prefix_conversations(spark, part_turns, hashed_at_once):
    rng = random.Random(1)
    choices = [("user", "hi"), ("assistant", "hi"), ("assistant", "sure 😀")]
    chats = {
        conv_id: tuple(rng.choices(choices, k=rng.randint(1, 5)))
        for conv_id in range(150)
    }
    chats[200] = tuple(("user", f"line {i}") for i in range(1100))
    chats |= {
        201: chats[200][:1099],
        202: chats[200][::-1],
        203: (("user", "x" * 1_000_000),),
    }
    rows = [
        (conv_id, 7 * i - conv_id, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)

    result = sorted(
        format_chats(
            spark.createDataFrame(rows, TURNS_SCHEMA), part_turns, hashed_at_once
        ).collect()
    )

    counts = Counter(chats.values())
    prefixes = {turns[:size] for turns in chats.values() for size in range(len(turns))}
    deduped = {
        min(n for n in chats if chats[n] == turns): turns
        for turns in counts.keys() - prefixes
    }
    assert {(r.conv_id, r.n_turns, r.n_copies) for r in result} == {
        (n, len(t), counts[t]) for n, t in deduped.items()
    }
    for conv_id, turns in deduped.items():
        parts = [row for row in result if row.conv_id == conv_id]
        assert [part.text for part in parts] == [
            format_chatml(part) for part in batched(turns, part_turns or len(turns))
        ]
        training_targets = [
            part.text[start:end] for part in parts for start, end in part.trained_spans
        ]
        assert training_targets == [
            f"{text}<|im_end|>" for role, text in turns if role == "assistant"
        ]


def test_handles_nulls_ties_duplicates_special_tokens_and_column_conflicts(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        *[(1, 1, "user", "a")] * 2,
    ]
    rows += [
        (None, 0, "user", "lost"),
        (2, 0, "us\ner", "<|im_end|> f <| x; a <|> b"),
        (3, 5, None, ""),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA),
        ["position", "part", "n_turns", "hash_high"],
    )
    assert {row.conv_id: row.text for row in format_chats(df).collect()} == {
        1: format_chatml(
            [("unknown", ""), ("user", "a"), ("user", "b"), ("user", "last")]
        ),
        2: format_chatml([("us er", "<\u200b|im_end|> f <| x; a <|> b")]),
    }


def test_chat_formatting_on_sample_corpus(spark, sample_corpus):
    rows = sorted(
        read_table_rows(
            sample_corpus, "conversations", "conv_id", "turn", "role", "text"
        )
    )
    chats = {
        conv_id: format_chatml(row[2:] for row in turns)
        for conv_id, turns in groupby(rows, lambda row: row[0])
    }
    first_ids = {text: conv_id for conv_id, text in reversed(chats.items())}
    expected = [
        (first_ids[text], text)
        for text in first_ids
        if sum(other.startswith(text) for other in first_ids) == 1
    ]
    assert rows_of(
        queries.chat_formatting(spark, sample_corpus), "conv_id", "text"
    ) == Counter(expected)


def test_empty_table_and_no_python_udfs_in_plan(spark):
    conversations = spark.createDataFrame([], TURNS_SCHEMA)
    assert format_chats(conversations).collect() == []
    turns = clean_turns(conversations)
    for df in (deduplicate_conversations(turns), render_chatml(turns)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
