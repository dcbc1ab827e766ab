import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflink.llm.suffix_arrays import build_lcp_array, build_suffix_array
from shelflink.llm.suffix_dedup import find_repeated_bytes
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    TextGenerator,
    assert_extra_columns_preserved,
    rows_of,
    with_conflicting_columns,
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab" * 20, b"\0" * 30]),
        max_size=30,
    ),
    st.integers(1, 70),
)
def test_suffix_and_lcp_arrays_match_naive_sort(parts, depth):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start : start + depth]
    )
    prefixes = [text[start : start + depth] for start in suffix_array]
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected


def expected_report_rows(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_seen = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - length + 1):
            first_seen.setdefault(text[start : start + length], doc_id)
    for doc_id, text in texts:
        starts = range(len(text) - length + 1) if doc_id is not None else ()
        removed_offsets = {
            i + k
            for i in starts
            if first_seen[text[i : i + length]] < doc_id
            for k in range(length)
        }
        shifted_offsets = {i + 1 for i in removed_offsets}
        spans = zip(
            sorted(removed_offsets - shifted_offsets),
            sorted(shifted_offsets - removed_offsets),
        )
        yield doc_id, len(text), len(removed_offsets), tuple(spans), bytes(
            b for i, b in enumerate(text) if i not in removed_offsets
        )


def collect_report_rows(duplicates):
    return Counter(
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            tuple(map(tuple, row.removed_spans)),
            bytes(row.kept_bytes),
        )
        for row in duplicates.report().collect()
    )


def corpus():
    generator = TextGenerator(1)
    passage = generator.prose(8)
    line = generator.words(7)
    texts = [generator.prose(generator.random.randint(1, 12)) for _ in range(40)]
    texts += [
        f"{generator.prose(2)} {passage[k:-k]} {generator.prose(1)}"
        for k in range(1, 90, 6)
    ]
    texts += [
        f"{generator.sentence()} {line} {generator.sentence()}" for _ in range(40)
    ]
    texts += [texts[3]] * 10 + [
        generator.edited(texts[5], 2),
        passage * 3,
        "x" * 49,
        "x" * 50,
        "\0" * 70,
        "\0" * 60,
    ]
    texts += [
        f"{generator.prose(150)} {texts[7]} {generator.prose(100)} {texts[7]}",
        texts[9][:30],
        texts[9][30:],
    ]
    ids = generator.random.sample(range(1000), len(texts))
    return [
        *zip(ids, texts),
        *EDGE_CASE_ROWS,
        (-9, passage[:120]),
        (None, passage),
        (-9, passage[:120]),
        (2**62, texts[0]),
    ]


@pytest.mark.parametrize(
    "length, shard_bytes, crowd", [(50, 1 << 20, 2048), (50, 900, 3), (9, 3000, 8)]
)
def test_dedup_matches_brute_force(spark, length, shard_bytes, crowd):
    rows = corpus()
    duplicates = find_repeated_bytes(
        spark.createDataFrame(rows, DOCS_SCHEMA), length, shard_bytes, crowd
    )
    assert collect_report_rows(duplicates) == Counter(
        expected_report_rows(rows, length)
    )


def test_shuffle_count_is_independent_of_shard_count(spark):
    def count_shuffles(duplicates):
        return (
            duplicates.answers._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("Exchange")
        )

    generator = TextGenerator(3)
    rows = list(
        enumerate(
            [generator.words(15) for _ in range(1030)] + [generator.words(15)] * 3
        )
    )
    small_result, large_result = (
        find_repeated_bytes(spark.createDataFrame(subset, DOCS_SCHEMA), shard_bytes=400)
        for subset in (rows[-9:], rows)
    )
    assert (
        len(large_result.shards) == len(rows)
        and count_shuffles(large_result) == count_shuffles(small_result) > 0
    )
    assert collect_report_rows(large_result) == Counter(expected_report_rows(rows, 50))


def test_apply_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    shared_text = TextGenerator(2).words(20)
    rows = [
        (1, f"é{shared_text}é"),
        (2, f"Start ĩ{shared_text}è end"),
        (3, f"{shared_text}\n"),
    ]
    rows += [(4, None), (5, ""), (None, shared_text)]
    deduplicated_df = find_repeated_bytes(
        spark.createDataFrame(rows, DOCS_SCHEMA)
    ).apply()
    assert rows_of(deduplicated_df) == Counter([rows[0], (2, "Start  end"), *rows[3:]])


def test_empty_table_and_conflicting_columns(spark):
    assert (
        find_repeated_bytes(spark.createDataFrame([], DOCS_SCHEMA)).report().collect()
        == []
    )
    docs_df = with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_ROWS, DOCS_SCHEMA),
        ["N_bytes", "kept_bytes", "rows", "parcel"],
    )
    duplicates = find_repeated_bytes(docs_df)
    assert collect_report_rows(duplicates) == Counter(
        expected_report_rows(EDGE_CASE_ROWS, 50)
    )
    assert duplicates.apply().columns == docs_df.columns
    assert_extra_columns_preserved(duplicates.apply())
