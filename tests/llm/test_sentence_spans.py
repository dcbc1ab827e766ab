import re
from collections import Counter

import pytest

from shelflink.llm import queries
from shelflink.llm.sentence_spans import find_duplicate_sentences
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    TextGenerator,
    assert_extra_columns_preserved,
    lower,
    rows_of,
    read_table_rows,
    with_conflicting_columns,
)


def split_into_sentences(text):
    """Return the leading whitespace, followed by each sentence with its trailing whitespace."""
    parts = [""]
    for part in re.split(
        r"(?<=[.!?])(?=\s)|(?=\n)|(?<=[。！？])", text, flags=re.ASCII
    ):
        content = part.lstrip(" \t\n\x0b\x0c\r")
        parts[-1] += part[: len(part) - len(content)]
        parts += [content] if content else []
    return parts


def expected_dedup_results(rows, n_sentences, min_bytes):
    """Yield ``(doc_id, text)`` with duplicate sentence spans removed by brute force.

    Also checks longer spans that reach ``min_bytes``, which must not find duplicates that their subspans miss.
    """

    def iter_spans(sentences):
        keys = [b"".join(lower(sentence).encode().split()) for sentence in sentences]
        for start in range(len(keys) - n_sentences + 1):
            yield tuple(keys[start : start + n_sentences]), start, start + n_sentences
        for start in range(len(keys)):
            for stop in range(start + 1, len(keys) + 1):
                size = sum(map(len, keys[start:stop]))
                if size >= min_bytes and stop - start >= n_sentences:
                    yield tuple(keys[start:stop]), start, stop
                    break
                if size >= 2 * min_bytes > size - len(keys[stop - 1]):
                    yield tuple(keys[start:stop]), start, stop
        for stop in range(len(keys) + 1):
            for start in range(stop - n_sentences, -1, -1):
                if sum(map(len, keys[start:stop])) >= min_bytes:
                    yield tuple(keys[start:stop]), start, stop
                    break

    split_docs = [(doc_id, *split_into_sentences(text or "")) for doc_id, text in rows]
    first_seen = {}
    for doc_id, _, *sentences in split_docs:
        for key, start, _ in iter_spans(sentences) if doc_id is not None else ():
            first_seen[key] = min(first_seen.get(key, (doc_id, start)), (doc_id, start))
    for doc_id, leading_whitespace, *sentences in split_docs:
        duplicate_spans = [
            range(a, b)
            for key, a, b in iter_spans(sentences)
            if doc_id is not None and first_seen[key] < (doc_id, a)
        ]
        removed_indices = set().union(*duplicate_spans)
        yield doc_id, leading_whitespace + "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed_indices
        )


@pytest.mark.parametrize(
    "n_sentences, min_bytes, shard_bytes", [(3, 80, 1 << 20), (2, 6, 2000)]
)
def test_dedup_matches_brute_force(spark, n_sentences, min_bytes, shard_bytes):
    generator = TextGenerator(6)
    passage = generator.prose(9)
    cjk_text = "今日は晴れです。明日は雨ですか？いいえ！雪が降ります。寒いです。" * 2
    texts = [generator.prose(generator.random.randint(1, 9)) for _ in range(20)]
    texts += [
        f"{generator.prose(2)} {passage[k:]} {generator.prose(2)}"
        for k in range(0, 200, 10)
    ]
    texts += [
        f" \n{passage.upper()}\r\n\n",
        passage.replace(" ", "  "),
        f"{texts[0]} Ah! " * 4,
        cjk_text,
        "雨。" + cjk_text,
    ]
    texts += [
        generator.prose(2000) + " " + passage,
        "A. B. C. D.",
        "A. B. C. D.",
        *[generator.words(60)] * 2,
    ]
    rows = [
        *zip(generator.random.sample(range(500), len(texts)), texts),
        *EDGE_CASE_ROWS,
    ]
    rows += [*[(-9, texts[1])] * 2, (None, passage)]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), ["first", "start", "n_removed"]
    )

    report_df = find_duplicate_sentences(
        docs_df, n_sentences, 2 * min_bytes, shard_bytes
    ).report()

    assert rows_of(report_df.selectExpr("doc_id", "string(kept_bytes)")) == Counter(
        expected_dedup_results(rows, n_sentences, min_bytes)
    )
    assert_extra_columns_preserved(report_df)


def test_deduplicates_shared_passage_regardless_of_sentence_length(spark):
    generator = TextGenerator(7)
    boilerplate = (
        "Click here to subscribe. Share this article now. All rights reserved. "
    )
    passage = generator.prose(8)
    unique_texts = [
        f"{generator.prose(2)} Yes. No. {generator.prose(2)} " for _ in range(3)
    ]
    texts = [boilerplate + text + passage for text in unique_texts]
    docs_df = spark.createDataFrame(enumerate([*texts, passage]), DOCS_SCHEMA)
    assert rows_of(find_duplicate_sentences(docs_df).apply()) == Counter(
        [(0, texts[0]), (1, unique_texts[1]), (2, unique_texts[2])]
    )


@pytest.mark.parametrize(
    "sizes", [(203, 91, 68), (91, 203, 12), (100, 9, 8, 7, 6), (203,)]
)
def test_embedded_duplicate_passage_is_fully_removed(spark, sizes):
    generator = TextGenerator(8)
    passage = "".join(
        f"{letter * (size - 1)}. " for letter, size in zip("abcde", sizes)
    )
    unique_parts = [(f"{generator.prose(4)} ", generator.prose(4)) for _ in range(3)]
    docs_df = spark.createDataFrame(
        [(i, passage.join(parts)) for i, parts in enumerate(unique_parts)], DOCS_SCHEMA
    )
    expected = [
        (0, passage.join(unique_parts[0])),
        (1, "".join(unique_parts[1])),
        (2, "".join(unique_parts[2])),
    ]
    assert rows_of(find_duplicate_sentences(docs_df).apply()) == Counter(expected)


def test_report_matches_reference_on_sample_corpus(spark, sample_corpus):
    expected = expected_dedup_results(
        read_table_rows(sample_corpus, "documents", "doc_id", "text"), 3, 80
    )
    assert rows_of(
        queries.sentence_span_dedup(spark, sample_corpus), "doc_id", "text"
    ) == Counter(expected)


def test_empty_table_and_texts_without_sentences(spark):
    assert (
        find_duplicate_sentences(spark.createDataFrame([], DOCS_SCHEMA))
        .report()
        .collect()
        == []
    )
    assert rows_of(
        find_duplicate_sentences(
            spark.createDataFrame(EDGE_CASE_ROWS[:3], DOCS_SCHEMA)
        ).apply()
    ) == Counter(EDGE_CASE_ROWS[:3])
