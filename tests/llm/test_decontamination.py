import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from shelflink.llm import bm25, queries
from shelflink.llm.decontamination import (
    drop_contaminated_documents,
    find_leaks,
    split_question_answer,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    TextGenerator,
    assert_extra_columns_preserved,
    rows_of,
    read_table_rows,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize(
    "threshold, block", [(0.1, 1), (0.3, 4), (0.5, 16), (0.99, 500)]
)
def test_wand_matches_exhaustive_scoring(threshold, block):
    rng = np.random.default_rng(block)
    docs = [rng.zipf(1.3, rng.integers(1, 30)) % 80 for _ in range(150)] + [
        np.arange(80)
    ]
    query_terms = [rng.zipf(1.2, rng.integers(1, 60)) % 80 for _ in range(200)]
    counts = np.array([np.bincount(doc, minlength=80) for doc in docs])
    idf = bm25.inverse_document_frequency((counts > 0).sum(axis=0), len(docs))
    lengths = counts.sum(axis=1, keepdims=True)
    weights = (
        idf
        * counts
        * (bm25.K1 + 1)
        / (counts + bm25.K1 * (1 - bm25.B + bm25.B * lengths / lengths.mean()))
    )
    scores = np.array(
        [
            weights[:, np.unique(query)].sum(axis=1) / weights.sum(axis=1)
            for query in query_terms
        ]
    )

    def get_row_indices(term_lists):
        return np.repeat(
            np.arange(len(term_lists)), [len(terms) for terms in term_lists]
        )

    index = bm25.Bm25Index(
        np.concatenate(docs), get_row_indices(docs), idf, lengths.mean(), block
    )
    hits = [
        hit
        for batch in index.search(
            get_row_indices(query_terms), np.concatenate(query_terms), threshold
        )
        for hit in zip(*batch)
    ]

    expected = [
        (query, doc, pytest.approx(scores[query, doc]))
        for query, doc in np.argwhere(scores >= threshold)
    ]
    assert sorted(hits) == expected and expected


def test_detects_reformatted_edited_and_partial_leaks(spark):
    generator = TextGenerator(10)
    items = [
        (item_id, generator.words(25), generator.words(12)) for item_id in range(30)
    ]
    items += [
        (30, generator.words(300), None),
        items[0],
        (31, None, None),
        (32, "the", "of"),
    ]
    items += [(None, generator.words(20), "")]

    def wrap_in_prose(*parts):
        return " ".join(f"{generator.prose(9)} {part}" for part in (*parts, ""))

    def get_item_text(item_id):
        return " ".join(items[item_id][1:])

    cases = [
        (wrap_in_prose(get_item_text(0)), [0]),
        (wrap_in_prose(get_item_text(1).upper().replace(" ", " — ")), [1]),
        (wrap_in_prose(generator.edited(get_item_text(2), 2)), [2]),
        (wrap_in_prose(items[3][1]), [3]),
        (wrap_in_prose(items[4][1], items[4][2], get_item_text(5)), [4, 5]),
        (wrap_in_prose(items[30][1]), [30]),
        (f"{generator.prose(20_000)} {get_item_text(6)}", [6]),
        (items[-1][1], [None]),
        (wrap_in_prose(" ".join(sorted(get_item_text(7).split()))), []),
        (wrap_in_prose(" ".join(items[8][1].split()[:6])), []),
        *((generator.prose(30), []) for _ in range(30)),
    ]
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(cases)] + EDGE_CASE_ROWS
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), ["leaks", "item_id", "question"]
    )
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)

    actual = {
        row.doc_id: row.leaks
        for row in find_leaks(docs, benchmark).collect()
        if row.leaks
    }

    expected = {
        doc_id: item_ids for doc_id, (_, item_ids) in enumerate(cases) if item_ids
    }
    assert {
        doc_id: [leak.item_id for leak in leaks] for doc_id, leaks in actual.items()
    } == expected
    assert (
        actual[0][0][1:] == pytest.approx((1, 1, 1))
        and actual[3][0][2:] == (1, 0)
        and actual[5][0][2:] == (1, None)
    )
    sharded = {
        row.doc_id: row.leaks
        for row in find_leaks(docs, benchmark, index_words=500).collect()
        if row.leaks
    }
    assert {
        doc_id: [pytest.approx(tuple(leak)) for leak in leaks]
        for doc_id, leaks in actual.items()
    } == {doc_id: [tuple(leak) for leak in leaks] for doc_id, leaks in sharded.items()}
    clean_docs = drop_contaminated_documents(docs, benchmark, index_words=1000)
    assert rows_of(clean_docs, "doc_id", "text") == Counter(
        row for row in rows if row[0] not in expected
    )
    assert clean_docs.dtypes == docs.dtypes
    assert_extra_columns_preserved(clean_docs)


def test_detects_question_only_answer_only_and_long_excerpt_leaks(spark):
    def make_words(prefix, start, stop):
        return " ".join(f"{prefix}{i}" for i in range(start, stop))

    items = [
        (0, make_words("a", 0, 50), make_words("b", 0, 10)),
        (1, make_words("c", 0, 11), make_words("d", 0, 50)),
    ]
    items += [
        (2, make_words("e", 0, 56), "yes"),
        (3, make_words("f", 0, 300), None),
        (4, make_words("f", 287, 400), None),
    ]
    cases = [
        (items[0][2], [0]),
        (items[1][1], [1]),
        (make_words("e", 5, 38), [2]),
        (make_words("f", 60, 230), [3]),
    ]
    cases += [
        (make_words("f", 287, 300), [3, 4]),
        ("yes", []),
        (f"{make_words('d', 43, 50)} {make_words('e', 0, 7)}", []),
    ]
    generator = TextGenerator(11)
    cases = [
        (f"{generator.prose(9)} {text} {generator.prose(9)}", item_ids)
        for text, item_ids in cases
    ]
    cases += [(make_words("f", 0, 12), []), (make_words("f", 12, 24), [])]
    docs = spark.createDataFrame(
        [(doc_id, text) for doc_id, (text, _) in enumerate(cases)], DOCS_SCHEMA
    ).coalesce(1)

    actual = {
        row.doc_id: row.leaks
        for row in find_leaks(
            docs, spark.createDataFrame(items, ITEMS_SCHEMA)
        ).collect()
    }

    assert [[leak.item_id for leak in actual[i]] for i in range(len(cases))] == [
        item_ids for _, item_ids in cases
    ]
    assert actual[0][0][1:] == pytest.approx((1, 0, 1)) and actual[4][0][
        1:
    ] == pytest.approx((1, 13 / 300, None))


def find_leaked_item_ids(spark, texts, items):
    docs = spark.createDataFrame(enumerate(texts), DOCS_SCHEMA)
    result = sorted(
        find_leaks(docs, spark.createDataFrame(items, ITEMS_SCHEMA)).collect()
    )
    return [[leak.item_id for leak in row.leaks] for row in result]


def test_detects_leaks_of_unsegmented_text_and_very_short_items(spark):
    question = "请问世界上最高的山峰叫什么名字，它位于哪两个国家的边界？"
    answer = "珠穆朗玛峰，位于中国和尼泊尔的边界。"
    texts = [
        question + answer,
        f"今天的测验是{question.replace('，', ', ')}大家都答对了",
        "世界上的国家很多。",
    ]
    texts += ["2 + 2? Four.", "He had 2, 2 more made four."]
    assert find_leaked_item_ids(
        spark, texts, [(1, question, answer), (2, "2+2?", "four")]
    ) == [[1], [1], [], [2], []]


@pytest.mark.parametrize("n_words", [14, 90])
def test_instruction_shared_by_many_items_is_not_a_leak(spark, n_words):
    generator = TextGenerator(12)
    instruction = generator.words(n_words)
    items = [(i, f"{instruction} q{i} r{i} s{i}", f"t{i}") for i in range(2000)]
    texts = [
        instruction,
        f"{generator.prose(9)} {instruction} {generator.prose(9)}",
        " ".join(items[7][1:]),
    ]
    assert find_leaked_item_ids(spark, texts, items) == [[], [], [7]]


def test_overlaps_match_brute_force_comparison(spark):
    generator = TextGenerator(15)
    rng = generator.random
    sizes = [(8, 3), (12, 12), (30, 5), (70, 20)] * 5
    items = [
        [f"w{i}x{position}" for position in range(sum(size))]
        for i, size in enumerate(sizes)
    ]

    def sample_excerpt():
        words = rng.choice(items)
        return " ".join(words[rng.randrange(len(words) // 2) :][: rng.randint(4, 16)])

    texts = [
        " ".join(f"{sample_excerpt()} {generator.sentence()}" for _ in range(4))
        for _ in range(150)
    ]
    expected = Counter()
    for (doc_id, text), (item_id, words) in product(enumerate(texts), enumerate(items)):
        ngram_mask = "".join(
            "01"[f" {' '.join(words[i : i + 4])} " in f" {text}"]
            for i in range(len(words) - 3)
        )
        covered = ["1" in ngram_mask[max(i - 3, 0) : i + 1] for i in range(len(words))]
        overlaps = np.mean(covered[: sizes[item_id][0]]), np.mean(
            covered[sizes[item_id][0] :]
        )
        if "1" * 10 in ngram_mask or (sum(covered) >= 10 and max(overlaps) >= 0.6):
            expected[doc_id, item_id, *overlaps] += 1
    rows = [
        (i, " ".join(words[: sizes[i][0]]), " ".join(words[sizes[i][0] :]))
        for i, words in enumerate(items)
    ]

    leaks = find_leaks(
        spark.createDataFrame(enumerate(texts), DOCS_SCHEMA),
        spark.createDataFrame(rows, ITEMS_SCHEMA),
    )

    exploded = leaks.selectExpr("doc_id", "inline(leaks)").filter("score >= 0.4")
    assert rows_of(exploded.drop("score")) == expected and len(expected) > 100


def test_items_are_split_before_their_last_sentence(spark):
    benchmark = spark.createDataFrame(
        [(1, "A. Who? Me. "), (2, "One only."), (3, None)], "item_id long, text string"
    )
    assert rows_of(split_question_answer(benchmark)) == Counter(
        [(1, "A. Who? ", "Me. "), (2, "One only.", ""), (3, None, None)]
    )


def test_empty_tables(spark):
    docs = spark.createDataFrame(EDGE_CASE_ROWS, DOCS_SCHEMA)
    items = spark.createDataFrame([(1, "a b c d", "e")], ITEMS_SCHEMA)
    assert rows_of(drop_contaminated_documents(docs, items.limit(0))) == Counter(
        EDGE_CASE_ROWS
    )
    assert find_leaks(docs.limit(0), items).collect() == []


def test_report_flags_exactly_the_documents_that_contain_an_item(spark, sample_corpus):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.casefold()))} "

    items = [
        normalize(text)
        for (text,) in read_table_rows(sample_corpus, "benchmark", "text")
    ]
    texts = [
        (doc_id, normalize(text))
        for doc_id, text in read_table_rows(
            sample_corpus, "documents", "doc_id", "text"
        )
    ]
    expected = Counter(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts
    )
    assert (
        rows_of(queries.decontamination(spark, sample_corpus), "doc_id", "contaminated")
        == expected
    )
