import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflink.llm import queries
from shelflink.llm.pivots import (
    select_min_weight_disjoint_bigrams,
    find_single_edit_pairs,
)
from shelflink.llm.spelling import group_spellings, extract_word_occurrences
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    lower,
    rows_of,
    read_table_rows,
    with_conflicting_columns,
)


def extract_words(text):
    return re.findall("[A-Za-zÀ-ÿ]+", lower(text))


def expected_neighbors(words):
    """Find words at edit distance 1 by trying every deletion and substitution; symmetry covers insertions."""
    alphabet = {"", *"".join(words)}
    neighbors = defaultdict(set)
    for word in words:
        for candidate in (
            word[:i] + letter + word[i + 1 :]
            for i in range(len(word))
            for letter in alphabet
        ):
            if candidate != word and candidate in words:
                neighbors[word].add(candidate)
                neighbors[candidate].add(word)
    return neighbors


def expected_groups(occurrences):
    counts = {
        word: n for word, n in Counter(occurrences).items() if len(word) >= 6 and n >= 5
    }
    neighbors = expected_neighbors(counts)
    most_frequent = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
    }
    corrections = {
        word: neighbor
        for word, neighbor in most_frequent.items()
        if counts[neighbor] >= 5 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return Counter(
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 9), st.integers(0, 5), min_size=5), st.integers(1, 3)
)
def test_pivots_are_min_weight_disjoint_bigrams(weights, count):
    def total_weight(positions):
        return sum(map(weights.get, positions))

    candidates = [
        positions
        for positions in combinations(sorted(weights), count)
        if all(b - a > 1 for a, b in pairwise(positions))
    ]
    actual = select_min_weight_disjoint_bigrams(sorted(weights.items()), count)
    assert actual in candidates and total_weight(actual) == min(
        map(total_weight, candidates)
    )


@pytest.mark.parametrize("crowd", [12, 10_000])
def test_finds_all_pairs_with_tied_bigrams_and_split_buckets(spark, crowd):
    rng = random.Random(crowd)
    alphabets = ["ab", "aaaé", "abcÿ", "語😀a"]
    words = {
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(4, 9)))
        for _ in range(4000)
    }
    neighbors = expected_neighbors(words)
    expected = Counter(
        (word, other) for word in words for other in neighbors[word] if word < other
    )
    assert (
        rows_of(
            find_single_edit_pairs(
                spark.createDataFrame(zip(words), "word string"), crowd
            )
        )
        == expected
    )


def test_grouping_handles_chains_ties_long_words_and_edge_cases(spark):
    counts = {
        "Receive": 125,
        "receve": 25,
        "recevee": 5,
        "banana": 25,
        "canana": 25,
        "danana": 5,
        "fanana": 4,
    }
    counts |= {
        "Élèves": 30,
        "élèves": 6,
        "short": 99,
        "shorts": 5,
        "x" * 3000: 24,
        "x" * 2999: 5,
    }
    rows = [
        (i, f"{word},1 " * n) for i, (word, n) in enumerate(counts.items())
    ] + EDGE_CASE_ROWS
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), ["word", "run", "n", "form"]
    )

    actual = rows_of(group_spellings(extract_word_occurrences(docs_df)))

    assert actual == expected_groups(
        word for _, text in rows for word in extract_words(text)
    )
    assert {
        ("recevee", "receve", "receive", 5, 1, 25),
        ("danana", "banana", "banana", 5, 2, 25),
    } <= actual.keys()


def test_empty_table(spark):
    assert (
        group_spellings(
            extract_word_occurrences(spark.createDataFrame([], DOCS_SCHEMA))
        ).collect()
        == []
    )


def test_variants_match_reference_on_sample_corpus(spark, sample_corpus):
    words = (
        word
        for (text,) in read_table_rows(sample_corpus, "documents", "text")
        for word in extract_words(text)
    )
    assert rows_of(queries.spelling_variants(spark, sample_corpus)) == expected_groups(
        words
    )
