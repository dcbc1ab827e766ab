from itertools import product
from random import Random

from shelflink.operators.fuzzy import find_similar_texts
from tests.support.by_hand import edit_distance
from tests.support.results import assert_rows_equal

ALPHABET = "abcdé \U0001f332"


def apply_random_edits(text, n_edits, random):
    for _ in range(n_edits):
        pos = random.randrange(len(text) + 1)
        text = (
            text[:pos]
            + random.choice(["", random.choice(ALPHABET)])
            + text[pos + random.randrange(2) :]
        )
    return text


def create_text_df(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "text string")


def test_finds_all_pairs_within_edit_distance_two(spark):
    random = Random(0)
    targets = [
        "".join(random.choices(ALPHABET, k=length))
        for length in [*range(20), *range(20), 41]
    ]
    probes = [
        apply_random_edits(text, n_edits, random)
        for text in targets
        for n_edits in [1, 2, 2, 2, 2, 2, 2, 3, 3, 3]
    ]
    pairs = {
        (probe, target)
        for probe, target in product(probes, targets)
        if abs(len(probe) - len(target)) <= 2
    }
    expected = [
        (*pair, distance) for pair in pairs if (distance := edit_distance(*pair)) <= 2
    ]
    assert_rows_equal(
        find_similar_texts(
            create_text_df(spark, probes), create_text_df(spark, targets)
        ),
        expected,
    )


def test_compares_long_texts_without_truncation(spark):
    prefix = "ab" * 2000
    result_df = find_similar_texts(
        create_text_df(spark, [prefix + "oak"]),
        create_text_df(spark, ["x" + prefix + "oaks", prefix + "elm"]),
    )
    assert_rows_equal(result_df, [(prefix + "oak", "x" + prefix + "oaks", 2)])
