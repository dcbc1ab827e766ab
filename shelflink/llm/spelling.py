"""Group spelling variants by mapping each rare word to a much more frequent word at edit distance 1."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from shelflink.llm.frames import freeing_shuffles
from shelflink.llm.pivots import MIN_LENGTH, find_single_edit_pairs
from shelflink.operators.graphs import find_chain_ends
from shelflink.operators.joins import lookup_join
from shelflink.storage.scratch import materialize

LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"


def extract_word_occurrences(
    docs: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every match of ``pattern`` in the full ``text``, lowercasing only A to Z.

    Null or empty texts produce no rows, duplicate rows are not deduplicated, and other columns are dropped.
    """
    matches = docs.select(
        "doc_id", explode(regexp_extract_all("text", lit(pattern), 0)).alias("run")
    )
    # ``lower`` is much faster than ``translate``, but would also lowercase accented capitals.
    is_ascii = length("run") == octet_length("run")
    word = when(is_ascii, lower("run")).otherwise(
        translate("run", ascii_uppercase, ascii_lowercase)
    )
    return matches.select("doc_id", word.alias("word"))


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    min_ratio: int = 5,
    skew_threshold: int = 128,
) -> DataFrame:
    """Return one row per ``word`` that has at least ``min_length`` code points and a count ``n`` >= ``min_count``.

    ``n_near`` counts the other qualifying words that differ by one code point insertion, deletion or substitution.
    The most frequent of them (the smallest on ties) is the word's ``form`` if its count ``form_n`` is at least
    ``min_ratio`` times ``n``; otherwise both are null. ``root`` is the end of the ``form`` chain, or the word itself
    if it has no ``form``.

    Null words are ignored, and long words are never truncated. Empty input produces no rows, and only the ``word``
    column is read. ``skew_threshold`` is passed to ``pivots.find_single_edit_pairs``.
    """
    if min_length < MIN_LENGTH or min_ratio <= 1:
        raise ValueError(
            f"words need at least {MIN_LENGTH} code points, and the ratio must be above 1"
        )
    counts = (
        occurrences.filter(length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    with freeing_shuffles(occurrences.sparkSession):
        words = materialize(counts.filter(col("n") >= min_count))
    pairs = find_single_edit_pairs(words, skew_threshold)
    neighbors = lookup_join(
        pairs.union(pairs.select("other", "word")),
        words.toDF("other", "other_n"),
        "other",
    )
    most_frequent = F.min(
        struct((-col("other_n")).alias("order"), "other", "other_n")
    ).alias("commonest")
    neighbor_stats = neighbors.groupBy("word").agg(
        count("*").alias("n_near"), most_frequent
    )
    form = when(col("commonest.other_n") >= min_ratio * col("n"), col("commonest"))
    word_forms = materialize(
        words.join(neighbor_stats, "word", "left")
        .select(
            "word",
            form["other"].alias("form"),
            "n",
            "n_near",
            form["other_n"].alias("form_n"),
        )
        .fillna({"n_near": 0})
    )
    roots = find_chain_ends(
        word_forms.filter("form IS NOT NULL").selectExpr(
            "word AS node", "form AS target"
        )
    )
    with_roots = word_forms.join(
        roots.withColumnRenamed("node", "word"), "word", "left"
    )
    return with_roots.select(
        "word", "form", coalesce("end", "word").alias("root"), "n", "n_near", "form_n"
    )
