"""Subject suggestions based on association rules from a record's words and names (its cues) to its subjects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    arrays_overlap,
    avg,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    inline,
    lit,
    size,
)

from shelflink.functions import marc
from shelflink.functions.arrays import nested_literal, map_non_null
from shelflink.functions.description import descriptive_words
from shelflink.functions.links import lc_ids
from shelflink.learning.training import is_held_out
from shelflink.operators.joins import lookup_join
from shelflink.operators.ranking import top_per_group

# Pseudocount added to each cue's record count, which lowers the confidence of rules for rare cues.
SMOOTHING = 10

_NAME_TAGS = tuple(tag for tag in marc.HEADING_TAGS if tag != "650")


def build_examples(records: DataFrame) -> DataFrame:
    """Return each record's ``cues`` (words and names, excluding 650 fields), ``subjects`` and ``is_training``."""

    def build_name_cue(field: Column) -> Column:
        return concat(lit("name:"), marc.heading_text(field["subfields"]))

    cues = array_union(
        descriptive_words(),
        map_non_null(marc.filter_fields_by_tag(*_NAME_TAGS), build_name_cue),
    )
    subjects = array_distinct(lc_ids(marc.filter_fields_by_tag("650")))
    examples = records.select("bib_id", cues.alias("cues"), subjects.alias("subjects"))
    return examples.withColumn("is_training", (size("subjects") > 0) & ~is_held_out())


def learn_association_rules(training: DataFrame) -> DataFrame:
    """Compute the smoothed ``confidence`` that a record with a given ``cue`` has the subject ``lc_id``."""
    cues = training.select(explode("cues").alias("cue"), "subjects")
    cue_counts = cues.groupBy("cue").agg(count("*").alias("n_records"))
    cooccurrences = (
        cues.select("cue", explode("subjects").alias("lc_id"))
        .groupBy("cue", "lc_id")
        .count()
    )
    confidence = col("count") / (col("n_records") + SMOOTHING)
    return lookup_join(cooccurrences, cue_counts, "cue").select(
        "cue", "lc_id", confidence.alias("confidence")
    )


def most_frequent_subjects(training: DataFrame, k: int) -> list[str]:
    counts = (
        training.select(explode("subjects").alias("lc_id")).groupBy("lc_id").count()
    )
    return [row.lc_id for row in counts.orderBy(desc("count"), "lc_id").take(k)]


def suggest(
    unlabeled: DataFrame, rules: DataFrame, fallback: list[str], k: int
) -> DataFrame:
    """Return the top ``k`` subjects per record. ``score`` is the highest confidence among a subject's matching rules.

    There is no minimum confidence. A rule outside its cue's top ``k`` cannot affect any record's top ``k``, so
    pruning those rules before the join does not change the result. The ``fallback`` subjects score 0 and pad the
    suggestions for records with too few matches.
    """
    fallback_rows = [
        {"lc_id": lc_id, "confidence": 0.0, "place": rank}
        for rank, lc_id in enumerate(fallback, 1)
    ]
    fallback_suggestions = unlabeled.select(
        "bib_id",
        inline(
            nested_literal(
                fallback_rows,
                "array<struct<lc_id: string, confidence: double, place: int>>",
            )
        ),
    )
    top_rules = top_per_group(rules, ["cue"], [desc("confidence"), "lc_id"], k)
    matched_rules = lookup_join(
        unlabeled.select("bib_id", explode("cues").alias("cue")), top_rules, "cue"
    )
    scores = (
        matched_rules.selectExpr("bib_id", "lc_id", "confidence", "0 AS place")
        .unionByName(fallback_suggestions)
        .groupBy("bib_id", "lc_id")
        .agg(F.max("confidence").alias("score"), F.min("place").alias("place"))
    )
    return top_per_group(
        scores, ["bib_id"], [desc("score"), "place", "lc_id"], k
    ).select("bib_id", "rank_no", "lc_id", "score")


def quality(
    held_out: DataFrame, suggestions: DataFrame, fallback: list[str]
) -> DataFrame:
    """Compute the hit rate on records with subjects, for the model and for the fallback-only baseline."""
    suggestions_by_record = suggestions.groupBy("bib_id").agg(
        collect_list("lc_id").alias("suggested")
    )

    def hit_rate(predictions: Column | str) -> Column:
        return avg(arrays_overlap("subjects", predictions).cast("int"))

    return (
        held_out.filter(size("subjects") > 0)
        .join(suggestions_by_record, "bib_id")
        .agg(
            count("*").alias("n_held_out"),
            hit_rate("suggested").alias("hit_rate"),
            hit_rate(nested_literal(fallback, "array<string>")).alias(
                "baseline_hit_rate"
            ),
        )
    )
