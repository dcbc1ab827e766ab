"""Disambiguation of headings that match several authorities with the same name.

Features come from the field's dates and its context: the title words and other authorities that co-occur with each
candidate. Every candidate supported by the field's context is scored. The rest have identical features apart from
whether their dates match, so one representative is scored for each of those two groups. The context weight is never
negative, so a representative with context support scores at least as high as the candidates it represents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    equal_null,
    explode,
    expr,
    isnotnull,
    lit,
    log,
    sort_array,
    sqrt,
    struct,
    when,
)

from shelflink.functions import marc
from shelflink.functions.arrays import first_where, empty_if_null
from shelflink.functions.description import descriptive_words
from shelflink.functions.links import lc_ids
from shelflink.learning.training import fit_log_odds, is_held_out, sigmoid
from shelflink.operators.authorities import HEADING_KEY, with_heading_key
from shelflink.operators.fields import select_heading_fields
from shelflink.operators.joins import lookup_join, salted_join
from shelflink.operators.ranking import top_per_group
from shelflink.storage.scratch import materialize

FIELD_KEY = ["bib_id", "field_pos"]

# Candidate features and their fallback weights, used when there are too few labeled fields to train on.
_DEFAULT_FEATURE_WEIGHTS = {
    "same_dates": 4.0,
    "other_dates": -4.0,
    "both_undated": 0.5,
    "context": 1.0,
    "crowding": -1.0,
}


def _normalize_dates(text: Column | str) -> Column:
    return coalesce(btrim(text, lit(" ,.")), lit(""))


def namesakes(authorities: DataFrame) -> DataFrame:
    """Return ``candidate`` (the authority id), ``candidate_dates`` and ``HEADING_KEY`` for each authority."""
    return with_heading_key(authorities).select(
        *HEADING_KEY,
        col("lc_id").alias("candidate"),
        _normalize_dates("dates").alias("candidate_dates"),
    )


def find_ambiguous_fields(records: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return heading fields that have multiple candidates, with their ``dates``, ``cues`` and ``answer``, if known."""
    ambiguous_headings = (
        candidates.groupBy(*HEADING_KEY)
        .agg(
            count("*").cast("int").alias("n_candidates"),
            F.min("candidate").alias("smallest"),
        )
        .filter("n_candidates > 1")
    )
    fields = select_heading_fields(records, "bib_id").select(
        *FIELD_KEY,
        *HEADING_KEY,
        "tag",
        "lc_id",
        _normalize_dates(marc.first_subfield_value("subfields", "d")).alias("dates"),
    )
    labels = candidates.selectExpr(
        *HEADING_KEY, "candidate AS lc_id", "candidate AS answer"
    )
    labeled_fields = lookup_join(
        lookup_join(fields, ambiguous_headings, HEADING_KEY),
        labels,
        [*HEADING_KEY, "lc_id"],
        "left",
    )

    contexts = records.select(
        "bib_id",
        descriptive_words().alias("words"),
        lc_ids(marc.filter_fields_by_tag("650")).alias("topics"),
    )
    # Exclude the record's topics for topic fields: they include the field's own link, which would leak the label.
    cues = array_union("words", empty_if_null(when(col("tag") != "650", col("topics"))))
    return labeled_fields.join(contexts, "bib_id").select(
        *FIELD_KEY,
        *HEADING_KEY,
        "n_candidates",
        "smallest",
        "dates",
        "answer",
        cues.alias("cues"),
        when(~is_held_out(), col("answer")).alias("taught"),
    )


def _compute_context_votes(fields: DataFrame) -> DataFrame:
    """Compute candidate votes from each field's cues, using leave-one-out counts for training fields."""
    cues = fields.select(
        *FIELD_KEY, *HEADING_KEY, "taught", explode("cues").alias("cue")
    )
    join_key = [*HEADING_KEY, "cue"]
    cooccurrences = materialize(
        cues.filter(isnotnull("taught"))
        .groupBy(*join_key, col("taught").alias("candidate"))
        .count()
    )
    heading_cue_counts = cooccurrences.groupBy(*join_key).agg(
        F.sum("count").alias("n_with_heading")
    )
    cue_counts = cooccurrences.groupBy("cue").agg(F.sum("count").alias("n_anywhere"))
    cue_stats = materialize(
        lookup_join(
            lookup_join(cooccurrences, heading_cue_counts, join_key), cue_counts, "cue"
        )
    )
    is_training = isnotnull("taught").cast("int")
    is_own_label = equal_null("taught", "candidate").cast("int")
    confidence = (col("count") - is_own_label) / (
        col("n_with_heading") - is_training + 1
    )
    vote = confidence / sqrt(col("n_anywhere") - is_training + 1)
    votes = salted_join(cues, cue_stats, join_key).filter(col("count") > is_own_label)
    return votes.select(*FIELD_KEY, "candidate", vote.alias("vote"))


def _shortlist_candidates(fields: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row of features per field and shortlisted ``candidate``."""
    by_dates = candidates.groupBy(*HEADING_KEY, col("candidate_dates").alias("dates"))
    first_by_dates = by_dates.agg(F.min("candidate").alias("dated_alike"))
    # Two candidates with distinct dates are enough: at least one of them differs from any field's dates.
    top_two = top_per_group(first_by_dates, HEADING_KEY, ["dated_alike"], 2).groupBy(
        *HEADING_KEY
    )
    top_two = top_two.agg(
        sort_array(collect_list(struct("dated_alike", "dates"))).alias("two")
    )
    mismatched_candidate = first_where(
        "two", lambda candidate: candidate["dates"] != col("dates")
    )["dated_alike"]
    representatives = lookup_join(
        lookup_join(fields, first_by_dates, [*HEADING_KEY, "dates"], "left"),
        top_two,
        HEADING_KEY,
    ).select(
        *FIELD_KEY,
        explode(array_compact(array("dated_alike", mismatched_candidate))).alias(
            "candidate"
        ),
        lit(0.0).alias("vote"),
    )
    # Decimal sums are order-independent, which keeps tie-breaking deterministic across runs.
    context_score = sqrt(F.sum(col("vote").cast("decimal(18, 16)")))
    shortlists = (
        _compute_context_votes(fields)
        .unionByName(representatives)
        .groupBy(*FIELD_KEY, "candidate")
        .agg(context_score.alias("context"))
    )
    with_dates = lookup_join(shortlists, candidates.drop(*HEADING_KEY), "candidate")
    has_dates = col("dates") != ""
    dates_match = col("dates") == col("candidate_dates")
    return with_dates.join(
        fields.select(*FIELD_KEY, "n_candidates", "dates", "taught"), FIELD_KEY
    ).withColumns(
        {
            "same_dates": has_dates & dates_match,
            "other_dates": has_dates & ~dates_match,
            "both_undated": ~has_dates & dates_match,
            "crowding": log("n_candidates"),
        }
    )


def predict(fields: DataFrame, candidates: DataFrame) -> DataFrame:
    """Fit on the labeled training fields and return each field's most likely ``lc_id`` with its ``score``."""
    shortlists = materialize(_shortlist_candidates(fields, candidates))
    training = shortlists.filter(isnotnull("taught")).withColumn(
        "label", col("taught") == col("candidate")
    )
    score = sigmoid(
        fit_log_odds(training, _DEFAULT_FEATURE_WEIGHTS, never_negative=["context"])
    )
    best_candidate = F.min(
        struct(
            (-score).alias("doubt"),
            col("candidate").alias("lc_id"),
            score.alias("score"),
        )
    )
    predictions = shortlists.groupBy(*FIELD_KEY, "n_candidates").agg(
        best_candidate.alias("best")
    )
    return predictions.select(*FIELD_KEY, "n_candidates", "best.lc_id", "best.score")


def quality(fields: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute held-out accuracy for the model and for a baseline that picks the smallest authority id."""
    held_out = fields.filter(is_held_out() & isnotnull("answer")).join(
        predictions, FIELD_KEY
    )
    return held_out.agg(
        count("*").alias("n_held_out"),
        expr("avg(int(lc_id = answer)) AS accuracy"),
        expr("avg(int(smallest = answer)) AS baseline_accuracy"),
    )
