"""Jobs that train and apply a model. Each logs its ``quality`` metrics and writes them alongside the output."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelflink.functions.marc import filter_fields_by_tag
from shelflink.learning import entity_matches, namesakes, subject_areas, subjects
from shelflink.operators.concepts import build_authority_sets
from shelflink.sources.tables import Tables
from shelflink.storage.scratch import materialize, write_table
from shelflink.storage.versions import new_version

_log = logging.getLogger(__name__)


def _write_quality_report(metrics: DataFrame, folder: str) -> None:
    _log.info("quality: %s", write_table(metrics, f"{folder}/quality").first().asDict())


def suggest_subjects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Train on titles, summaries and names, and suggest subjects for all records outside the training set."""
    examples = materialize(subjects.build_examples(Tables(spark, data_dir).records))
    training_set = examples.filter("is_training")
    inference_set = examples.filter("NOT is_training")
    fallback = subjects.most_frequent_subjects(training_set, k)
    with new_version(spark, out_dir) as folder:
        rules = write_table(
            subjects.learn_association_rules(training_set), f"{folder}/rules"
        )
        suggestions = write_table(
            subjects.suggest(inference_set, rules, fallback, k), f"{folder}/suggestions"
        )
        _write_quality_report(
            subjects.quality(inference_set, suggestions, fallback), folder
        )
    return suggestions


def disambiguate_names(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on linked headings to predict the authority for an ambiguous name from its dates and record context."""
    tables = Tables(spark, data_dir)
    candidates = namesakes.namesakes(tables.authorities)
    fields = materialize(namesakes.find_ambiguous_fields(tables.records, candidates))
    with new_version(spark, out_dir) as folder:
        predictions = write_table(
            namesakes.predict(fields, candidates), f"{folder}/predictions"
        )
        _write_quality_report(namesakes.quality(fields, predictions), folder)
    return predictions


def propose_entity_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on entities that reference an authority, and propose entity matches for the remaining authorities."""
    tables = Tables(spark, data_dir)
    items = materialize(entity_matches.build_item_profiles(tables.dump_lines))
    with new_version(spark, out_dir) as folder:
        proposals = write_table(
            entity_matches.propose_matches(tables.authorities, items),
            f"{folder}/proposals",
        )
        _write_quality_report(
            entity_matches.quality(tables.authorities, items, proposals), folder
        )
    return proposals


def cluster_concepts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Identify the collection's subject areas by clustering co-occurring topics (650)."""
    topic_sets = build_authority_sets(
        Tables(spark, data_dir).records, filter_fields_by_tag("650")
    )
    with new_version(spark, out_dir) as folder:
        areas = write_table(
            subject_areas.cluster_subjects(topic_sets), f"{folder}/areas"
        )
        _write_quality_report(subject_areas.quality(topic_sets, areas), folder)
    return areas
