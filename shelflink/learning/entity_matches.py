"""Entity resolution between authorities and items, trained on the items that already cite an authority.

Both sides are blocked on normalized names, and every authority is compared with every distinct profile in its
blocks. Items are deduplicated only if all compared attributes are equal, so ids never affect which profiles are scored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_union,
    arrays_overlap,
    col,
    concat,
    count,
    desc,
    equal_null,
    explode,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    log,
    min_by,
    regexp_extract,
    regexp_replace,
    replace,
    right,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shelflink.functions import entities
from shelflink.functions.arrays import map_non_null, empty_if_null
from shelflink.functions.text import words
from shelflink.learning.training import fit_log_odds, sigmoid
from shelflink.operators.joins import (
    lookup_join,
    salted_join,
    repartition_for_parallelism,
)
from shelflink.operators.ranking import top_per_group
from shelflink.sources.dump import current_items
from shelflink.storage.scratch import materialize

# Minimum match probability for a pair to be proposed.
MIN_SCORE = 0.5

# Pair features and their fallback weights, used when there are too few known pairs to train on.
_DEFAULT_FEATURE_WEIGHTS = {
    "same_name": 1.0,
    "same_full_name": 1.0,
    "birth_agreement": 2.0,
    "death_agreement": 2.0,
    "class_agreement": 1.0,
    "crowding": -4.0,
}


def _is_held_out(lc_id: Column | str) -> Column:
    """Return whether a pair is held out for evaluation, i.e. its authority id ends in 0 or 5."""
    return right(lc_id, lit(1)).isin("0", "5")


def _build_profile(
    names: Column, birth: Column, death: Column, entity_class: Column
) -> Column:
    """Build the struct of attributes used for matching.

    Name normalization ignores word order, case, punctuation and initials. Short names also omit the qualifier.
    """

    def normalize_names(raw_names: Column) -> Column:
        def sort_words(name: Column) -> Column:
            return array_join(
                sort_array(F.filter(words(name), lambda word: length(word) > 1)), " "
            )

        return array_remove(array_distinct(map_non_null(raw_names, sort_words)), "")

    unqualified_names = transform(
        names, lambda name: regexp_replace(name, r"\([^()]*\)", "")
    )
    return struct(
        normalize_names(names).alias("full_names"),
        normalize_names(unqualified_names).alias("short_names"),
        birth.alias("birth"),
        death.alias("death"),
        entity_class.alias("class"),
    )


def build_item_profiles(lines: DataFrame) -> DataFrame:
    """Return ``wd``, ``cited_id`` and the ``item`` profile for each current item."""
    claim_fields = entities.claim_value_fields(
        entities.AUTHORITY_ID_PROPERTY,
        entities.BIRTH_DATE_PROPERTY,
        entities.DEATH_DATE_PROPERTY,
        entities.INSTANCE_OF_PROPERTY,
    )
    items = current_items(
        lines,
        entities.ALL_NAME_FIELDS | claim_fields,
        cited_id=entities.cited_authority_id(),
        names=entities.all_names(),
        birth=entities.birth_year(),
        death=entities.death_year(),
        kind=entities.entity_class(),
    )
    return items.select(
        "wd",
        "cited_id",
        _build_profile(*map(col, ("names", "birth", "death", "kind"))).alias("item"),
    )


def find_known_pairs(authorities: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``lc_id``, ``tag``, ``wd`` and ``item`` for each item that cites one of the ``authorities``."""
    return lookup_join(
        items.withColumnRenamed("cited_id", "lc_id"),
        authorities.select("lc_id", "tag"),
        "lc_id",
    )


def _build_authority_profiles(
    authorities: DataFrame, training_pairs: DataFrame
) -> DataFrame:
    """Return ``lc_id``, ``is_paired`` and the ``authority`` profile, using the most common class for its tag."""
    class_counts = (
        training_pairs.filter(isnotnull("item.class"))
        .groupBy("tag", "item.class")
        .count()
    )
    top_class_by_tag = class_counts.groupBy("tag").agg(
        F.max(struct("count", "class"))["class"].alias("class")
    )
    paired_ids = (
        training_pairs.select("lc_id").distinct().withColumn("is_paired", lit(True))
    )
    names = concat(array("heading"), empty_if_null("variants"))
    birth, death = (
        regexp_extract("dates", pattern, 1).try_cast("int")
        for pattern in ("^([0-9]+)", "-([0-9]+)")
    )
    return (
        repartition_for_parallelism(
            lookup_join(authorities, top_class_by_tag, "tag", "left"), "lc_id"
        )
        .join(paired_ids, "lc_id", "left")
        .select(
            "lc_id",
            isnotnull("is_paired").alias("is_paired"),
            _build_profile(names, birth, death, col("class")).alias("authority"),
        )
    )


def _blocks(profile_col: str) -> Column:
    """Explode a profile into one row per blocking key (``block``). Sorted-letter keys tolerate transpositions."""
    full_names = col(profile_col)["full_names"]
    short_names = col(profile_col)["short_names"]
    sorted_letter_keys = transform(
        short_names,
        lambda name: array_join(sort_array(split(replace(name, lit(" ")), "")), ""),
    )
    return explode(
        array_union(concat(full_names, short_names), sorted_letter_keys)
    ).alias("block")


def _generate_candidates(
    authorities: DataFrame, items: DataFrame, training_pairs: DataFrame
) -> DataFrame:
    """Return one row per authority and distinct comparison vector, with the log of its item count as ``crowding``.

    Paired authorities are compared with all items to produce training examples; the rest only with unpaired items.
    ``is_sole`` is true if all of a row's items share one profile, in which case ``wd`` is their smallest id.
    """
    labeled_items = items.join(
        training_pairs.selectExpr("wd", "lc_id AS taught_id"), "wd", "left"
    )
    unpaired_item_id = when(isnull("taught_id"), col("wd"))
    profiles = materialize(
        labeled_items.groupBy("item").agg(
            F.min("wd").alias("profile_id"),
            min_by("taught_id", "wd").alias("taught_id"),
            struct(F.min("wd").alias("wd"), count("*").alias("size")).alias("all"),
            struct(
                F.min(unpaired_item_id).alias("wd"),
                count(unpaired_item_id).alias("size"),
            ).alias("free"),
        )
    )
    authority_blocks = authorities.select("lc_id", _blocks("authority"))
    item_blocks = profiles.select("profile_id", _blocks("item"))
    pairs = (
        salted_join(
            authority_blocks, materialize(item_blocks), "block", allow_broadcast=False
        )
        .drop("block")
        .distinct()
    )

    item = col("item")
    authority = col("authority")

    def compare_attribute(attribute: str) -> Column:
        """Return 1 if both sides are equal, -1 if they differ, and 0 if either is null."""
        is_equal = item[attribute] == authority[attribute]
        return (
            when(is_equal, 1)
            .when(~is_equal, -1)
            .otherwise(0)
            .alias(f"{attribute}_agreement")
        )

    return (
        lookup_join(lookup_join(pairs, authorities, "lc_id"), profiles, "profile_id")
        .withColumn("choice", when(col("is_paired"), col("all")).otherwise(col("free")))
        .filter("choice.size > 0")
        .groupBy(
            "lc_id",
            "is_paired",
            arrays_overlap(item["short_names"], authority["short_names"]).alias(
                "same_name"
            ),
            arrays_overlap(item["full_names"], authority["full_names"]).alias(
                "same_full_name"
            ),
            *(
                compare_attribute(attribute)
                for attribute in ("birth", "death", "class")
            ),
        )
        .agg(
            log(F.sum("choice.size")).alias("crowding"),
            (count("*") == 1).alias("is_sole"),
            F.min("choice.wd").alias("wd"),
            equal_null(min_by("taught_id", xxhash64("item")), "lc_id").alias("label"),
        )
    )


def _select_unique_best(scored_pairs: DataFrame, group_col: str) -> DataFrame:
    """Return the highest-scoring pair per ``group_col``, dropping groups with a tie for first place."""
    top_two = top_per_group(
        scored_pairs, [group_col], [desc("score"), "lc_id", "wd"], 2
    )
    best_pair = min_by(struct(*scored_pairs.columns), "rank_no")
    is_unique = (count("*") == 1) | (F.max("score") > F.min("score"))
    return (
        top_two.groupBy(group_col)
        .agg(best_pair.alias("best"), is_unique.alias("is_clear"))
        .filter("is_clear")
        .select("best.*")
    )


def propose_matches(authorities: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``wd`` and ``score`` for each authority without a training pair; null if it has no mutual best match."""
    training_pairs = find_known_pairs(authorities, items).filter(~_is_held_out("lc_id"))
    profiles = materialize(_build_authority_profiles(authorities, training_pairs))
    candidates = materialize(_generate_candidates(profiles, items, training_pairs))

    score = sigmoid(
        fit_log_odds(candidates.filter("is_paired"), _DEFAULT_FEATURE_WEIGHTS)
    )
    scored_pairs = candidates.filter("NOT is_paired").select(
        "lc_id", "wd", "is_sole", score.alias("score")
    )
    best_per_authority = (
        _select_unique_best(scored_pairs.filter(col("score") >= MIN_SCORE), "lc_id")
        .filter("is_sole")
        .drop("is_sole")
    )
    proposals = _select_unique_best(best_per_authority, "wd")
    return (
        profiles.filter("NOT is_paired")
        .select("lc_id")
        .join(proposals, "lc_id", "left")
    )


def quality(
    authorities: DataFrame, items: DataFrame, proposals: DataFrame
) -> DataFrame:
    """Compute the fractions of authorities with a held-out pair that are matched correctly and incorrectly."""
    held_out = (
        find_known_pairs(authorities, items)
        .filter(_is_held_out("lc_id"))
        .select("lc_id", col("wd").alias("own"))
    )
    match_results = (
        lookup_join(held_out, proposals, "lc_id")
        .groupBy("lc_id")
        .agg(expr("bool_or(wd = own) AS is_right"))
    )
    return match_results.agg(
        count("*").alias("n_held_out"),
        expr("avg(int(is_right IS TRUE)) AS right_share"),
        expr("avg(int(is_right IS FALSE)) AS wrong_share"),
    )
