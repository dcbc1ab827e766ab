"""An exact similarity join of texts within an edit distance of two, without a cross join.

Each target is split into eight segments. Two edits affect at most two of them, so a similar text contains the
other six unchanged, each shifted by the characters inserted or deleted before it. Both sides hash every such
combination of six segments into a signature, and only texts that share a signature, and therefore three quarters
of their characters, are compared. The number of signatures per text is independent of its length. Based on the
partition filter of Li et al., "Pass-Join" (2011), with more segments to make it more selective.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    inline,
    length,
    levenshtein,
    lit,
    substr,
    xxhash64,
)

from shelflink.functions.arrays import nested_literal
from shelflink.operators.joins import salted_join, repartition_for_parallelism

MAX_DISTANCE = 2

_N_SEGMENTS = 8
_SEGMENT_EDITS_TYPE = (
    "array<struct<first: int, second: int, first_growth: int, second_growth: int>>"
)


def _build_signatures(
    texts: DataFrame, within: Sequence[str], growths: Sequence[int]
) -> DataFrame:
    """Build one signature per distinct ``text``, pair of edited segments and pair of length deltas (``growths``)."""
    segment_edits = [
        {
            "first": first,
            "second": second,
            "first_growth": first_growth,
            "second_growth": second_growth,
        }
        for first, second in combinations(range(_N_SEGMENTS), 2)
        for first_growth, second_growth in product(growths, repeat=2)
    ]
    length_delta = col("first_growth") + col("second_growth")
    target_length = length("text") - length_delta

    def extract_segments(start: Column, end: Column, shift: Column | int) -> Column:
        """Return the substring of ``text`` for the target's segments ``[start, end)``, offset by ``shift``."""
        left, right = (
            floor(segment * target_length / _N_SEGMENTS) for segment in (start, end)
        )
        return substr("text", left + shift + 1, right - left)

    signature = xxhash64(
        *within,
        target_length,
        "first",
        "second",
        extract_segments(lit(0), col("first"), 0),
        extract_segments(col("first") + 1, col("second"), col("first_growth")),
        extract_segments(col("second") + 1, lit(_N_SEGMENTS), length_delta),
    )
    distinct_texts = repartition_for_parallelism(
        texts.select(*within, "text").distinct()
    )
    return distinct_texts.select(
        "*", inline(nested_literal(segment_edits, _SEGMENT_EDITS_TYPE))
    ).select(*within, "text", signature.alias("signature"))


def find_similar_texts(
    probes: DataFrame, targets: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Match each probe ``text`` to every ``similar_text`` in the targets, with their edit ``distance``.

    The ``within`` columns are blocking keys: only rows with equal values are matched. Pairs are deduplicated.
    """
    probe_signatures = _build_signatures(probes, within, growths=(-1, 0, 1))
    target_signatures = _build_signatures(
        targets, within, growths=(0,)
    ).withColumnRenamed("text", "similar_text")
    distance = levenshtein("text", "similar_text", MAX_DISTANCE)
    return (
        salted_join(
            probe_signatures,
            target_signatures,
            [*within, "signature"],
            allow_broadcast=False,
        )
        .select(*within, "text", "similar_text", distance.alias("distance"))
        .filter("distance >= 0")
        .distinct()
    )
