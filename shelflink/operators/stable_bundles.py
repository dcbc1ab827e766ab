"""Content-defined chunking of titles into bundles whose boundaries are stable as titles are added or removed.

With fixed-size bundles, adding one title shifts every later boundary. Here a hash of the control number determines
whether a title starts a bundle, so adding a title only changes its own bundle or splits it in two.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    count,
    isnull,
    left,
    lit,
    sha2,
    substring,
    when,
)

from shelflink.operators.joins import lookup_join, record_join
from shelflink.operators.ranking import with_running_totals

TITLE_KEY = ["export_month", "control_number"]


def is_bundle_boundary(control_number: Column | str, mean_size: int) -> Column:
    """Return whether the first four bytes of the control number's SHA-256 are divisible by ``mean_size``."""
    return (
        conv(left(sha2(control_number, 256), lit(8)), 16, 10).cast("bigint") % mean_size
        == 0
    )


def with_bundle_ids(titles: DataFrame, mean_size: int) -> DataFrame:
    """Add ``bundle_id``: the control number of the month's last boundary at or before each title, or "" if none.

    ``titles`` should be materialized and keyed by ``TITLE_KEY``. Only the keys are sorted, and a running count of
    boundaries assigns titles to bundles.
    """
    if mean_size < 1:
        raise ValueError("a bundle needs a mean size of at least one title")
    is_boundary = is_bundle_boundary("control_number", mean_size)
    counts = with_running_totals(
        titles.select(*TITLE_KEY),
        ["export_month"],
        ["control_number"],
        before=is_boundary.cast("int"),
    )
    numbered = counts.select(
        *TITLE_KEY, (col("before") + is_boundary.cast("int")).alias("bundle_no")
    )
    boundaries = numbered.filter(is_boundary).withColumnRenamed(
        "control_number", "bundle_id"
    )
    assignments = lookup_join(
        numbered, boundaries, ["export_month", "bundle_no"], "left"
    ).fillna({"bundle_id": ""})
    return record_join(titles, assignments.drop("bundle_no"), TITLE_KEY)


def compute_bundle_digests(titles: DataFrame) -> DataFrame:
    """Compute ``n_records`` and ``digest`` per month and ``bundle_id`` from each title's hex SHA-256 ``digest``.

    A title's text determines its position in the bundle, so the digests can be summed in eight-byte chunks. The sum is
    order-independent, and no task has to hold a whole bundle.
    """
    chunks = (
        conv(substring("digest", start, 16), 16, 10).cast("decimal(28)")
        for start in (1, 17, 33, 49)
    )
    digest = sha2(
        concat_ws(" ", *(F.sum(chunk).cast("string") for chunk in chunks)), 256
    )
    return titles.groupBy("export_month", "bundle_id").agg(
        count("*").alias("n_records"), digest.alias("digest")
    )


def compare_bundles(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return each ``bundle_id`` in either month with its ``status``: "added", "removed", "changed" or "unchanged"."""
    joined = current.join(
        previous.selectExpr("bundle_id", "digest AS earlier").dropna(),
        "bundle_id",
        "full",
    )
    status = (
        when(isnull("earlier"), "added")
        .when(isnull("digest"), "removed")
        .when(col("digest") == col("earlier"), "unchanged")
        .otherwise("changed")
    )
    return joined.fillna({"n_records": 0}).select(
        "bundle_id", status.alias("status"), "n_records", "digest"
    )
