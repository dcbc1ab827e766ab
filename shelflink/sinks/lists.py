"""Writers for the plain-text ID lists and audit files that catalogers use to review an enhancement run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, format_string, isnotnull

from shelflink.concurrency import run_concurrently
from shelflink.functions.text import escape_line_breaks
from shelflink.sinks.marcxml import file_number, write_named_marcxml


def write_id_list(
    df: DataFrame, column: str, folder: str, by: Sequence[str] = ()
) -> None:
    """Write one line per non-null value, including duplicates, optionally partitioned on the ``by`` columns."""
    ids = df.filter(isnotnull(column)).select(
        *by, escape_line_breaks(column).alias("line")
    )
    ids.write.partitionBy(list(by)).text(folder)


def write_changed(enhanced: DataFrame, folder: str) -> None:
    """Write the ``changed`` records and ``changed_ids``. Expects materialized output of ``serialize_records``."""
    changed = enhanced.filter("changed")
    run_concurrently(
        enhanced.sparkSession,
        lambda: write_named_marcxml(
            changed,
            f"{folder}/changed",
            format_string("changed_%012d.xml", file_number()),
        ),
        lambda: write_id_list(changed, "control_number", f"{folder}/changed_ids"),
    )


def write_audit_files(enhanced: DataFrame, folder: str) -> None:
    """Write the outputs of ``write_changed``, plus ``unmatched_ids`` with one line per unmatched field."""
    unmatched = enhanced.select(explode("unmatched_ids").alias("lc_id"))
    run_concurrently(
        enhanced.sparkSession,
        lambda: write_changed(enhanced, folder),
        lambda: write_id_list(unmatched, "lc_id", f"{folder}/unmatched_ids"),
    )
