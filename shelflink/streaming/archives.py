"""Enhance export archives as they arrive in an inbox."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shelflink.sinks.deliveries import find_pending_archives, write_delivery
from shelflink.sources.inbox import Inbox
from shelflink.streaming.batches import for_each_batch


def enhance_new_archives(
    inbox: Inbox, links: DataFrame, out_dir: str, archives_per_batch: int
) -> DataStreamWriter:
    """Write the output of ``sinks.deliveries`` for each archive that ``Inbox.watch`` reports.

    An archive with a completion marker is skipped, whether an earlier attempt at the batch or another job finished it.
    Every batch reads ``links``, which should therefore be a bucketed table.
    """

    def process_batch(archive_names: DataFrame, _: int) -> None:
        # Reading only the names opens no files, so the many splits that Spark plans are not worth a task each.
        archive_names = archive_names.coalesce(
            archive_names.sparkSession.sparkContext.defaultParallelism
        )
        # Spark can list a file twice in a batch that also has files with unusual names.
        pending = find_pending_archives(archive_names.distinct(), out_dir)
        if not pending.isEmpty():
            write_delivery(inbox.load(pending), links, out_dir)

    return for_each_batch(inbox.watch(archives_per_batch), out_dir, process_batch)
