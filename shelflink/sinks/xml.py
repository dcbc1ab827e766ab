"""XML output with one element per row, using Spark's built-in writer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelflink.storage.paths import SharedPath


def write_xml(
    df: DataFrame,
    output_dir: str,
    root_tag: str,
    row_tag: str,
    rows_per_file: int,
    partition_by: Sequence[str] = (),
) -> None:
    """Write well-formed XML files without a shuffle. ``root_tag`` may include attributes."""
    writer = df.write.partitionBy(list(partition_by)).format("xml")
    writer.save(
        output_dir,
        rootTag=root_tag,
        rowTag=row_tag,
        indent="",
        maxRecordsPerFile=rows_per_file,
    )
    # An empty first partition still produces a zero-byte file, which is not well-formed XML.
    for name in SharedPath(df.sparkSession, output_dir).children("part-00000-*.xml"):
        file = SharedPath(df.sparkSession, f"{output_dir}/{name}")
        if file.size() == 0:
            file.write_bytes(
                f'<?xml version="1.0" encoding="UTF-8"?>\n<{root_tag}/>\n'.encode()
            )
