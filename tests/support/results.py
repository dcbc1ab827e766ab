"""Test helpers for comparing results, writing input files and reading output files."""

import gzip
import io
import time
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from shelflink.storage.versions import current_version
from tests.support import by_hand


def rows(df):
    """Collect a DataFrame as a list of tuples. Timestamps are timezone-aware."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows_equal(df, expected_rows):
    """Assert that the DataFrame has exactly these rows, in any order, comparing floats to nine significant digits."""

    def count_rows(tuples):
        return Counter(
            tuple(
                float(f"{value:.9g}") if isinstance(value, float) else value
                for value in row
            )
            for row in tuples
        )

    actual = count_rows(rows(df))
    expected = count_rows(expected_rows)
    unexpected = sorted(actual - expected, key=str)
    missing = sorted(expected - actual, key=str)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}\nmissing: {missing[:3]}"


def read_published(spark, out_dir):
    """Return the path to the current version of an output directory."""
    return Path(current_version(spark, str(out_dir)))


def column(table_path, column_name):
    """Return the sorted values of a column in a Parquet table."""
    return sorted(pq.read_table(table_path)[column_name].to_pylist())


def read_text_lines(root):
    """Return the sorted lines of all text files under ``root``."""
    return sorted(
        line
        for file in Path(root).rglob("*.txt")
        for line in file.read_bytes().decode().split("\n")[:-1]
    )


def read_gzipped_lines(root):
    """Return the sorted lines of all gzipped text files under ``root``."""
    contents = (
        gzip.decompress(file.read_bytes()) for file in Path(root).rglob("*.txt.gz")
    )
    return sorted(
        line for content in contents for line in content.decode().split("\n")[:-1]
    )


def texts(records):
    """Return the expected text of each record after an XML round trip."""
    return [by_hand.legal(by_hand.text(record)) for record in records]


def read_record_texts(root):
    """Return the sorted record texts from all MARCXML files under ``root``."""
    return sorted(
        text
        for file in Path(root).rglob("*.xml")
        for text in texts(by_hand.read_collection(file.read_bytes()))
    )


def read_archived_record_texts(archive_dir):
    """Map each file name in a directory to its record texts, in order. Each file must be a single-member tar.gz."""
    texts_by_file = {}
    for file in Path(archive_dir).glob("*"):
        (member,) = by_hand.read_members(file.read_bytes())
        texts_by_file[file.name] = texts(member)
    return texts_by_file


def write_input_files(input_dir, files, content_col):
    """Write each row's ``content_col`` value to the file named by its ``file_name``."""
    input_dir.mkdir(exist_ok=True)
    for file in files:
        data = file[content_col]
        (input_dir / file["file_name"]).write_bytes(
            data.encode() if isinstance(data, str) else data
        )
    return str(input_dir)


def write_dump_files(dump_dir, lines):
    """Write dump lines as one gzipped text file per ``dump_file``."""
    shards = [
        {
            "file_name": f"{name}.gz",
            "content": gzip.compress(
                "".join(f"{line['line_text']}\n" for line in shard).encode()
            ),
        }
        for name, shard in by_hand.group_by_key(
            lines, lambda line: line["dump_file"]
        ).items()
    ]
    return write_input_files(dump_dir, shards, "content")


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.toArrow()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


@contextmanager
def recorded_plans(spark):
    """Capture the final physical plan of each table write in the block. The yielded list is populated on exit."""
    plans = []
    status_store = spark._jsparkSession.sharedState().statusStore()

    def with_plan_capture(write):
        def write_and_record(*args, **kwargs):
            write(*args, **kwargs)
            spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
            executions = status_store.executionsList()
            for execution in map(executions.apply, range(executions.size())):
                if (
                    execution.submissionTime() >= start_ms
                    and execution.completionTime().isDefined()
                ):
                    plans_by_id[execution.executionId()] = (
                        execution.physicalPlanDescription()
                    )

        return write_and_record

    plans_by_id, start_ms = {}, time.time() * 1000
    with pytest.MonkeyPatch.context() as patch:
        for method_name in ("parquet", "saveAsTable"):
            patch.setattr(
                DataFrameWriter,
                method_name,
                with_plan_capture(getattr(DataFrameWriter, method_name)),
            )
        yield plans
    plans += plans_by_id.values()
