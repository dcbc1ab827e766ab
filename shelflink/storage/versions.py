"""Versioned output folders that a rerun replaces atomically.

Every run writes to the next numbered subfolder (``v000001``, ``v000002``, ...) and adds a commit marker
last. Readers use the highest committed version, so they never see partial files or stale files from an earlier
run, and a failed run leaves the previous version current. Nothing is ever deleted here: expiring superseded
versions is left to the storage retention policy.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from shelflink.storage.paths import SharedPath
from shelflink.storage.scratch import resolve_output_folder

_VERSION_PATTERN = "v[0-9]*"
_STARTED = "_STARTED"
_COMMITTED = "_COMMITTED"
_INPUTS = "_INPUTS"


def _list_version_numbers(spark: SparkSession, root: str) -> list[int]:
    names = SharedPath(spark, root).children(_VERSION_PATTERN)
    return sorted(int(name[1:]) for name in names if name[1:].isdigit())


def _version_folder(root: str, version: int) -> str:
    return f"{root}/v{version:06d}"


def committed_versions(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield the folders of the committed versions, newest first."""
    for version in reversed(_list_version_numbers(spark, root)):
        folder = _version_folder(root, version)
        if SharedPath(spark, f"{folder}/{_COMMITTED}").exists():
            yield folder


def current_version(spark: SparkSession, root: str) -> str | None:
    """Return the folder of the latest committed version, or None if there is none."""
    return next(committed_versions(spark, root), None)


@contextmanager
def new_version(spark: SparkSession, root: str | None) -> Iterator[str]:
    """Yield a new folder to write to, and commit it as the current version if the block exits without error."""
    root = resolve_output_folder(spark, root)
    folder = _version_folder(
        root, max(_list_version_numbers(spark, root), default=0) + 1
    )
    SharedPath(spark, f"{folder}/{_STARTED}").create_file()
    yield folder
    SharedPath(spark, f"{folder}/{_COMMITTED}").create_file()


def run_once(
    spark: SparkSession,
    root: str,
    write: Callable[[str], object],
    inputs: Sequence[str] = (),
) -> str:
    """Call ``write(folder)`` unless a committed version already exists, and return the output folder.

    ``inputs`` are the folders that the output is built from. Raises ValueError if the committed version used others.
    """
    input_manifest = "\n".join(
        SharedPath(spark, path).uri() for path in inputs
    ).encode()
    committed_folder = current_version(spark, root)
    if (
        committed_folder
        and SharedPath(spark, f"{committed_folder}/{_INPUTS}").read_bytes()
        != input_manifest
    ):
        raise ValueError(
            f"{committed_folder} was made from other input folders; choose a new output folder"
        )
    if committed_folder:
        return committed_folder
    with new_version(spark, root) as folder:
        write(folder)
        SharedPath(spark, f"{folder}/{_INPUTS}").write_bytes(input_manifest)
    return folder
