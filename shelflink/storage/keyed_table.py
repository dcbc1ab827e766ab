"""A partitioned Parquet table with one row per key that supports atomic upserts."""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.types import StructType

from shelflink.operators.joins import lookup_join
from shelflink.session import session_setting
from shelflink.storage.bucketed import (
    materialize_bucketed,
    open_buckets,
    filter_by_keys,
    save_buckets,
)
from shelflink.storage.paths import SharedPath
from shelflink.storage.scratch import empty_table, materialize
from shelflink.storage.versions import current_version, new_version

_CONTENTS = "_CONTENTS.json"
_N_PARTITIONS = 32
# Small enough for a task to sort full records in memory.
_ROWS_PER_BUCKET = 1 << 15


def bucket_count(n_rows: int, n_partitions: int = _N_PARTITIONS) -> int:
    """Return a suitable number of buckets for a ``KeyedTable`` with ``n_rows`` rows."""
    return n_partitions * max(1, -(-n_rows // (n_partitions * _ROWS_PER_BUCKET)))


@dataclass(frozen=True)
class KeyedTable:
    """A table hash-partitioned into ``n_partitions`` on ``partition_by``, which is the key or a subset of it.

    Each version under ``root`` holds a full rewrite of the partitions it changes, and a manifest that points to the
    others. A lookup reads only the partitions that can contain a match. Keys must not be null, only one job may write
    at a time, and the partitioning of a table must never change.

    A stream passes its ``batch_id`` to a write, so that replaying a batch after a restart is idempotent.
    """

    spark: SparkSession
    root: str
    schema: StructType | str
    key: Sequence[str]
    partition_by: Sequence[str] = ()
    n_partitions: int = _N_PARTITIONS

    def exists(self) -> bool:
        return current_version(self.spark, self.root) is not None

    def read(self) -> DataFrame:
        """Return a snapshot of the last committed version. Later writes do not affect the returned DataFrame."""
        return self._read(self._folders().values())

    def matching(self, rows: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Return the stored rows that match ``rows`` on the key, or on the ``on`` columns if given.

        ``on`` must include ``partition_by``. ``rows`` is read twice, so it should be cheap to compute.
        """
        on, folders = on or self.key, self._folders()
        candidate_folders = [
            folders[partition] for partition in self._touched(rows, folders)
        ]
        if self._n_buckets() and list(on) == list(self.key):
            return filter_by_keys(
                self._read_buckets(candidate_folders), rows, *self.key
            )
        return lookup_join(
            self._read(candidate_folders), rows.select(*on).distinct(), on, "left_semi"
        )

    def replace(
        self, rows: DataFrame, batch_id: int | None = None, n_buckets: int | None = None
    ) -> None:
        """Overwrite the table with ``rows``.

        With ``n_buckets``, the partitions are bucketed and the bucket count is saved in the manifest. Lookups and
        upserts then shuffle only their input and never the stored rows, which pays off when the rows are wide.
        """
        if n_buckets:
            if len(self.key) != 1 or n_buckets % self.n_partitions:
                raise ValueError(
                    "buckets need a key of one column, and must divide evenly among the partitions"
                )
            rows = rows.repartition(n_buckets, *self.key)
        self._commit(rows, {}, batch_id, n_buckets)

    def upsert(
        self,
        rows: DataFrame,
        remove: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Insert or replace ``rows`` by key, and delete the keys in ``remove`` that are not also in ``rows``."""
        rows = rows.dropDuplicates(list(self.key))
        folders = self._folders()
        n_buckets = self._n_buckets()
        if n_buckets:
            with session_setting(
                rows.sparkSession, "spark.sql.shuffle.partitions", n_buckets
            ):
                rows = materialize_bucketed(rows, *self.key)
        elif folders:
            rows = materialize(rows)
        if folders:
            keys_df = rows.select(*self.key)
            if remove is not None:
                keys_df = keys_df.unionByName(materialize(remove.select(*self.key)))
            affected_folders = [
                folders.pop(partition) for partition in self._touched(keys_df, folders)
            ]
            rows = self._without(affected_folders, keys_df).unionByName(
                rows, allowMissingColumns=True
            )
        self._commit(rows, folders, batch_id, n_buckets)

    def accumulate(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Aggregate ``rows`` with the matching stored rows and upsert the result.

        ``combine`` must reduce its input to one row per key, with the same result however the rows are batched.
        """
        combined = combine(rows)
        if self.exists():
            combined = materialize(combined)
            combined = combine(combined.unionByName(self.matching(combined)))
        self.upsert(combined, batch_id=batch_id)

    def _without(self, folders: Sequence[str], keys_df: DataFrame) -> DataFrame:
        if self._n_buckets():
            return filter_by_keys(
                self._read_buckets(folders), keys_df, *self.key, how="left_anti"
            )
        return self._read(folders).join(keys_df, list(self.key), "left_anti")

    def _n_buckets(self) -> int | None:
        return self._contents().get("n_buckets")

    def _partition(self, n_buckets: int | None) -> Column:
        # Spark assigns buckets with ``hash``, so using the same function keeps each bucket within one partition.
        hash_func = F.hash if n_buckets else xxhash64
        return pmod(
            hash_func(*(self.partition_by or self.key)), self.n_partitions
        ).cast("string")

    def _touched(self, rows: DataFrame, folders: dict[str, str]) -> set[str]:
        """Return the existing partitions that ``rows`` hash to."""
        partition_rows = (
            rows.select(self._partition(self._n_buckets())).distinct().collect()
            if folders
            else []
        )
        return {row[0] for row in partition_rows} & folders.keys()

    def _folders(self) -> dict[str, str]:
        """Return a mapping from each non-empty partition to its folder."""
        manifest = self._contents()
        if "layers" in manifest:
            raise ValueError(
                f"{self.root} is stored as layers of changes, which are no longer read; build it anew"
            )
        return manifest.get("partitions", {})

    def _contents(self) -> dict:
        current = current_version(self.spark, self.root)
        return (
            json.loads(SharedPath(self.spark, f"{current}/{_CONTENTS}").read_bytes())
            if current
            else {}
        )

    def _commit(
        self,
        rows: DataFrame,
        folders: dict[str, str],
        batch_id: int | None,
        n_buckets: int | None,
    ) -> None:
        if batch_id is not None and batch_id == self._contents().get("batch_id"):
            return
        with new_version(self.spark, self.root) as folder:
            partitioned_df = rows.withColumn("_part", self._partition(n_buckets))
            if n_buckets:
                save_buckets(
                    partitioned_df, *self.key, n_buckets, f"{folder}/rows", by=["_part"]
                )
            else:
                # Rebalancing writes a small partition as one file and splits a large one across many tasks.
                partitioned_df.hint("rebalance", "_part").write.partitionBy(
                    "_part"
                ).parquet(f"{folder}/rows")
            for name in SharedPath(self.spark, f"{folder}/rows").children("_part=*"):
                folders[name.removeprefix("_part=")] = (
                    f"{folder.rpartition('/')[2]}/rows/{name}"
                )
            manifest_json = json.dumps(
                {"batch_id": batch_id, "partitions": folders, "n_buckets": n_buckets}
            )
            SharedPath(self.spark, f"{folder}/{_CONTENTS}").write_bytes(
                manifest_json.encode()
            )

    def _read(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.root}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_table(self.spark, self.schema)
        )

    def _read_buckets(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, self.schema)
        ddl = (
            self.schema
            if isinstance(self.schema, str)
            else self.schema.toNullable().toDDL()
        )
        return open_buckets(
            self.spark,
            ddl,
            *self.key,
            self._n_buckets(),
            f"{self.root}/{{{','.join(folders)}}}",
        )
