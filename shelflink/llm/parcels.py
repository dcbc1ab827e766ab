"""Pack small fixed-size records into compressed blocks for shuffling.

A Spark row costs more bytes and far more processing time than such a record, and there is a record for every few words.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard

from shelflink.llm.arrays import rebatch_arrays, run_offsets
from shelflink.llm.frames import Batches, Columns

_BATCH_BYTES = 16 << 20


def build_record_array(dtype: np.dtype, size: int, **fields: object) -> np.ndarray:
    """Build a structured array from the given field values. Omitted fields are zero."""
    records = np.zeros(size, dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def _contents(rows: pa.RecordBatch | pa.Table) -> Iterator[bytes]:
    return map(zstandard.ZstdDecompressor().decompress, rows["parcel"].to_pylist())


@dataclass(frozen=True)
class ShuffleBlocks:
    """Codec for compressed record blocks. A block's records share one value of ``target``, the Spark grouping key."""

    dtype: np.dtype
    target: str

    @property
    def schema(self) -> pa.Schema:
        return pa.schema({self.target: pa.int64(), "parcel": pa.binary()})

    def pack(self, record_streams: Iterable[Iterable[np.ndarray]]) -> Iterator[Columns]:
        """Compress the records from all streams into rows of ``schema``, one per key per batch."""
        compressor = zstandard.ZstdCompressor(level=1)
        for records in rebatch_arrays(
            chain.from_iterable(record_streams), _BATCH_BYTES // self.dtype.itemsize
        ):
            records = records.take(np.argsort(records[self.target], kind="stable"))
            offsets = run_offsets(records[self.target])
            blocks = [
                compressor.compress(records[start:end].tobytes())
                for start, end in pairwise(offsets)
            ]
            yield {
                self.target: records[self.target][offsets[:-1]].astype(np.int64),
                "parcel": blocks,
            }

    def unpack(self, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Decompress all blocks in ``rows`` into a single array of records."""
        return np.frombuffer(b"".join(_contents(rows)), self.dtype)

    def stream(self, batches: Batches, size: int) -> Iterator[np.ndarray]:
        """Lazily decompress blocks into arrays of slightly more than ``size`` records."""
        buffers = (
            np.frombuffer(payload, np.uint8)
            for batch in batches
            for payload in _contents(batch)
        )
        return (
            chunk.view(self.dtype)
            for chunk in rebatch_arrays(buffers, size * self.dtype.itemsize)
        )
