"""Encoding and decoding with a SentencePiece BPE model that has byte fallback.

The ``sentencepiece`` library loads the model, normalizes text and validates the results. BPE merges are applied here,
once per distinct word in a batch instead of once per occurrence, which is several times faster.
"""

import os
import re
from functools import cached_property, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from shelflink.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    chunk_slices,
    segment_sum,
)
from shelflink.llm.frames import Columns, apply_text_udf, with_struct_fields
from shelflink.llm.piece_merging import MergeTable
from shelflink.llm.texts import Texts, is_continuation_byte

# SentencePiece represents a space with this character.
_SPACE_MARKER = "▁"
# This byte never occurs in valid UTF-8. It marks a control piece that interrupts a multi-byte character.
_BYTE_RUN_SEPARATOR = b"\xff"
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")

_CHUNK_BYTES = 2 << 20
_SEGMENTS_PER_PROBE = 16


class PieceModel:
    """Tokenizer built from a serialized model. With ``check``, any mismatch with ``sentencepiece`` raises an error."""

    def __init__(self, proto: bytes, check: bool = True):
        self._proto, self._check = proto, check
        processor = SentencePieceProcessor(model_proto=proto)
        ids = list(range(processor.get_piece_size()))
        texts = processor.id_to_piece(ids)
        self.end_id = processor.eos_id()
        self._is_control = np.array(processor.is_control(ids))
        is_byte = np.array(processor.is_byte(ids))
        is_special = self._is_control | is_byte | processor.is_unknown(ids)
        pieces = {
            texts[piece].replace(_SPACE_MARKER, " "): piece
            for piece in ids
            if not is_special[piece]
        }
        if (
            is_byte.sum() != 256
            or any(processor.is_unused(ids))
            or any(" " in text.lstrip(" ") for text in pieces)
        ):
            raise ValueError(
                "the vocabulary needs byte fallback, no unused pieces, and no piece that spans two words"
            )
        self._merges = MergeTable(pieces, np.array(processor.get_score(ids)))
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)],
            np.int32,
        )
        self._prefix = (
            b" " if processor.normalize("a").startswith(_SPACE_MARKER) else b""
        )

        initial_surfaces = [processor.decode([piece]).encode() for piece in ids]
        for value, piece in enumerate(self._byte_ids[: _BYTE_RUN_SEPARATOR[0]]):
            initial_surfaces[piece] = bytes([value])
        surfaces = [
            (
                initial_surfaces[piece]
                if is_special[piece]
                else texts[piece].replace(_SPACE_MARKER, " ").encode()
            )
            for piece in ids
        ]
        self._surfaces = pa.array(
            [*surfaces, *initial_surfaces, _BYTE_RUN_SEPARATOR], pa.large_binary()
        )

    @classmethod
    def load(
        cls,
        name: str = "piece_bpe_32k.model",
        folder: str | None = None,
        check: bool = True,
    ) -> "PieceModel":
        """Load a model file from ``folder``, which defaults to ``TOKENIZER_DIR``. Executors do not need the file."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes(), check
        )

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._proto)

    def encode(self, texts: Texts, add_end: bool = True) -> pa.ListArray:
        """Encode texts as token ids. With ``check``, validate each distinct word and the entire first text."""
        raw_texts = texts.column().to_pylist()
        normalized = [
            self._library.normalize(text).replace(_SPACE_MARKER.encode(), b" ")
            for text in raw_texts
        ]
        segments, text_offsets = _split_segments(
            Texts.of(pa.array(normalized, pa.large_binary()))
        )
        dict_encoded = segments.column().dictionary_encode()
        distinct = Texts.of(dict_encoded.dictionary)
        distinct_ids = self._encode_segments(distinct)
        segment_ids = distinct_ids.take(dict_encoded.indices)
        ids = segment_ids.values.to_numpy()
        offsets = segment_ids.offsets.to_numpy()[text_offsets]
        if self._check:
            self._check_words(distinct, distinct_ids)
            self._compare(raw_texts[:1], ids[: offsets[:2].max()])
        if add_end:
            ids = np.insert(ids, offsets[1:], self.end_id)
            offsets = offsets + np.arange(len(offsets))
        return to_list_array(ids, offsets)

    def _encode_segments(self, segments: Texts) -> pa.ListArray:
        code_points = np.frombuffer(
            segments.data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        lengths = segment_sum(~is_continuation_byte(segments.data), segments.offsets)
        symbols, offsets = self._merges.apply(code_points, lengths_to_offsets(lengths))
        # Byte fallback: encode an out-of-vocabulary character as one piece per UTF-8 byte.
        is_oov = symbols >= self._merges.n_pieces
        code_points = (symbols[is_oov] - self._merges.n_pieces).astype("<u4")
        utf8_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        counts = np.ones(len(symbols), np.int64)
        counts[is_oov] = np.diff(
            np.flatnonzero(~is_continuation_byte(utf8_bytes)), append=len(utf8_bytes)
        )
        ids = np.repeat(symbols, counts)
        ids[np.repeat(is_oov, counts)] = self._byte_ids[utf8_bytes]
        return to_list_array(ids, lengths_to_offsets(counts)[offsets])

    def _check_words(self, segments: Texts, ids: pa.ListArray) -> None:
        """Concatenate space-prefixed words in small batches and validate their ids against ``sentencepiece``."""
        is_word = (segments.data[segments.offsets[:-1]] == 0x20) & (
            segments.data[segments.offsets[1:] - 1] != 0x20
        )
        words = Texts.of(segments.column().filter(is_word))
        probes = Texts(
            words.data,
            np.append(words.offsets[:-1:_SEGMENTS_PER_PROBE], len(words.data)),
        )
        texts = [
            probe.removeprefix(self._prefix) for probe in probes.column().to_pylist()
        ]
        self._compare(texts, ids.filter(is_word).flatten().to_numpy())

    def _compare(self, texts: list[bytes], ids: np.ndarray) -> None:
        expected = np.fromiter(
            chain.from_iterable(map(self._library.encode, texts)), np.int32
        )
        if not np.array_equal(ids, expected):
            raise ValueError(
                "the ids differ from those of the sentencepiece library; is this a plain BPE model?"
            )

    def decode(self, column: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        ids = column.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
        n_pieces = self._merges.n_pieces
        ids = np.where((ids >= 0) & (ids < n_pieces), ids, self._library.unk_id())
        is_control = self._is_control[ids]
        surface_indices = ids.copy()
        non_control_positions = np.append(np.flatnonzero(~is_control), len(ids))
        first_positions = non_control_positions[
            np.searchsorted(non_control_positions, offsets[:-1])
        ]
        surface_indices[first_positions[first_positions < offsets[1:]]] += n_pieces
        control_positions = np.flatnonzero(is_control[:-1])
        surface_indices[
            control_positions[
                np.isin(ids[control_positions + 1], self._byte_ids[0x80:0xC0])
            ]
        ] = (2 * n_pieces)
        surfaces = Texts.of(self._surfaces.take(surface_indices))
        texts = _decode_utf8(Texts(surfaces.data, surfaces.offsets[offsets]).column())
        expected = (
            self._library.decode(ids[start:end].tolist()) or ""
            for start, end in pairwise(offsets)
        )
        if self._check and texts.to_pylist() != list(expected):
            raise ValueError(
                "the decoded text differs from that of the sentencepiece library"
            )
        return texts


def _split_segments(texts: Texts) -> tuple[Texts, np.ndarray]:
    """Split before each run of spaces, a boundary that no piece spans. Return the segments and per-text offsets."""
    is_space = texts.data == 0x20
    is_boundary = np.zeros(len(is_space) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Texts(texts.data, boundaries), np.searchsorted(boundaries, texts.offsets)


def _decode_utf8(column: pa.Array) -> pa.Array:
    try:
        return column.cast(pa.string())
    except pa.ArrowInvalid:
        parts = (value.split(_BYTE_RUN_SEPARATOR) for value in column.to_pylist())
        escaped = (
            "".join(part.decode(errors="surrogateescape") for part in value)
            for value in parts
        )
        return pa.array(
            [_INVALID_BYTE_PATTERN.sub("\ufffd", text) for text in escaped], pa.string()
        )


def _encode_batch(
    model: PieceModel, add_end: bool, decode_again: bool, texts: Texts
) -> Columns:
    ids = model.encode(texts, add_end)
    return {"ids": ids} | ({"decoded": model.decode(ids)} if decode_again else {})


def encode_documents(
    docs: DataFrame, model: PieceModel, add_end: bool = True, decode_again: bool = False
) -> DataFrame:
    """Tokenize each full ``text`` into ``ids``, matching ``sentencepiece`` without sampling; ``add_end`` appends EOS.

    With ``decode_again``, the same pass also adds the ``decoded`` text. Null or empty text yields only the EOS id, and
    special token strings in the input are treated as plain text. Rows are encoded independently, so null and duplicate
    document ids do not matter. Empty input returns no rows, and existing columns with the same names are overwritten.
    """
    schema = pa.schema(
        {"ids": pa.list_(pa.int32())}
        | ({"decoded": pa.string()} if decode_again else {})
    )
    encoded = apply_text_udf(
        partial(_encode_batch, model, add_end, decode_again), schema, _CHUNK_BYTES
    )
    return with_struct_fields(docs, encoded, schema.names)


def _encode_and_check_batch(model: PieceModel, texts: Texts) -> Columns:
    ids = model.encode(texts, True)
    return {
        "ids": ids,
        "lossless": pc.equal(model.decode(ids).cast(pa.large_binary()), texts.column()),
    }


def encode_and_check(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``ids`` as ``encode_documents`` does, plus a ``lossless`` round-trip flag. The UDF returns no text."""
    schema = pa.schema({"ids": pa.list_(pa.int32()), "lossless": pa.bool_()})
    return with_struct_fields(
        docs,
        apply_text_udf(partial(_encode_and_check_batch, model), schema, _CHUNK_BYTES),
        schema.names,
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column.

    A null or empty list decodes to an empty string. Null and out-of-vocabulary ids are treated as the unknown token.
    """

    def decode(column: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
        return pa.concat_arrays(
            [
                model.decode(column[rows])
                for rows in chunk_slices(offsets, _CHUNK_BYTES // 4)
            ]
        )

    return encoded.withColumn(
        "decoded", arrow_udf(decode, "string")(col("ids").cast("array<bigint>"))
    )
