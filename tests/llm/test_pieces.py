import hashlib
import os
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shelflink.llm import queries
from shelflink.llm.pieces import PieceModel, decode_documents, encode_documents
from shelflink.llm.texts import Texts
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    TextGenerator,
    assert_extra_columns_preserved,
    rows_of,
    read_table_rows,
    with_conflicting_columns,
)

REFERENCE_TOKENIZER = SentencePieceProcessor(
    model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
)
UNCHECKED_MODEL = PieceModel.load(check=False)

FRAGMENTS = [
    *" ▁\n\r\0é𝔘漢",
    " " * 37,
    "the",
    "ing",
    "aaaaa",
    "=" * 70,
    "<s>",
    "</s>",
    "<0x41>",
]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4)
)
def test_encoding_matches_sentencepiece(texts):
    ids = UNCHECKED_MODEL.encode(Texts.of(pa.array(texts, pa.string())))
    assert ids.to_pylist() == [
        REFERENCE_TOKENIZER.encode(text, add_eos=True) for text in texts
    ]
    assert UNCHECKED_MODEL.decode(ids).to_pylist() == [
        REFERENCE_TOKENIZER.decode(row) for row in ids.to_pylist()
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([0, 1, 2, 35, 172, 198, 231, 258, 259, 28705])
            | st.integers(0, 31999)
        )
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(rows):
    decoded = UNCHECKED_MODEL.decode(pa.array(rows, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        REFERENCE_TOKENIZER.decode(row) or "" for row in rows
    ]


def test_mismatch_with_sentencepiece_raises(monkeypatch):
    model = PieceModel.load()
    monkeypatch.setattr(model, "_byte_ids", model._byte_ids[::-1])
    with pytest.raises(ValueError, match="differ"):
        model.encode(Texts.of(pa.array(["fine", "not 𝔘 fine"])))


def test_round_trip_handles_edge_case_and_long_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, TextGenerator(11).prose(5000)),
        (2, TextGenerator(12).words(3000).replace(" ", "")),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), ["IDS", "decoded"]
    )
    model = PieceModel.load()
    result = decode_documents(encode_documents(docs, model), model)
    ids = [REFERENCE_TOKENIZER.encode(text or "", add_eos=True) for _, text in rows]
    expected = [
        (row[0], token_ids, REFERENCE_TOKENIZER.decode(token_ids))
        for row, token_ids in zip(rows, ids)
    ]
    assert [
        tuple(row) for row in result.select("doc_id", "ids", "decoded").collect()
    ] == expected
    assert_extra_columns_preserved(result)
    assert encode_documents(docs.limit(0), model).collect() == []


def test_decodes_null_and_out_of_range_ids(spark):
    encoded = spark.createDataFrame(
        [(None,), ([],), ([None, -1, 32000],)], "ids array<int>"
    )
    assert [
        row.decoded for row in decode_documents(encoded, UNCHECKED_MODEL).collect()
    ] == ["", "", REFERENCE_TOKENIZER.decode([0] * 3)]


def test_report_digests_match_sentencepiece(spark, sample_corpus):
    def expected_row(doc_id, text):
        ids = REFERENCE_TOKENIZER.encode(text, add_eos=True)
        outputs = " ".join(map(str, ids)), REFERENCE_TOKENIZER.decode(ids)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(output.encode()).hexdigest() for output in outputs),
        )

    rows = read_table_rows(sample_corpus, "documents", "doc_id", "text")
    assert rows_of(queries.sentencepiece_round_trip(spark, sample_corpus)) == Counter(
        expected_row(*row) for row in rows
    )
