import hashlib
from collections import Counter
from itertools import batched

import pytest
from pyspark.sql.functions import col, lit, replace, when

from shelflink.llm import queries
from shelflink.llm.manifest import (
    DOCUMENT_FIELDS,
    audit_copy,
    build_manifest,
    leaf_digest,
    verify_rows,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    rows_of,
    read_table_rows,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(
        "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row
    )


def expected_merkle_tree(leaves, fan_out):
    """Return the Merkle root and each leaf's inclusion proof (its left and right siblings at every level)."""
    level, positions, proofs = leaves, range(len(leaves)), [() for _ in leaves]
    while len(level) > 1:
        groups = list(batched(level, fan_out))
        positions, offsets = zip(*(divmod(position, fan_out) for position in positions))
        steps = [
            ("".join(groups[i][:offset]), "".join(groups[i][offset + 1 :]))
            for i, offset in zip(positions, offsets)
        ]
        level, proofs = list(map(digest, groups)), [
            (*proof, step) for proof, step in zip(proofs, steps)
        ]
    return level[0], proofs


def expected_manifest(rows, fan_out=3):
    """Yield each row with its position, subroot, root and inclusion proof."""
    sources = sorted(
        {row[1] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, leaf_of(row))
    )
    rows_by_source = [
        [row for row in sorted_rows if row[1] == source] for source in sources
    ]
    trees = [
        expected_merkle_tree(list(map(leaf_of, source_rows)), fan_out)
        for source_rows in rows_by_source
    ]
    root, subroot_proofs = expected_merkle_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    for source_rows, (subroot, proofs), subroot_proof in zip(
        rows_by_source, trees, subroot_proofs
    ):
        for position, (row, proof) in enumerate(zip(source_rows, proofs)):
            yield row, position, subroot, root, proof + subroot_proof


def assert_manifest(manifest, rows, fan_out=3):
    selected = manifest.select("doc_id", "leaf", "position", "subroot", "root", "proof")
    actual = Counter(
        (*row[:-1], tuple(map(tuple, row.proof))) for row in selected.collect()
    )
    assert actual == Counter(
        (row[0], leaf_of(row), *rest) for row, *rest in expected_manifest(rows, fan_out)
    )


@pytest.mark.parametrize("fan_out, block_levels", [(3, 2), (2, 12)])
def test_manifest_matches_reference_merkle_trees(spark, fan_out, block_levels):
    sizes = {
        None: 2,
        "": 1,
        "a": 3,
        "B": 9,
        "b": 10,
        "\uffff": 81,
        "😀": 82,
        "hot": 700,
    } | dict.fromkeys("cdefg", 4)
    rows = [
        (7 * i - 50, source, "en", i, f"text {i}")
        for source, size in sizes.items()
        for i in range(size)
    ]
    rows += [
        (doc_id, "odd", None, None, text)
        for doc_id, text in [*EDGE_CASE_ROWS, (1, "é" * 2_000_000)]
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        ["tree", "row", "digest", "size", "Root"],
    )

    manifest = build_manifest(
        docs.withColumn("leaf", leaf_digest()), fan_out, block_levels
    ).cache()

    assert_manifest(manifest, rows, fan_out)
    assert_extra_columns_preserved(manifest)
    # Simulate corruption: one edited text and one missing document.
    corrupted = manifest.withColumn(
        "text", replace("text", lit("text 698"), lit("text"))
    )
    result = verify_rows(
        corrupted, when(~col("text").eqNullSafe("text 699"), leaf_digest())
    )
    assert rows_of(result.filter("NOT verified"), "source", "n_chars") == Counter(
        [("hot", 698), ("hot", 699)]
    )


def test_single_leaf_is_root_and_empty_table_gives_empty_manifest(spark):
    leaves = spark.createDataFrame(
        [(1, None, "abc")], "doc_id long, source string, leaf string"
    )
    assert [tuple(row) for row in build_manifest(leaves).collect()] == [
        (1, None, "abc", 0, "abc", "abc", [])
    ]
    assert build_manifest(leaves.limit(0)).collect() == []


def test_manifest_on_sample_corpus(spark, sample_corpus):
    rows = read_table_rows(sample_corpus, "documents", *DOCUMENT_FIELDS)
    assert_manifest(queries.dataset_manifest(spark, sample_corpus), rows)


def test_audit_reports_differences_and_ignores_forged_manifest_entries(spark):
    def make_leaves(rows):
        df = spark.createDataFrame(
            [(row[0], leaf_of(row)) for row in rows], "doc_id long, leaf string"
        )
        return with_conflicting_columns(df, ["status", "sign", "place"])

    # Synthetic documents and a deliberately corrupted copy.
    rows = [
        (doc_id, f"s{i % 2}", "en", 4, "text")
        for i, doc_id in enumerate([0, 1, 2, 3, 4, 5, None])
    ]
    original = [*rows, rows[3], rows[5]]
    altered_row = (*rows[1][:-1], "lies")
    copy = [
        rows[0],
        altered_row,
        rows[3],
        rows[4],
        rows[4],
        rows[5],
        rows[5],
        rows[6],
        (9, None, None, None, None),
    ]
    authentic, forged = (
        list(expected_manifest(dataset)) for dataset in (original, copy)
    )
    root = authentic[0][3]
    entries = [
        (row[0], leaf_of(row), root, list(proof))
        for row, *_, proof in [*authentic, *authentic, *forged]
    ]
    schema = "doc_id long, leaf string, root string, proof array<struct<left: string, right: string>>"
    manifest = spark.createDataFrame(entries, schema)

    assert rows_of(audit_copy(manifest, make_leaves(copy), root)) == Counter(
        [
            (0, 0, 0, "intact"),
            (1, 1, 1, "altered"),
            (2, 1, 0, "missing"),
            (3, 1, 0, "missing"),
        ]
        + [
            (4, 0, 1, "unlisted"),
            (5, 0, 0, "intact"),
            (None, 0, 0, "intact"),
            (9, 0, 1, "unlisted"),
        ]
    )
    assert rows_of(audit_copy(manifest, make_leaves([]), root), "status") == {
        ("missing",): len(rows)
    }
    assert rows_of(
        audit_copy(manifest.limit(0), make_leaves(rows), root), "status"
    ) == {("unlisted",): len(rows)}
