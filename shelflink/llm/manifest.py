"""Merkle manifests for datasets: one root hash covers all rows, and each row has a short inclusion proof.

Each source has a Merkle tree over its documents, whose root is the source's *subroot*. A top-level tree over the
subroots gives the *root*. Two copies of a dataset can thus be compared source by source, and a single document can be
verified on its own. All digests are SHA-256 in lowercase hex, and a parent is the digest of its concatenated children.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    to_json,
    when,
)

from shelflink.llm.frames import pack_row, unpack_rows
from shelflink.llm.sweeps import SUFFIX_TYPE, MerkleForest, TreeShape
from shelflink.operators.ranking import number_rows
from shelflink.storage.scratch import materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: Sequence[Column | str] = DOCUMENT_FIELDS) -> Column:
    """Hash a row's fields. A null is encoded as ``-``, and any other value as ``<byte length>:<value>``."""

    def encode_field(field: Column | str) -> Column:
        value = (col(field) if isinstance(field, str) else field).cast("string")
        return coalesce(
            concat(octet_length(value).cast("string"), lit(":"), value), lit("-")
        )

    return sha2(concat(*map(encode_field, fields)), 256)


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof"
) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest's root only if neither was modified."""
    return aggregate(
        proof,
        leaf,
        lambda digest, step: sha2(concat(step["left"], digest, step["right"]), 256),
    )


def _build_forest(
    leaves: DataFrame, order_by: Sequence[Column | str], shape: TreeShape
) -> MerkleForest:
    numbered = number_rows(materialize(leaves), ["tree"], order_by)
    return MerkleForest(numbered.withColumnRenamed("group_size", "size"), shape)


def build_manifest(
    leaves: DataFrame, fan_out: int = 3, block_levels: int = 6
) -> DataFrame:
    """Add ``position``, ``subroot``, ``root`` and ``proof`` to rows with a ``doc_id``, a ``source`` and a ``leaf``.

    Leaves are sorted by ``doc_id`` within each source, and subroots by the bytes of ``source``. Until one node remains,
    each group of ``fan_out`` consecutive nodes gets a parent, as does a final partial group; a single leaf is its own
    root. The proof has one step per level up to the root, holding the concatenated ``left`` and ``right`` siblings.
    ``block_levels`` only sets how many tree levels a task processes at a time, and never changes the result.

    Null sources form one source that sorts first. Null ids sort last, and ties on id are broken by leaf digest; each
    duplicate row gets its own leaf. A null leaf is treated as an empty string. Empty input has no root and returns no
    rows. Other columns are carried through the shuffles, so drop the text after computing ``leaf_digest``, which
    accepts text of any length.
    """
    if fan_out < 2 or block_levels < 1:
        raise ValueError(
            "a node needs room for two children, and a block at least one level"
        )
    shape = TreeShape(fan_out, block_levels)
    tree_key = coalesce(concat(lit(":"), col("source").cast("string")), lit("")).alias(
        "tree"
    )
    rows = leaves.select(
        tree_key, "doc_id", coalesce("leaf", lit("")).alias("digest"), pack_row(leaves)
    )
    source_trees = _build_forest(rows, [asc_nulls_last("doc_id"), "digest"], shape)
    top_tree = _build_forest(
        source_trees.roots.selectExpr("'' AS tree", "tree AS source", "digest"),
        ["source"],
        shape,
    )

    def build_suffix(steps: Column, ancestor_roots: Column) -> Column:
        return (
            struct(steps, concat(array("digest"), ancestor_roots))
            .cast(SUFFIX_TYPE)
            .alias("suffix")
        )

    subroots = top_tree.proofs(
        top_tree.roots.select("tree", build_suffix(array(), array()))
    )
    suffixes = subroots.select(
        col("source").alias("tree"),
        build_suffix(col("suffix.steps"), col("suffix.roots")),
    )
    roots = col("suffix.roots")
    new_cols = {
        "position": col("position"),
        "subroot": roots[0],
        "root": roots[1],
        "proof": col("suffix.steps"),
    }
    return unpack_rows(source_trees.proofs(suffixes), leaves.columns, new_cols)


def verify_rows(manifest: DataFrame, actual_leaf: Column | str) -> DataFrame:
    """Add ``folded_root``, recomputed from each row's proof and current leaf, and ``verified`` if it equals ``root``.

    A null leaf, such as that of a missing document, gives a null ``folded_root`` and fails verification.
    """
    recomputed = manifest.withColumn(
        "folded_root", compute_root_from_proof(actual_leaf)
    )
    return recomputed.withColumn(
        "verified", coalesce(col("folded_root") == col("root"), lit(False))
    )


def audit_copy(manifest: DataFrame, leaves: DataFrame, root: str) -> DataFrame:
    """Reconcile a dataset copy (``doc_id``, ``leaf``) with its manifest, returning a ``status`` for each id in either.

    Only ``root`` is trusted: a manifest row counts only if its proof verifies against it, and duplicates count once.
    For each id, ``n_missing`` counts manifest rows absent from the copy, and ``n_unlisted`` counts the reverse.
    The status is "missing" or "unlisted" if only that count is nonzero, "altered" if both are, and otherwise "intact".
    A document deleted from both tables is not detected here, but the copy's own manifest then has a different root.

    Null ids are grouped as one id, a null leaf is treated as an empty string, and duplicate dataset rows each count.
    Either table may be empty, and no other columns are read. Rows are partially aggregated before each shuffle, so
    skewed ids or leaves are safe.
    """
    leaf = coalesce("leaf", lit("")).alias("leaf")
    proof_hash = sha2(to_json("proof"), 256).alias("place")
    verified = (
        manifest.filter(compute_root_from_proof(leaf) == root)
        .select("doc_id", leaf, proof_hash)
        .distinct()
    )
    deltas = leaves.select("doc_id", leaf, lit(1).alias("sign")).union(
        verified.select("doc_id", "leaf", lit(-1))
    )
    net_counts = deltas.groupBy("doc_id", "leaf").agg(F.sum("sign").alias("surplus"))
    agg_exprs = expr("sum(greatest(-surplus, 0)) AS n_missing"), expr(
        "sum(greatest(surplus, 0)) AS n_unlisted"
    )
    missing = col("n_missing") > 0
    unlisted = col("n_unlisted") > 0
    status = (
        when(missing & unlisted, "altered")
        .when(missing, "missing")
        .when(unlisted, "unlisted")
    )
    return (
        net_counts.groupBy("doc_id")
        .agg(*agg_exprs)
        .withColumn("status", status.otherwise("intact"))
    )
