"""Time-forward processing of Merkle trees (Chiang et al., 1995), using message passing instead of node lookups.

Nodes are labelled in post-order, and messages are held in a priority queue keyed by recipient label. An ascending sweep
passes child digests to each parent, and a descending sweep passes each child the rest of its proof. Nearly all of the
queue is on disk, as runs sorted by Spark; only the messages a task sends to its own nodes are kept in a heap, which
holds a few messages per level.

Levels are processed in *tiers*. A tier splits every tree into *blocks*, fixed-height subtrees that any task can
process, and the block roots become the leaves of the next tier. This parallelizes a large tree across all tasks.
"""

import hashlib
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, shiftleft, struct
from pyspark.sql.pandas.types import from_arrow_type

from shelflink.llm.frames import Batches, Columns, map_batches
from shelflink.operators.joins import repartition_for_parallelism
from shelflink.storage.scratch import materialize

_LEVEL_BITS = 6
_ROWS_PER_BATCH = 2048
_LABEL_SENTINEL = 2**63 - 1

_NODES_SCHEMA = pa.schema(
    {"tree": pa.string(), "size": pa.int64(), "block": pa.int64(), "label": pa.int64()}
    | {"children": pa.list_(pa.string()), "digest": pa.string(), "is_top": pa.bool_()}
)
_STEP_TYPE = pa.struct({"left": pa.string(), "right": pa.string()})
_SUFFIX_ARROW_TYPE = pa.struct(
    {"steps": pa.list_(_STEP_TYPE), "roots": pa.list_(pa.string())}
)
SUFFIX_TYPE = from_arrow_type(_SUFFIX_ARROW_TYPE)


class _MessageQueue:
    """Priority queue that merges a sorted run of any length with new messages. Each tuple starts with its recipient."""

    def __init__(self, sorted_run: Iterator[tuple]):
        self._run, self._heap = sorted_run, []
        self._read()

    def _read(self) -> None:
        self._last_read = next(self._run, None)
        if self._last_read:
            self.send(self._last_read)

    def send(self, message: tuple) -> None:
        heapq.heappush(self._heap, message)

    def deliveries(self) -> Iterator[list[tuple]]:
        """Yield messages grouped by recipient, in order. Messages may be sent to later recipients during iteration."""
        while self._heap:
            recipient, messages = self._heap[0][0], []
            while self._heap and self._heap[0][0] == recipient:
                messages.append(heapq.heappop(self._heap))
                if messages[-1] is self._last_read:
                    self._read()
            yield messages


def _rows(batch: pa.RecordBatch, *column_names: str) -> Iterator[tuple]:
    return zip(*(batch[name].to_pylist() for name in column_names))


@dataclass(frozen=True)
class TreeShape:
    """Tree layout in which nodes have up to ``fan_out`` children and a block spans ``block_levels`` levels."""

    fan_out: int
    block_levels: int

    @property
    def block_leaves(self) -> int:
        return self.fan_out**self.block_levels

    def _label(self, level: int, index: int) -> int:
        """Pack the node's last possible leaf position and its level into a label that sorts after its children's."""
        return (index + 1) * self.fan_out**level - 1 << _LEVEL_BITS | level

    def _place(self, label: int) -> tuple[int, int]:
        last_leaf, level = divmod(label, 1 << _LEVEL_BITS)
        return level, last_leaf // self.fan_out**level

    def _to_parent(
        self, tree: str, size: int, level: int, index: int, digest: str
    ) -> tuple:
        return (
            (tree, self._label(level + 1, index // self.fan_out)),
            index,
            size,
            digest,
        )

    def _inner_nodes(self, leaves: Iterator[tuple]) -> Iterator[tuple]:
        queue = _MessageQueue(
            self._to_parent(tree, size, 0, position, digest)
            for tree, size, position, digest in leaves
        )
        for messages in queue.deliveries():
            (tree, label), _, size, _ = messages[0]
            (level, index), children = self._place(label), [
                message[-1] for message in messages
            ]
            digest = hashlib.sha256("".join(children).encode()).hexdigest()
            is_block_root = level == self.block_levels or self.fan_out**level >= size
            if not is_block_root:
                queue.send(self._to_parent(tree, size, level, index, digest))
            yield tree, size, index // self.fan_out ** (
                self.block_levels - level
            ), label, children, digest, is_block_root

    def sweep_up(self, batches: Batches) -> Iterator[Columns]:
        """Compute the internal nodes of each block from its sorted leaves."""
        leaves = (
            leaf
            for batch in batches
            for leaf in _rows(batch, "tree", "size", "position", "digest")
        )
        for nodes in batched(self._inner_nodes(leaves), _ROWS_PER_BATCH):
            yield dict(zip(_NODES_SCHEMA.names, zip(*nodes)))

    def sweep_down(self, batches: Batches) -> Batches:
        """Yield leaves with their proof suffixes, given each block's ``suffix``, then its nodes in descending order."""
        queue = []
        for batch in (
            input_batch.slice(offset, _ROWS_PER_BATCH)
            for input_batch in batches
            for offset in _batch_starts(input_batch)
        ):
            leaf_suffixes = []
            for label, children, suffix in _rows(batch, "label", "children", "suffix"):
                if suffix:
                    heapq.heappush(
                        queue,
                        (
                            -label,
                            [tuple(step.values()) for step in suffix["steps"]],
                            suffix["roots"],
                        ),
                    )
                    continue
                _, steps, roots = heapq.heappop(queue)
                if not children:
                    leaf_suffixes.append((steps, roots))
                    continue
                level, index = self._place(label)
                for slot in range(len(children)):
                    step = "".join(children[:slot]), "".join(children[slot + 1 :])
                    heapq.heappush(
                        queue,
                        (
                            -self._label(level - 1, index * self.fan_out + slot),
                            [step, *steps],
                            roots,
                        ),
                    )
            yield pa.record_batch(
                {
                    "leaf": batch["leaf"].drop_null(),
                    "suffix": pa.array(leaf_suffixes, _SUFFIX_ARROW_TYPE),
                }
            )


def _batch_starts(batch: pa.RecordBatch) -> range:
    return range(0, len(batch), _ROWS_PER_BATCH)


class MerkleForest:
    """Merkle trees over stored leaves with a string ``tree``, its ``size``, a 0-based ``position`` and a ``digest``.

    ``roots`` has the same columns for the root of each tree. A single leaf is its own root.
    """

    def __init__(self, leaves: DataFrame, shape: TreeShape):
        self._shape, self._tiers = shape, []
        max_size = leaves.agg(F.max("size")).first()[0] or 0
        while max_size > 1 or not self._tiers:
            runs = repartition_for_parallelism(
                self._in_blocks(leaves.where("size > 1")), "tree", "block"
            )
            runs = runs.select(
                "tree", "size", "position", "digest"
            ).sortWithinPartitions("tree", "position")
            nodes = materialize(map_batches(runs, shape.sweep_up, _NODES_SCHEMA))
            self._tiers.append((leaves, nodes))
            n_blocks_expr = f"(size - 1) DIV {shape.block_leaves} + 1 AS size"
            block_roots = nodes.where("is_top").selectExpr(
                "tree", n_blocks_expr, "block AS position", "digest"
            )
            leaves = block_roots.unionByName(
                leaves.where("size = 1").select(block_roots.columns)
            )
            max_size = -(-max_size // shape.block_leaves)
        self.roots = leaves

    def _in_blocks(self, leaves: DataFrame) -> DataFrame:
        return leaves.withColumn(
            "block", expr(f"position DIV {self._shape.block_leaves}")
        )

    def proofs(self, suffixes: DataFrame) -> DataFrame:
        """Return each leaf with all its columns and its proof: its own steps, then the ``suffix`` of its ``tree``."""
        suffixes = suffixes.select("tree", lit(0).alias("position"), "suffix")
        for leaves, nodes in reversed(self._tiers):
            label = shiftleft("position", _LEVEL_BITS).alias("label")
            leaf = struct(*leaves.columns).alias("leaf")
            block_suffixes = suffixes.selectExpr(
                "tree", "position AS block", f"{_LABEL_SENTINEL} AS label", "suffix"
            )
            sweep_input = (
                self._in_blocks(leaves)
                .select("tree", "block", label, leaf)
                .unionByName(
                    nodes.select("tree", "block", "label", "children"),
                    allowMissingColumns=True,
                )
                .unionByName(block_suffixes, allowMissingColumns=True)
            )
            runs = repartition_for_parallelism(
                sweep_input, "tree", "block"
            ).sortWithinPartitions("tree", "block", desc("label"))
            leaf_suffixes = runs.mapInArrow(
                self._shape.sweep_down,
                sweep_input.select("leaf", "suffix").schema.toNullable(),
            )
            suffixes = leaf_suffixes.select("leaf.*", "suffix")
        return suffixes
