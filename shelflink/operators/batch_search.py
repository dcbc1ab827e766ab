"""Batch search, implemented as a set containment join between query terms and title terms.

Searches with the same terms are deduplicated into one *query*. Titles are hash-partitioned into blocks, and each query
is routed to the blocks that contain its rarest term. Within a block, titles with that term are checked against the
remaining terms, then counted and ranked locally. The number of matches grows with searches times titles, so each
block emits only its top k per query.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_join,
    col,
    collect_list,
    desc,
    explode,
    min_by,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from shelflink.operators.joins import lookup_join, shuffled_join
from shelflink.operators.ranking import top_per_group
from shelflink.operators.search import term_frequencies, posting_weight
from shelflink.storage.scratch import materialize

# Sum weights as scaled integers so that equal scores tie regardless of term order.
_SCORE_SCALE = 1_000_000
_CANDIDATE_BATCH_SIZE = 1 << 16
_TOP_HIT_COLUMNS = ["question_no", "bib_id", "points", "n_hits"]


def _positions_within_runs(run_lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run."""
    return np.arange(run_lengths.sum()) - np.repeat(
        np.cumsum(run_lengths) - run_lengths, run_lengths
    )


class _PostingsBlock:
    """The postings of one block, sorted by a (term, title) key. An extra term ID is reserved for unknown terms."""

    def __init__(self, postings: pa.Table):
        terms = postings["term"].combine_chunks().dictionary_encode()
        self.vocabulary = terms.dictionary
        self.bib_ids, title_idx = np.unique(
            postings["bib_id"].to_numpy(), return_inverse=True
        )
        keys = terms.indices.to_numpy().astype(np.int64) << 32 | title_idx
        order = np.argsort(keys)
        self.keys = keys[order]
        self.points = postings["points"].to_numpy()[order]
        self.starts = np.searchsorted(
            self.keys, np.arange(len(self.vocabulary) + 2) << 32
        )
        self.sizes = np.diff(self.starts)

    def hits(
        self, terms: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the query index, title index and scaled score of each match.

        Each query is a slice of ``terms`` defined by ``offsets`` and ``lengths``, with its rarest term first.
        """
        rarest_terms = terms[offsets]
        query_idx = np.repeat(np.arange(len(offsets)), self.sizes[rarest_terms])
        pos = self.starts[rarest_terms][query_idx] + _positions_within_runs(
            self.sizes[rarest_terms]
        )
        candidates = np.stack(
            [query_idx, self.keys[pos] & 0xFFFFFFFF, self.points[pos]]
        )
        matches = []
        for n_checked in count(1):
            is_match = lengths[candidates[0]] == n_checked
            matches.append(candidates[:, is_match])
            query_idx, title_idx, scores = candidates[:, ~is_match]
            if not len(query_idx):
                return np.hstack(matches)
            probe_keys = terms[offsets[query_idx] + n_checked] << 32 | title_idx
            pos = np.minimum(np.searchsorted(self.keys, probe_keys), len(self.keys) - 1)
            hit_idx = np.flatnonzero(self.keys[pos] == probe_keys)
            candidates = np.stack(
                [
                    query_idx[hit_idx],
                    title_idx[hit_idx],
                    scores[hit_idx] + self.points[pos[hit_idx]],
                ]
            )

    def leaders(self, queries: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
        """Yield the top ``k`` matches for each query.

        ``n_hits`` holds the query's total match count for this block on its first row, and 0 on the others.
        """
        lengths = pc.list_value_length(queries["terms"]).to_numpy()
        vocab_idx = pc.index_in(queries["terms"].flatten(), self.vocabulary)
        terms = vocab_idx.fill_null(len(self.vocabulary)).to_numpy().astype(np.int64)
        rows = np.arange(len(queries))
        offsets = np.cumsum(lengths) - lengths
        terms = terms[np.lexsort((self.sizes[terms], np.repeat(rows, lengths)))]
        batch_ids = np.cumsum(self.sizes[terms[offsets]]) // _CANDIDATE_BATCH_SIZE
        for batch_rows in np.split(rows, np.flatnonzero(np.diff(batch_ids)) + 1):
            query_idx, title_idx, scores = self.hits(
                terms, offsets[batch_rows], lengths[batch_rows]
            )
            n_hits = np.bincount(query_idx)
            ranks = _positions_within_runs(n_hits)
            top_k = np.lexsort((title_idx, -scores, query_idx))[ranks < k]
            counts = np.where(ranks[ranks < k] == 0, n_hits[query_idx[top_k]], 0)
            query_ids = queries["question_no"].take(batch_rows[query_idx[top_k]])
            yield pa.record_batch(
                [query_ids, self.bib_ids[title_idx[top_k]], scores[top_k], counts],
                _TOP_HIT_COLUMNS,
            )


def _search_block(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer a block's postings, then stream its queries against them. Postings must precede queries in the input."""
    postings, block = [], None
    for batch in batches:
        n_postings = batch["question_no"].null_count
        if n_postings:
            postings.append(batch[:n_postings])
        if n_postings < len(batch):
            block = block or _PostingsBlock(pa.Table.from_batches(postings))
            postings = []
            yield from block.leaders(batch[n_postings:], k)


def _with_query_keys(searches: DataFrame) -> DataFrame:
    tokenized = searches.select(
        "search_id", term_frequencies("text")["term"].alias("terms")
    )
    return tokenized.withColumn("question", unhex(sha2(array_join("terms", " "), 256)))


def _route_queries_to_blocks(queries: DataFrame, postings: DataFrame) -> DataFrame:
    """Replicate each query and its ``terms`` to every ``block`` that contains its rarest term."""
    term_blocks = materialize(postings.groupBy("term", "block").count())
    doc_frequencies = term_blocks.groupBy("term").agg(F.sum("count").alias("n_records"))
    query_terms = queries.select("question_no", explode("terms").alias("term"))
    with_frequencies = lookup_join(query_terms, doc_frequencies, "term", "left").fillna(
        {"n_records": 0}
    )
    rarest_term = min_by("term", struct("n_records", "term")).alias("term")
    probes = with_frequencies.groupBy("question_no").agg(
        rarest_term, collect_list("term").alias("terms")
    )
    return shuffled_join(probes, term_blocks, "term").select(
        "block", "question_no", "terms"
    )


def _get_top_hits_per_block(
    queries: DataFrame, index: DataFrame, k: int, titles_per_block: int
) -> DataFrame:
    """Partition the index into blocks and return each block's top ``k`` hits per query (``_PostingsBlock.leaders``)."""
    n_blocks = (
        index.agg(approx_count_distinct("bib_id")).first()[0] // titles_per_block + 1
    )
    block = pmod(xxhash64("bib_id"), n_blocks).cast("int").alias("block")
    scaled_weight = (
        F.round(posting_weight() * _SCORE_SCALE).cast("bigint").alias("points")
    )
    query_terms = materialize(queries.select(explode("terms").alias("term")).distinct())
    valid_index = index.dropna(subset=["bib_id", "n_own", "n_linked", "n_records"])
    postings = lookup_join(valid_index, query_terms, "term", "left_semi").select(
        block, "term", "bib_id", scaled_weight
    )
    # Pad postings with empty arrays because Spark is very slow at converting long runs of null arrays to Arrow.
    padded = postings.withColumn("terms", array().cast("array<string>"))
    combined = padded.unionByName(
        _route_queries_to_blocks(queries, postings), allowMissingColumns=True
    )
    partitioned = (
        combined.repartitionById(n_blocks, "block")
        .drop("block")
        .sortWithinPartitions("question_no")
    )
    return partitioned.mapInArrow(
        partial(_search_block, k),
        ", ".join(f"{name} bigint" for name in _TOP_HIT_COLUMNS),
    )


def search_all(
    index: DataFrame, searches: DataFrame, k: int = 10, titles_per_block: int = 65_536
) -> DataFrame:
    """For each ``search_id``, return the top ``k`` titles in the inverted index that match every term in its ``text``.

    Each hit has a 1-based ``rank_no``, a ``bib_id`` and the ``score`` from ``search.search``, with each term's weight
    rounded to six decimal places. Ties are broken by lowest ``bib_id``. ``n_hits`` is the total number of matching
    titles. A search with no hits, such as one with no terms, returns one row with null hit columns and ``n_hits`` of 0.
    Duplicate searches each get their own results.

    Each task holds one block of titles in memory; the block size does not affect the result. ``index`` is scanned
    three times, so it should be a materialized table.
    """
    if k < 1:
        raise ValueError("a search must ask for at least one title")
    keyed_searches = materialize(_with_query_keys(searches))
    distinct_queries = keyed_searches.select("question", "terms").distinct()
    queries = materialize(
        distinct_queries.withColumn("question_no", monotonically_increasing_id())
    )
    block_hits = materialize(
        _get_top_hits_per_block(queries, index, k, titles_per_block)
    )
    top_hits = top_per_group(
        block_hits.drop("n_hits"), ["question_no"], [desc("points"), "bib_id"], k
    )
    hit_counts = block_hits.groupBy("question_no").agg(F.sum("n_hits").alias("n_hits"))
    query_results = top_hits.join(hit_counts, "question_no").join(
        queries.drop("terms"), "question_no"
    )
    search_results = lookup_join(
        keyed_searches, query_results, "question", "left"
    ).fillna({"n_hits": 0})
    score = (col("points") / _SCORE_SCALE).alias("score")
    return search_results.select("search_id", "rank_no", "bib_id", score, "n_hits")
