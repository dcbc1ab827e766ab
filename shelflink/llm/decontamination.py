"""Detect training documents that are contaminated with benchmark items.

Items are stored in BM25 indexes, which are queried with every passage of every document. Questions and answers are
indexed by word to match edited copies. Short windows of them are also indexed by word n-gram (*run*) to match quotes
from long items. Retrieved candidates are then verified by their verbatim overlap with the document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    flatten,
    length,
    pmod,
    regexp_extract,
    sha2,
    size,
    sort_array,
    substr,
    when,
    xxhash64,
)

from shelflink.llm.arrays import (
    ranges_to_mask,
    to_list_array,
    search_sorted,
    lengths_to_offsets,
    owners,
    expand_ranges,
    chunk_slices,
    segment_sum,
    window_hashes,
)
from shelflink.llm.bm25 import Bm25Index, inverse_document_frequency
from shelflink.llm.frames import (
    Batches,
    Columns,
    map_batches,
    pack_row,
    apply_text_udf,
    unpack_rows,
)
from shelflink.llm.terms import fold, tokenize_terms
from shelflink.llm.texts import Texts, Words
from shelflink.operators.joins import lookup_join
from shelflink.storage.scratch import materialize

# Questions and answers are indexed in parts of at most this many words. Passages are twice as long and overlap by half,
# so any part that appears in a document is fully contained in one of its passages.
_PART_WORDS = 64
_QUERY_WORDS_PER_BATCH = 1 << 17

_HASH_LIST_TYPE = pa.list_(pa.int64())
_ITEMS_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "n_question": pa.int64(),
        "words": _HASH_LIST_TYPE,
        "runs": _HASH_LIST_TYPE,
    }
)
_LEAK_TYPE = pa.struct(
    {"item_id": pa.int64()}
    | {name: pa.float64() for name in ("score", "question_overlap", "answer_overlap")}
)
_LEAKS_SCHEMA = pa.schema({"leaks": pa.list_(_LEAK_TYPE)})


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for deciding whether a document leaks a benchmark item.

    A passage must reach ``min_score`` times the maximum BM25 score of the question, the answer, a part of either, or a
    window. An item's word is *matched* if it belongs to an n-gram of ``run_words`` words that is also in the document.
    A leak requires matching ``min_overlap`` of the question or answer and ``min_words`` words in total, or all of a
    shorter item. A *quote* (all n-grams of ``quote_words`` consecutive words match) is a leak regardless of overlap.

    N-grams shared by more than ``max_sharers`` distinct items, such as common instructions, are treated as boilerplate.
    They count toward overlap, but not toward ``min_words`` or quotes. An item shorter than one n-gram can occur in
    prose by chance, so it only leaks if it matches the entire text.
    """

    min_score: float = 0.4
    run_words: int = 4
    min_overlap: float = 0.6
    min_words: int = 10
    quote_words: int = 13
    max_sharers: int = 3

    @property
    def quote_runs(self) -> int:
        return self.quote_words - self.run_words + 1


def _extract_item_terms(run_words: int, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        field_words = tokenize_terms(Texts.of(batch["sides"].flatten()))
        hashes = field_words.hashes(fold)
        offsets = field_words.offsets[::2]
        ngram_counts = np.maximum(np.diff(offsets) - run_words + 1, 0)
        ngrams = window_hashes(hashes, run_words)[
            expand_ranges(offsets[:-1], ngram_counts)
        ]
        yield {
            "item_id": batch["item_id"],
            "n_question": field_words.counts[::2],
            "words": to_list_array(hashes.view(np.int64), offsets),
            "runs": to_list_array(
                ngrams.view(np.int64), lengths_to_offsets(ngram_counts)
            ),
        }


@dataclass(frozen=True)
class _Terms:
    """Word or n-gram hashes for a subset of items, with each term's document frequency across all items."""

    hashes: np.ndarray
    offsets: np.ndarray
    n_holders: np.ndarray

    @classmethod
    def of(cls, column: pa.ChunkedArray, counts: pa.Table) -> "_Terms":
        hash_lists = column.combine_chunks()
        hashes = hash_lists.flatten().to_numpy()
        doc_freqs = counts["n_holders"].to_numpy()[
            pd.Index(counts["term"].to_numpy()).get_indexer(hashes)
        ]
        return cls(
            hashes.view(np.uint64),
            lengths_to_offsets(hash_lists.value_lengths().to_numpy()),
            doc_freqs,
        )

    def span(self, item: int) -> slice:
        return slice(self.offsets[item], self.offsets[item + 1])


class _ChunkIndex:
    """A BM25 index of term sequences from ``items``, each split evenly into chunks of at most ``width`` terms."""

    def __init__(
        self,
        hashes: np.ndarray,
        idf: np.ndarray,
        sizes: np.ndarray,
        items: np.ndarray,
        width: int,
        mean_length: float,
    ):
        seq_ids = owners(lengths_to_offsets(sizes))
        n_chunks = -(-sizes // width)
        chunk_ids = (
            lengths_to_offsets(n_chunks)[seq_ids]
            + expand_ranges(np.zeros_like(sizes), sizes)
            * n_chunks[seq_ids]
            // sizes[seq_ids]
        )
        unique_hashes, first_indices, term_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        self.vocabulary = pd.Index(unique_hashes)
        self.items = np.repeat(items, n_chunks)
        self.index = Bm25Index(term_ids, chunk_ids, idf[first_indices], mean_length)


class _LeakDetector:
    """Retrieves and verifies leak candidates for a subset of benchmark items."""

    def __init__(
        self,
        items: pa.Table,
        counts: pa.Table,
        n_items: int,
        mean_length: float,
        criteria: LeakCriteria,
    ):
        self._criteria = criteria
        self._ids = items["item_id"].to_pylist()
        self._question_lengths = items["n_question"].to_numpy()
        self._words, self._runs = words, ngrams = _Terms.of(
            items["words"], counts
        ), _Terms.of(items["runs"], counts)
        self._known_runs = pd.Index(np.unique(ngrams.hashes))
        self._is_own = ngrams.n_holders <= criteria.max_sharers

        item_indices = np.arange(len(items))
        idf = inverse_document_frequency(words.n_holders, n_items)
        field_lengths = np.column_stack(
            [self._question_lengths, np.diff(words.offsets) - self._question_lengths]
        ).ravel()
        self._parts = _ChunkIndex(
            words.hashes,
            idf,
            field_lengths,
            np.repeat(item_indices, 2),
            _PART_WORDS,
            mean_length,
        )
        # Windows are half as long as a quote, so every quote contains a full window and reaches its maximum score.
        width = (criteria.quote_runs + 1) // 2
        idf = inverse_document_frequency(ngrams.n_holders[self._is_own], n_items)
        n_distinctive = segment_sum(self._is_own, ngrams.offsets)
        self._windows = _ChunkIndex(
            ngrams.hashes[self._is_own], idf, n_distinctive, item_indices, width, width
        )

    def __call__(self, texts: Texts) -> Columns:
        words = tokenize_terms(texts)
        hashes = words.hashes(fold)
        ngrams = window_hashes(hashes, self._criteria.run_words)
        is_known = (self._known_runs.get_indexer(ngrams) >= 0) & (
            words.remaining() >= self._criteria.run_words
        )
        ngrams = ngrams[is_known]
        ngram_offsets = lengths_to_offsets(is_known)[words.offsets]
        ngram_ids = np.full(len(words), -1)
        ngram_ids[is_known] = self._windows.vocabulary.get_indexer(ngrams)
        ngrams = ngrams[np.lexsort((ngrams, owners(ngram_offsets)))]
        terms_by_index = {
            self._parts: self._parts.vocabulary.get_indexer(hashes),
            self._windows: ngram_ids,
        }
        leaks = [[] for _ in range(len(texts))]
        # A text with no matching n-grams can only leak an item if both are shorter than one n-gram.
        may_leak = (
            (np.diff(ngram_offsets) > 0) | (words.counts < self._criteria.run_words)
        ).tolist()
        for (row, item), score in self._retrieve(words, terms_by_index).items():
            if not may_leak[row]:
                continue
            text_words = hashes[slice(*words.offsets[row : row + 2])]
            text_ngrams = ngrams[slice(*ngram_offsets[row : row + 2])]
            if (
                word_matches := self._verify(item, text_words, text_ngrams)
            ) is not None:
                field_matches = np.split(word_matches, [self._question_lengths[item]])
                leaks[row].append(
                    (
                        self._ids[item],
                        score,
                        *(mask.mean() if len(mask) else None for mask in field_matches),
                    )
                )
        return {"leaks": leaks}

    def _retrieve(
        self, words: Words, terms_by_index: dict[_ChunkIndex, np.ndarray]
    ) -> dict[tuple[int, int], float]:
        """Return the highest passage score for each candidate (text, item) pair."""
        n_passages = np.maximum(-(-words.counts // _PART_WORDS) - 1, 1)
        rows = owners(lengths_to_offsets(n_passages))
        starts = words.offsets[rows] + _PART_WORDS * expand_ranges(
            np.zeros_like(n_passages), n_passages
        )
        lengths = np.minimum(2 * _PART_WORDS, words.offsets[rows + 1] - starts)
        best_scores = {}
        for batch in chunk_slices(lengths_to_offsets(lengths), _QUERY_WORDS_PER_BATCH):
            passage_ids = np.repeat(np.arange(batch.start, batch.stop), lengths[batch])
            positions = expand_ranges(starts[batch], lengths[batch])
            for chunk_index, term_ids in terms_by_index.items():
                query_terms = term_ids[positions]
                hits = chunk_index.index.search(
                    passage_ids[query_terms >= 0],
                    query_terms[query_terms >= 0],
                    self._criteria.min_score,
                )
                for query_ids, chunk_ids, scores in hits:
                    for pair, score in zip(
                        zip(
                            rows[query_ids].tolist(),
                            chunk_index.items[chunk_ids].tolist(),
                        ),
                        scores.tolist(),
                    ):
                        best_scores[pair] = max(score, best_scores.get(pair, 0))
        return best_scores

    def _verify(
        self, item: int, text_words: np.ndarray, text_ngrams: np.ndarray
    ) -> np.ndarray | None:
        """Return a mask of the item's matched words, or None if there is no leak. ``text_ngrams`` must be sorted."""
        criteria = self._criteria
        words = self._words.hashes[self._words.span(item)]
        ngram_span = self._runs.span(item)
        if len(words) < criteria.run_words:
            return (
                np.ones(len(words), bool) if np.array_equal(words, text_words) else None
            )
        ngram_matches = search_sorted(text_ngrams, self._runs.hashes[ngram_span])[1]
        is_distinctive = self._is_own[ngram_span]
        if not ngram_matches.any():
            return None

        def to_word_mask(ngram_mask: np.ndarray) -> np.ndarray:
            return ranges_to_mask(
                np.flatnonzero(ngram_mask),
                np.flatnonzero(ngram_mask) + criteria.run_words,
                len(words),
            )

        word_matches = to_word_mask(ngram_matches)
        distinctive_matches = ngram_matches & is_distinctive
        has_quote = (
            np.convolve(distinctive_matches, np.ones(criteria.quote_runs)).max()
            == criteria.quote_runs
        )
        has_min_words = distinctive_matches.any() and to_word_mask(
            distinctive_matches
        ).sum() >= min(criteria.min_words, to_word_mask(is_distinctive).sum())
        field_matches = np.split(word_matches, [self._question_lengths[item]])
        has_min_overlap = any(
            len(mask) and mask.mean() >= criteria.min_overlap for mask in field_matches
        )
        return (
            word_matches
            if has_quote or ngram_matches.all() or (has_min_words and has_min_overlap)
            else None
        )


def _build_detectors(
    items_df: DataFrame, criteria: LeakCriteria, index_words: int
) -> Iterator[_LeakDetector]:
    """Yield one detector per benchmark slice of about ``index_words`` words, using term weights from all items."""
    fields_df = items_df.selectExpr(
        "bigint(item_id) AS item_id", "array(string(question), string(answer)) AS sides"
    )
    hashed_df = map_batches(
        fields_df.distinct(),
        partial(_extract_item_terms, criteria.run_words),
        _ITEMS_SCHEMA,
    )
    nonempty_df = materialize(hashed_df.where("size(words) > 0"))
    n_question = col("n_question")
    n_answer = size("words") - col("n_question")
    parts_per_item = ceil(n_question / _PART_WORDS) + ceil(n_answer / _PART_WORDS)
    totals_df = nonempty_df.agg(count("*"), F.sum(size("words")), F.sum(parts_per_item))
    n_items, n_words, n_parts = (total or 1 for total in totals_df.first())
    n_slices = -(-n_words // index_words)
    sliced_df = nonempty_df.withColumn(
        "slice", pmod(xxhash64("item_id", "words"), n_slices)
    )
    item_terms_df = sliced_df.selectExpr(
        "slice",
        "xxhash64(words) AS holder",
        "explode(array_union(words, runs)) AS term",
    )
    term_counts_df = item_terms_df.groupBy("term").agg(
        count_distinct("holder").alias("n_holders"), collect_set("slice").alias("in")
    )
    for slice_id in range(n_slices):
        slice_terms = (
            term_counts_df.where(array_contains("in", slice_id)).drop("in").toArrow()
        )
        slice_items = sliced_df.where(col("slice") == slice_id).toArrow()
        yield _LeakDetector(
            slice_items, slice_terms, n_items, n_words / n_parts, criteria
        )


def _with_leaks(
    docs_df: DataFrame, items_df: DataFrame, criteria: LeakCriteria, index_words: int
) -> DataFrame:
    """Return each packed ``row`` with its ``leaks``. Slices after the first store only hits, keyed by text digest."""
    leak_columns = (
        apply_text_udf(detector, _LEAKS_SCHEMA)["leaks"]
        for detector in _build_detectors(items_df, criteria, index_words)
    )
    digest = sha2(col("text").cast("string"), 256).alias("digest")
    leaks_df = docs_df.select(
        pack_row(docs_df), digest, next(leak_columns).alias("leaks")
    )
    if hit_dfs := [
        materialize(docs_df.select(digest, leaks.alias("more")).where("size(more) > 0"))
        for leaks in leak_columns
    ]:
        deduplicated_df = reduce(
            DataFrame.union, (hit_df.dropDuplicates(["digest"]) for hit_df in hit_dfs)
        )
        extra_leaks_df = deduplicated_df.groupBy("digest").agg(
            flatten(collect_list("more")).alias("more")
        )
        leaks_df = lookup_join(leaks_df, extra_leaks_df, "digest", "left")
        leaks_df = leaks_df.withColumn(
            "leaks", coalesce(concat("leaks", "more"), "leaks")
        )
    return leaks_df


def split_question_answer(benchmark_df: DataFrame) -> DataFrame:
    """Split each item's ``text`` into an ``answer`` (the last sentence) and a ``question`` (everything before it)."""
    question = regexp_extract("text", r"(?s)^(.*(?:[.!?]\s|\n))\s*\S", 1)
    question = when(question != "", question).otherwise(col("text"))
    answer = substr("text", length(question) + 1)
    return benchmark_df.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs_df: DataFrame,
    items_df: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    index_words: int = 1 << 20,
) -> DataFrame:
    """Add a ``leaks`` column listing ``item_id``, BM25 ``score``, ``question_overlap`` and ``answer_overlap``.

    ``items_df`` must have an integer ``item_id``, a ``question`` and an ``answer``. Matching ignores case, punctuation
    and whitespace; in scripts without spaces, each character is a word. Each task receives an index of at most about
    ``index_words`` words. Larger benchmarks are sliced, which takes one corpus scan per slice but gives the same result.

    Null or empty texts have no leaks, and long texts are not truncated. Rows are processed independently, so null and
    duplicate ids are allowed. A null question or answer is treated as empty and has a null overlap. Duplicate items
    count once. An empty benchmark yields no leaks, empty input yields empty output, and an existing ``leaks`` column
    is overwritten.
    """
    leaks_df = _with_leaks(docs_df, items_df, criteria, index_words)
    return unpack_rows(leaks_df, docs_df.columns, {"leaks": sort_array("leaks")})


def drop_contaminated_documents(
    docs_df: DataFrame,
    items_df: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    index_words: int = 1 << 20,
) -> DataFrame:
    """Return the documents for which ``find_leaks`` reports no leaks, with only their original columns."""
    return unpack_rows(
        _with_leaks(docs_df, items_df, criteria, index_words).where("size(leaks) = 0"),
        docs_df.columns,
        {},
    )
