"""A document-partitioned positional inverted index with per-segment phrase search.

The index is a Parquet table with one row per segment, each covering a few megabytes of text. A segment numbers the
words of its documents consecutively and stores the positions of each term. Posting lists are local to a segment,
so frequent terms cause no task skew, and neither indexing nor searching shuffles any postings.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from galeframe.llm.arrays import (
    iter_bounded_slices,
    sizes_to_offsets,
    to_binary_array,
    flatten_binary_array,
    offsets_to_parent_indices,
    concat_ranges,
)
from galeframe.llm.text import id_and_text_columns, split_words, iter_text_slices
from galeframe.runtime.files import escape_glob_path

SEGMENT_BYTES = 2**21
# ``terms`` holds the concatenated term bytes. The next three columns are ``UINT32_DTYPE`` arrays: each term's size
# in bytes, its frequency, and its ascending positions, concatenated in term order.
SEGMENT_SCHEMA = (
    "segment long, doc_ids array<long>, word_counts array<long>, "
    "terms binary, term_sizes binary, frequencies binary, positions binary"
)
UINT32_DTYPE = np.dtype("<u4")
CANDIDATES_PER_STEP = 2**19
NO_POSITION = 2**32 - 2


def build_phrase_index(
    documents: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Index every word in ``text``, write the index to a new folder, and return the stored segment table.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each row is indexed
    separately regardless of its id. Null text has no words, and a document is never split across segments.
    """
    schema = StructType.fromDDL(SEGMENT_SCHEMA)
    build_segments = partial(
        _build_inverted_segments,
        segment_bytes=segment_bytes,
        schema=to_arrow_schema(schema),
    )
    # Rows are large, so use small row groups to limit writer and reader memory.
    options = {
        "parquet.block.row.count.limit": "2",
        "parquet.enable.dictionary": "false",
        "compression": "zstd",
    }
    documents.select(id_and_text_columns()).mapInArrow(
        build_segments, schema
    ).write.options(**options).parquet(folder)
    return documents.sparkSession.read.parquet(escape_glob_path(folder))


class PhraseOccurrences(NamedTuple):
    """Phrase matches: the phrase index, and the segment-relative document index and word range ``[start, stop)``."""

    phrase: np.ndarray
    document: np.ndarray
    start: np.ndarray
    stop: np.ndarray


class IndexSegment:
    """The posting lists of one stored segment, restricted to the terms in ``vocabulary``."""

    def __init__(self, row: dict, vocabulary: pa.LargeBinaryArray):
        term_sizes, frequencies, positions = (
            np.frombuffer(row[name], UINT32_DTYPE)
            for name in ("term_sizes", "frequencies", "positions")
        )
        vocab_indices = pc.index_in(
            to_binary_array(row["terms"], sizes_to_offsets(term_sizes)), vocabulary
        )
        segment_term_ids = np.flatnonzero(vocab_indices.is_valid())
        term_ids = vocab_indices.drop_null().to_numpy()
        list_starts, self._frequencies = np.zeros((2, len(vocabulary)), np.int64)
        list_starts[term_ids], self._frequencies[term_ids] = (
            sizes_to_offsets(frequencies)[segment_term_ids],
            frequencies[segment_term_ids],
        )
        self._list_bounds = sizes_to_offsets(self._frequencies)
        # Pack (term, position) into one sorted array so lookups can be vectorized across all posting lists.
        postings = (
            offsets_to_parent_indices(self._list_bounds) << 32
            | positions[concat_ranges(list_starts, self._frequencies)]
        )
        self._postings = np.append(postings, np.iinfo(np.int64).max)
        self.document_bounds = sizes_to_offsets(row["word_counts"])

    def find(self, phrases: np.ndarray, slop: int) -> Iterator[PhraseOccurrences]:
        """Yield all matches of equal-length phrases, given as rows of term ids, in batches of bounded size.

        A phrase matches at a start position if its words appear in order with at most ``slop`` intervening words
        in total; the shortest such match is returned. Candidate starts come from the rarest term's posting list,
        shifted by its offset in the phrase, and are filtered against the other lists, shortest first.
        """
        frequency_order = self._frequencies[phrases].argsort(axis=1)
        rarest_terms = np.take_along_axis(
            phrases, frequency_order[:, :1], axis=1
        ).ravel()
        for batch_slice in iter_bounded_slices(
            self._frequencies[rarest_terms] * (slop + 1), CANDIDATES_PER_STEP
        ):
            counts = self._frequencies[rarest_terms[batch_slice]]
            phrase_indices = np.arange(batch_slice.start, batch_slice.stop).repeat(
                counts
            )
            starts = (
                self._postings[
                    concat_ranges(self._list_bounds[rarest_terms[batch_slice]], counts)
                ]
                % 2**32
                - frequency_order[phrase_indices, 0]
            )
            slop_starts = starts[:, None] - np.arange(slop + 1)
            phrase_indices, starts = np.divmod(
                np.unique_counts(
                    (phrase_indices[:, None] << 32 | slop_starts)[slop_starts >= 0]
                ).values,
                2**32,
            )
            for offsets in frequency_order.T[1:]:
                min_positions = starts + offsets[phrase_indices]
                within_slop = (
                    self._next(
                        phrases[phrase_indices, offsets[phrase_indices]], min_positions
                    )
                    <= min_positions + slop
                )
                phrase_indices = phrase_indices[within_slop]
                starts = starts[within_slop]
            yield self._in_order(phrases, phrase_indices, starts, slop)

    def _in_order(
        self,
        phrases: np.ndarray,
        phrase_indices: np.ndarray,
        starts: np.ndarray,
        slop: int,
    ) -> PhraseOccurrences:
        """Keep candidates that start with the first term and match the rest in order, within ``slop`` and one document."""
        stops = starts
        for term_ids in phrases.T:
            stops = self._next(term_ids[phrase_indices], stops) + 1
        doc_indices = self.document_bounds.searchsorted(starts, "right") - 1
        max_stops = np.minimum(
            starts + phrases.shape[1] + slop, self.document_bounds[doc_indices + 1]
        )
        is_match = (self._next(phrases[phrase_indices, 0], starts) == starts) & (
            stops <= max_stops
        )
        return PhraseOccurrences(
            phrase_indices[is_match],
            doc_indices[is_match],
            starts[is_match],
            stops[is_match],
        )

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given position, or ``NO_POSITION``."""
        term_prefixes = term_ids.astype(np.int64) << 32
        return np.minimum(
            self._postings[self._postings.searchsorted(term_prefixes + positions)]
            - term_prefixes,
            NO_POSITION,
        )


def _build_inverted_segments(
    batches: Iterator[pa.RecordBatch], *, segment_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    text_slices = (
        (batch, *text_slice)
        for batch in batches
        for text_slice in iter_text_slices(batch["text"], segment_bytes)
    )
    for segment_id, (batch, row_slice, texts) in enumerate(
        text_slices, TaskContext.get().partitionId() << 32
    ):
        words = split_words(texts)
        encoded = words.values.dictionary_encode()
        term_ids = encoded.indices.to_numpy().astype(np.int64)
        term_bytes, term_offsets = flatten_binary_array(encoded.dictionary)
        segment = {
            "segment": segment_id,
            "doc_ids": batch["doc_id"][row_slice].to_pylist(),
            "word_counts": np.diff(words.bounds),
            "terms": term_bytes,
            "term_sizes": np.diff(term_offsets).astype(UINT32_DTYPE).tobytes(),
            "frequencies": np.bincount(term_ids).astype(UINT32_DTYPE).tobytes(),
            "positions": np.sort(term_ids << 32 | np.arange(len(term_ids)))
            .astype(UINT32_DTYPE)
            .tobytes(),
        }
        yield pa.RecordBatch.from_pylist([segment], schema)
