"""Executor-side text utilities: size-bounded slicing, word tokenisation and column helpers."""

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeframe.functions.names import column
from galeframe.llm.arrays import (
    iter_bounded_slices,
    to_binary_array,
    flatten_binary_array,
)

# Bytes of text processed at a time, so task memory usage does not depend on Spark's batch size.
SLICE_BYTES = 2**20

# Byte classes for ``split_words``: 0 is a delimiter; a run of any other class is a word. Non-ASCII bytes are letters.
_LETTER_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)}
LETTER_BYTE_CLASSES = bytes(byte in _LETTER_BYTES for byte in range(256))
LETTER_AND_SYMBOL_BYTE_CLASSES = bytes(
    LETTER_BYTE_CLASSES[byte] or 2 * (chr(byte) in string.punctuation)
    for byte in range(256)
)


class TokenizedTexts(NamedTuple):
    """Flattened words for a batch of texts. The words of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.LargeBinaryArray
    bounds: np.ndarray


def as_utf8(texts: pa.Array) -> pa.LargeBinaryArray:
    """Cast texts to UTF-8 bytes, replacing nulls with empty values."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.LargeBinaryArray]]:
    """Yield ``(row slice, texts)`` batches of at most ``max_bytes`` bytes or a single text. Texts are never split."""
    texts = as_utf8(texts)
    for row_slice in iter_bounded_slices(pc.binary_length(texts).to_numpy(), max_bytes):
        yield row_slice, texts[row_slice]


def split_words(
    texts: pa.LargeBinaryArray,
    byte_classes: bytes = LETTER_BYTE_CLASSES,
    fold_case: bool = True,
) -> TokenizedTexts:
    """Split texts into words, lowercasing A-Z if ``fold_case`` is set."""
    data, text_offsets = flatten_binary_array(texts)
    class_ids = np.frombuffer(data.translate(byte_classes), np.uint8)
    is_boundary = np.ones(len(class_ids) + 1, bool)
    np.not_equal(class_ids[1:], class_ids[:-1], out=is_boundary[1:-1])
    is_boundary[text_offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    is_word = class_ids[run_offsets[:-1]] != 0
    runs = to_binary_array(data.lower() if fold_case else data, run_offsets)
    return TokenizedTexts(
        runs.filter(is_word), run_offsets[:-1][is_word].searchsorted(text_offsets)
    )


def hash_words(words: pa.LargeBinaryArray) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)), np.uint64
    )


def map_texts(
    batch_fn: Callable[[pa.LargeBinaryArray], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply ``batch_fn`` to size-bounded slices of ``text`` in an Arrow UDF, producing one value per text."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(chunk) for _, chunk in iter_text_slices(texts)]
        )

    return F.arrow_udf(apply_to_slices, return_type)(text.cast("string"))


def id_and_text_columns() -> list[Column]:
    """Return the ``doc_id`` and ``text`` columns, cast to the types the operators expect."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    ]


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions with intermediate columns."""
    return F.struct(*map(column, df.columns)).alias("row")
