"""Tokenize text with a ``tokenizers`` file. Token IDs are serialized as little-endian unsigned 32-bit integers."""

import os
import string
from collections.abc import Container
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from galeframe.llm.arrays import sizes_to_offsets, to_binary_array, flatten_binary_array
from galeframe.llm.sharing import broadcast_with_code

TOKEN_ID_DTYPE = np.dtype("<u4")
TOKEN_ID_BYTES = TOKEN_ID_DTYPE.itemsize
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_CACHED_CHUNKS = 1_000_000
MAX_CACHED_CHUNK_BYTES = 32
CHUNKS_PER_RUN = 64


def _build_byte_table(values: Container[int]) -> bytes:
    return bytes(byte in values for byte in range(256))


_ALPHANUMERIC = _build_byte_table((string.ascii_letters + string.digits).encode())
_WHITE_SPACE = _build_byte_table(string.whitespace.encode())
# ASCII letters and digits, plus the lead bytes of UTF-8 sequences that cannot be whitespace.
_WORD_STARTS = _build_byte_table(
    {
        *(string.ascii_letters + string.digits).encode(),
        *range(0xC3, 0xE1),
        *range(0xE4, 0xF5),
    }
)


class TokenEncoder:
    """Encodes texts like ``Tokenizer.encode(text, add_special_tokens=False)`` and appends ``end_id``.

    Byte-level tokens never cross word boundaries, so texts are split into chunks at those boundaries and each
    distinct chunk is tokenized only once. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer, self._end_id = tokenizer, end_id
        self._token_sizes = (
            _token_sizes(tokenizer) if _preserves_word_boundaries(tokenizer) else None
        )
        added_token_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._word_enders = _build_byte_table(
            set((string.punctuation + string.whitespace).encode())
            - set(added_token_chars.encode())
        )
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of the token IDs of all texts, and each text's offsets into it."""
        texts = _replace_invalid_utf8(texts)
        ids, offsets = (
            self._encode_whole(texts)
            if self._token_sizes is None
            else self._encode_by_chunks(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_whole(
        self, texts: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, np.ndarray]:
        # Each Spark task has one core, so tokenizer threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        strings = texts.cast(pa.large_string()).to_pylist()
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE), sizes_to_offsets(
            list(map(len, ids))
        )

    def _encode_by_chunks(
        self, texts: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_binary_array(texts)
        chunk_offsets = self._cuts(data, text_offsets)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        cached_ids = pa.array(
            list(map(self._cache.get, _to_bytes_list(chunks.dictionary))),
            pa.large_binary(),
        )
        new_ids = self._encode_fresh(chunks.dictionary.filter(cached_ids.is_null()))
        encoded, offsets = flatten_binary_array(
            pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids).take(
                chunks.indices
            )
        )
        return (
            np.frombuffer(encoded, TOKEN_ID_DTYPE),
            offsets[chunk_offsets.searchsorted(text_offsets)] // TOKEN_ID_BYTES,
        )

    def _encode_fresh(self, chunks: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Encode and cache new chunks. Space-prefixed words always start a pre-token, so they are concatenated into runs."""
        data, offsets = flatten_binary_array(chunks)
        first_bytes, second_bytes = (
            np.frombuffer(data, np.uint8).take(offsets[:-1] + i, mode="clip")
            for i in (0, 1)
        )
        continues_run = (
            (first_bytes == ord(" "))
            & _byte_mask(second_bytes.tobytes(), _WORD_STARTS)
            & (np.diff(offsets) > 1)
        )
        continues_run[::CHUNKS_PER_RUN] = False
        ids, _ = self._encode_whole(
            to_binary_array(data, offsets[np.append(~continues_run, True)])
        )
        encoded = to_binary_array(
            ids,
            sizes_to_offsets(self._token_sizes[ids]).searchsorted(offsets)
            * TOKEN_ID_BYTES,
        )
        # Frequent chunks appear early, so a full cache needs no eviction.
        if len(self._cache) < MAX_CACHED_CHUNKS:
            is_cacheable = np.diff(offsets) <= MAX_CACHED_CHUNK_BYTES
            self._cache.update(
                zip(
                    _to_bytes_list(chunks.filter(is_cacheable)),
                    _to_bytes_list(encoded.filter(is_cacheable)),
                )
            )
        return encoded

    def _cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return the offsets where the byte-level regex starts a new pre-token regardless of the wider context.

        These fall after a run of ASCII letters and digits, and at the last whitespace character before a word.
        That character is part of the word if it is a space, and a separate pre-token otherwise.
        """
        is_word_start = np.append(_byte_mask(data, _WORD_STARTS), False)
        is_word_start[text_offsets] = False
        is_word_prefix = _byte_mask(data, _WHITE_SPACE) & is_word_start[1:]
        is_boundary = np.append(is_word_prefix, True)
        is_boundary[1:] |= is_word_prefix & (np.frombuffer(data, np.uint8) != ord(" "))
        is_boundary[1:-1] |= (
            _byte_mask(data, _ALPHANUMERIC)[:-1]
            & _byte_mask(data, self._word_enders)[1:]
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)


def broadcast_encoder(
    spark: SparkSession, end_id: int, path: str | None = None
) -> Broadcast:
    """Broadcast a ``TokenEncoder`` to the executors. Each Python worker reuses its cache across tasks.

    ``path`` is a tokenizer file and defaults to the byte-level tokenizer in ``$TOKENIZER_DIR``.
    """
    tokenizer_path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return broadcast_with_code(
        spark, TokenEncoder(Tokenizer.from_file(str(tokenizer_path)), end_id)
    )


def _byte_mask(data: bytes, table: bytes) -> np.ndarray:
    return np.frombuffer(data.translate(table), bool)


def _to_bytes_list(values: pa.LargeBinaryArray) -> list[bytes]:
    return values.to_numpy(zero_copy_only=False).tolist()


def _replace_invalid_utf8(texts: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
    """Replace invalid UTF-8 bytes with the Unicode replacement character."""
    try:
        texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in _to_bytes_list(texts)],
            pa.large_binary(),
        )
    return texts


def _token_sizes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's length in bytes, indexed by ID. A byte-level vocabulary uses one character per byte."""
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int32)


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    is_standard_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    has_unsupported_added_token = any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or token.content[0] not in string.punctuation
        or token.content.split() != [token.content]
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    has_all_bytes = None not in map(
        tokenizer.token_to_id, pre_tokenizers.ByteLevel.alphabet()
    )
    return (
        is_standard_byte_level
        and has_all_bytes
        and tokenizer.normalizer is None
        and not has_unsupported_added_token
    )
