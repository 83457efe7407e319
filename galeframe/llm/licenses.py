"""Detect license notices in text by patience alignment against license templates."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from galeframe.llm.license_templates import (
    COPYLEFT,
    PERMISSIVE,
    RESTRICTED,
    LICENSE_TEMPLATES,
    LicenseTemplate,
)
from galeframe.llm.patience import PositionPair, align_sequences
from galeframe.llm.text import as_utf8, map_texts, split_words

NOTICES_TYPE = "array<struct<license string, terms string, start long, stop long, matched long, coverage double>>"
UNKNOWN_WORD_ID = -1


class LicenseNotice(NamedTuple):
    """A detected notice spanning words ``[start, stop)`` of a text, ``matched`` of which align with a template."""

    license: str
    terms: str
    start: int
    stop: int
    matched: int
    coverage: float


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add or overwrite ``notices`` (in text order), ``licenses`` (distinct and sorted) and ``terms`` (the strictest).

    A notice must match at least ``min_coverage`` of a template's words in order, ignoring case and punctuation,
    and be at most 25% longer than the template. Overlaps are resolved by most matched words, then highest coverage,
    then earliest position. Null or empty text yields no notices and null ``terms``. Each text is scanned in full and
    independently, without a shuffle, so duplicate rows give identical results and an empty DataFrame stays empty.
    """
    scanner = LicenseScanner(templates, min_coverage)
    notices_type = to_arrow_type(DataType.fromDDL(NOTICES_TYPE))
    notices = map_texts(
        lambda texts: pa.array(scanner.scan(texts), notices_type),
        NOTICES_TYPE,
        F.col("text"),
    )
    terms_by_strictness = F.array(*map(F.lit, (RESTRICTED, COPYLEFT, PERMISSIVE)))
    return documents.withColumn("notices", notices).withColumns(
        {
            "licenses": F.sort_array(F.array_distinct("notices.license")),
            "terms": F.get(F.array_intersect(terms_by_strictness, "notices.terms"), 0),
        }
    )


class LicenseScanner:
    """Matches texts against templates encoded as word IDs. Out-of-vocabulary words map to ``UNKNOWN_WORD_ID``."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        if not 0 < min_coverage <= 1:
            raise ValueError("min_coverage must be above 0 and at most 1")
        texts = as_utf8(
            pa.array(
                [
                    text
                    for template in templates
                    for text in (template.text, template.required)
                ],
                pa.string(),
            )
        )
        self._vocabulary = split_words(texts).values.unique()
        word_ids, row_offsets = self._numbered(texts)
        encoded = [
            word_ids[start:stop].tolist() for start, stop in pairwise(row_offsets)
        ]
        word_lengths = pc.binary_length(self._vocabulary).to_pylist()
        self._patterns = [
            _TemplateMatcher(*args, word_lengths, min_coverage)
            for args in zip(templates, encoded[0::2], encoded[1::2])
            if args[1]
        ]

    def scan(self, texts: pa.LargeBinaryArray) -> list[list[LicenseNotice]]:
        """Return the non-overlapping license notices found in each text."""
        word_ids, row_offsets = self._numbered(texts)
        known_positions = np.flatnonzero(word_ids != UNKNOWN_WORD_ID)
        notices_by_row = defaultdict(list)
        for matcher in self._patterns:
            for row, notice in matcher.notices(word_ids, known_positions, row_offsets):
                notices_by_row[row].append(notice)
        return [
            (
                _remove_overlapping_notices(notices_by_row[row])
                if row in notices_by_row
                else []
            )
            for row in range(len(texts))
        ]

    def _numbered(self, texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        return (
            pc.index_in(words.values, self._vocabulary)
            .fill_null(UNKNOWN_WORD_ID)
            .to_numpy(),
            words.bounds,
        )


class _TemplateMatcher:
    """Matches a single template, running the alignment only in windows around its seed words.

    If a match may omit up to k words, it must contain at least one of any k + 1 seeds. The longest words are
    chosen as seeds because they are the rarest in ordinary text.
    """

    def __init__(
        self,
        template: LicenseTemplate,
        words: list[int],
        required: list[int],
        sizes: list[int],
        min_coverage: float,
    ):
        self._template = template
        self._words = words
        self._required = set(required)
        self._needed = math.ceil(min_coverage * len(words) - 1e-9)
        self._longest = len(words) + len(words) // 4
        offsets = sorted(range(len(words)), key=lambda offset: -sizes[words[offset]])
        self._seeds = defaultdict(list)
        for offset in offsets[: len(words) - self._needed + 1]:
            self._seeds[words[offset]].append(offset)
        self._is_seed, self._is_own = (
            np.isin(np.arange(len(sizes)), list(ids)) for ids in (self._seeds, words)
        )
        self._counts = Counter(words)

    def notices(
        self, words: np.ndarray, known_positions: np.ndarray, row_offsets: np.ndarray
    ) -> Iterator[tuple[int, LicenseNotice]]:
        """Yield ``(row index, notice)`` for each match of this template in a batch's concatenated ``words``."""
        match_stop, prev_window = 0, None
        for row, seed, start, stop in self._windows(
            words, known_positions, row_offsets
        ):
            start = max(start, match_stop)
            if seed < match_stop or (start, stop) == prev_window:
                continue
            prev_window = (start, stop)
            window_words = words[start:stop].tolist()
            if (
                Counter(window_words) & self._counts
            ).total() < self._needed or not self._required.issubset(window_words):
                continue
            pairs = self._densest(align_sequences(window_words, self._words))
            if len(pairs) >= self._needed and self._required <= {
                self._words[offset] for _, offset in pairs
            }:
                match_stop = start + pairs[-1][0] + 1
                row_start = int(row_offsets[row])
                span = start + pairs[0][0] - row_start, match_stop - row_start
                yield row, LicenseNotice(
                    *self._template[:2],
                    *span,
                    len(pairs),
                    len(pairs) / len(self._words)
                )

    def _windows(
        self, words: np.ndarray, known_positions: np.ndarray, row_offsets: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield the row index, seed position and window bounds for each seed with enough template words nearby."""
        hits = known_positions[self._is_own[words[known_positions]]]
        seeds = hits[self._is_seed[words[hits]]]
        seeds = seeds[
            hits.searchsorted(seeds + self._longest)
            - hits.searchsorted(seeds - self._longest)
            >= self._needed
        ]
        padding = self._longest - self._needed
        for seed, row in zip(
            seeds.tolist(), (row_offsets.searchsorted(seeds, "right") - 1).tolist()
        ):
            for offset in self._seeds[words[seed]]:
                start = seed - offset - padding
                stop = seed - offset + len(self._words) + padding
                yield row, seed, max(start, int(row_offsets[row])), min(
                    stop, int(row_offsets[row + 1])
                )

    def _densest(self, pairs: list[PositionPair]) -> list[PositionPair]:
        """Return the largest run of aligned pairs that fits within the maximum notice length."""
        if not pairs:
            return pairs
        positions = np.array([position for position, _ in pairs])
        stops = positions.searchsorted(positions + self._longest)
        best_start = (stops - np.arange(len(pairs))).argmax()
        return pairs[best_start : stops[best_start]]


def _remove_overlapping_notices(notices: list[LicenseNotice]) -> list[LicenseNotice]:
    is_covered = np.zeros(max(notice.stop for notice in notices), bool)
    selected = []
    for notice in sorted(
        notices, key=lambda notice: (-notice.matched, -notice.coverage, notice.start)
    ):
        if not is_covered[notice.start : notice.stop].any():
            is_covered[notice.start : notice.stop] = True
            selected.append(notice)
    return sorted(selected, key=lambda notice: notice.start)
