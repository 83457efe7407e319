"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise

PositionPair = tuple[int, int]


def align_sequences(
    text: Sequence[Hashable], template: Sequence[Hashable]
) -> list[PositionPair]:
    """Return ``(text position, template position)`` pairs of matching words, ascending in both positions.

    Words that occur exactly once in each sequence are candidate anchors, and their longest order-preserving
    subsequence is kept. Each gap between anchors is then aligned the same way, since more words are unique within it.
    """
    pairs = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        low, high = gaps.pop()
        text_gap, template_gap = (
            text[low[0] + 1 : high[0]],
            template[low[1] + 1 : high[1]],
        )
        anchors = [
            (low[0] + 1 + i, low[1] + 1 + j)
            for i, j in longest_increasing_subsequence(
                _find_anchors(text_gap, template_gap)
            )
        ]
        if anchors:
            pairs += anchors
            gaps += [
                (a, b)
                for a, b in pairwise([low, *anchors, high])
                if b[0] - a[0] > 1 and b[1] - a[1] > 1
            ]
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[PositionPair]) -> list[PositionPair]:
    """Return the longest subsequence of pairs with increasing second positions, using patience sorting."""
    pile_tops, top_indices, predecessors = [], [], []
    for idx, (_, position) in enumerate(pairs):
        pile = bisect_left(pile_tops, position)
        predecessors.append(top_indices[pile - 1] if pile else None)
        pile_tops[pile : pile + 1], top_indices[pile : pile + 1] = [position], [idx]
    subsequence = []
    idx = top_indices[-1] if top_indices else None
    while idx is not None:
        subsequence.append(pairs[idx])
        idx = predecessors[idx]
    return subsequence[::-1]


def _find_anchors(
    text: Sequence[Hashable], template: Sequence[Hashable]
) -> list[PositionPair]:
    """Return the positions of words that occur exactly once in each sequence, in text order.

    If there are none, fall back to the first occurrence of the rarest shared word.
    """
    text_counts = Counter(text)
    template_counts = Counter(template)
    template_positions = {
        word: position
        for position, word in enumerate(template)
        if template_counts[word] == 1 and text_counts[word] == 1
    }
    if template_positions:
        return [
            (position, template_positions[word])
            for position, word in enumerate(text)
            if word in template_positions
        ]
    shared_words = [word for word in template_counts if word in text_counts]
    if not shared_words:
        return []
    rarest_word = min(
        shared_words, key=lambda word: text_counts[word] + template_counts[word]
    )
    return [(text.index(rarest_word), template.index(rarest_word))]
