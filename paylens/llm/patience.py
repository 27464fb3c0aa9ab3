"""Align two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence


def align_words(text: Sequence[str], template: Sequence[str]) -> list[tuple[int, int]]:
    """Return the (text, template) index pairs of matching words, increasing in both sequences.

    Words that occur exactly once in each sequence are candidate anchors, and their longest increasing subsequence is
    kept. Each gap between anchors is then aligned the same way after matching its common prefix and suffix, since
    more words are unique within a gap.
    """
    pairs = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        text_start, text_stop, template_start, template_stop = gaps.pop()
        # Only extend matches outward from an anchor, to avoid spurious matches at the unanchored ends of the text.
        while (
            0 < template_start < template_stop
            and text_start < text_stop
            and text[text_start] == template[template_start]
        ):
            pairs.append((text_start, template_start))
            text_start = text_start + 1
            template_start = template_start + 1
        while (
            template_start < template_stop < len(template)
            and text_start < text_stop
            and text[text_stop - 1] == template[template_stop - 1]
        ):
            text_stop = text_stop - 1
            template_stop = template_stop - 1
            pairs.append((text_stop, template_stop))
        text_positions, template_positions = _unique_word_positions(
            text, text_start, text_stop
        ), _unique_word_positions(template, template_start, template_stop)
        candidates = [
            (text_idx, template_positions[word])
            for word, text_idx in text_positions.items()
            if word in template_positions
        ]
        anchors = longest_increasing_subsequence(candidates)
        for text_idx, template_idx in anchors:
            gaps.append((text_start, text_idx, template_start, template_idx))
            text_start = text_idx + 1
            template_start = template_idx + 1
        if anchors:
            gaps.append((text_start, text_stop, template_start, template_stop))
        pairs += anchors
    return sorted(pairs)


def longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops, top_nodes = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        top_nodes[pile : pile + 1] = [(pair, top_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = top_nodes[-1] if top_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_word_positions(
    words: Sequence[str], start: int, stop: int
) -> dict[str, int]:
    counts = Counter(words[start:stop])
    return {words[idx]: idx for idx in range(start, stop) if counts[words[idx]] == 1}
