"""Verify candidate benchmark leaks using longest common subsequence (LCS) and answer matching."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for confirming a benchmark leak.

    The term-level LCS is computed between the item and a text window ``stretch`` times the item's length. It must
    cover ``share_alone`` of the item, or ``share_with_answer`` if the item's answer also appears nearby. At least
    ``min_terms`` terms must match, so shorter items are never reported. An exact match of ``excerpt_terms``
    consecutive terms counts as a leak regardless of item length.
    """

    share_alone: float = 0.6
    share_with_answer: float = 0.4
    min_terms: int = 6
    excerpt_terms: int = 20
    stretch: float = 1.5


class Item:
    """A tokenised benchmark item, preprocessed for repeated LCS comparisons."""

    def __init__(
        self, terms: Sequence[int], answer: Sequence[int], evidence: LeakCriteria
    ) -> None:
        self.size = len(terms)
        self.window = math.ceil(evidence.stretch * self.size)
        self.answer = list(answer)
        self._evidence = evidence
        position_masks = defaultdict(int)
        for position, term in enumerate(terms):
            position_masks[term] |= 1 << position
        self._places = dict(position_masks)
        self._terms = list(terms)

    def common_subsequence(self, terms: Sequence[int]) -> int:
        """Return the LCS length, using the bit-parallel algorithm of Crochemore et al. (2001)."""
        full_mask = unmatched = (1 << self.size) - 1
        for position_mask in filter(None, map(self._places.get, terms)):
            matches = unmatched & position_mask
            unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
        return self.size - unmatched.bit_count()

    def confirm(self, terms: list[int]) -> tuple[float, bool] | None:
        """Return the item's LCS coverage and whether its answer was found, or None if ``terms`` is not a leak."""
        criteria = self._evidence
        full_lcs = self.common_subsequence(terms)
        has_quote = full_lcs >= criteria.excerpt_terms and _has_common_ngram(
            self._terms, terms, criteria.excerpt_terms
        )
        if not has_quote and full_lcs < self._needed(
            min(criteria.share_alone, criteria.share_with_answer)
        ):
            return None
        has_answer = _has_common_ngram(self.answer, terms, len(self.answer))
        min_lcs = (
            1
            if has_quote
            else self._needed(
                criteria.share_with_answer if has_answer else criteria.share_alone
            )
        )

        # The best window starts at a term found in the item. The count of such terms in a window bounds its LCS.
        starts = np.flatnonzero([term in self._places for term in terms])
        upper_bounds = np.searchsorted(starts, starts + self.window) - np.arange(
            len(starts)
        )
        best_lcs = min_lcs - 1
        for i in np.argsort(-upper_bounds, kind="stable"):
            if min(upper_bounds[i], full_lcs) <= best_lcs:
                break
            best_lcs = max(
                best_lcs,
                self.common_subsequence(terms[starts[i] : starts[i] + self.window]),
            )
        return (best_lcs / self.size, has_answer) if best_lcs >= min_lcs else None

    def _needed(self, min_coverage: float) -> int:
        return max(
            math.ceil(round(min_coverage * self.size, 9)), self._evidence.min_terms, 1
        )


def _has_common_ngram(left: list[int], right: list[int], n: int) -> bool:
    """Return whether the two sequences share an n-gram. Always False when ``n`` is 0."""
    ngrams = [zip(*(terms[offset:] for offset in range(n))) for terms in (left, right)]
    return not set(ngrams[0]).isdisjoint(ngrams[1])
