"""Task-local chaining of exact matches between two word sequences into aligned passages.

Chaining follows Abouelhoda and Ohlebusch, "Chaining Algorithms for Multiple Genome Comparison"
(2005). Gaps and ends are aligned by the furthest-reaching diagonals of Ukkonen, "Algorithms for
Approximate String Matching" (1985).
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from heapq import heappop, heappush
from itertools import accumulate, product, zip_longest
from typing import NamedTuple

# Penalty per skipped word in either sequence; a matched word scores 1.
GAP_COST = 0.125
MAX_GAP_EDITS = 12
# Stop extending once the score drops this many edit penalties below the best score so far.
X_DROP_EDITS = 4


class Match(NamedTuple):
    """An alignment of words `start:end` of a text to a source span, with its edit count."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0


class FenwickMax:
    """Fenwick tree for prefix-maximum queries. Updates can only increase a value."""

    def __init__(self, size: int, min_value) -> None:
        self._tree = [min_value] * (size + 1)

    def raise_to(self, place: int, value) -> None:
        place += 1
        while place < len(self._tree):
            self._tree[place] = max(self._tree[place], value)
            place += place & -place

    def largest_of_first(self, count: int):
        prefix_max = self._tree[0]
        while count:
            prefix_max = max(prefix_max, self._tree[count])
            count &= count - 1
        return prefix_max


def build_collinear_chains(matches: Iterable[Match]) -> list[list[Match]]:
    """Group matches into chains that are ordered in both texts, highest-scoring chain first."""
    matches = sorted(matches)
    if len(matches) == 1:
        return [matches]
    source_ends = sorted({match.source_end for match in matches})
    predecessors = FenwickMax(len(source_ends), (-math.inf, -1))
    pending: list[tuple[int, int]] = []
    scores, parents = [], {}
    for idx, match in enumerate(matches):
        while pending and pending[0][0] <= match.start:
            end, prev_idx = heappop(pending)
            source_end = matches[prev_idx].source_end
            weight = scores[prev_idx] + GAP_COST * (end + source_end)
            predecessors.raise_to(
                bisect_left(source_ends, source_end), (weight, prev_idx)
            )
        weight, parent = predecessors.largest_of_first(
            bisect_right(source_ends, match.source_start)
        )
        gain = weight - GAP_COST * (match.start + match.source_start)
        scores.append(match.end - match.start + max(gain, 0))
        parents[idx] = parent if gain > 0 else None
        heappush(pending, (match.end, idx))

    chains = []
    for idx in sorted(parents, key=lambda i: -scores[i]):
        chain = []
        while idx in parents:
            chain.append(matches[idx])
            idx = parents.pop(idx)
        if chain:
            chains.append(chain[::-1])
    return chains


def _extend_diagonal(
    words: Sequence[int], source: Sequence[int], pos: int, diag: int
) -> int:
    for word, source_word in zip(words[pos:], source[pos + diag :]):
        if word != source_word:
            break
        pos += 1
    return pos


def _advance_wavefront(
    wavefront: dict[int, int], words: Sequence[int], source: Sequence[int]
) -> dict:
    """Return the furthest position in `words` on each diagonal after one more edit."""
    advanced = {}
    size = len(words)
    source_size = len(source)
    current = upper = -2
    for diag in range(min(wavefront, default=0) - 1, max(wavefront, default=0) + 2):
        lower = current
        current = upper
        upper = wavefront.get(diag + 1, -2)
        pos = (current if current > upper else upper) + 1
        if pos < lower:
            pos = lower
        if pos < 0:
            continue
        if pos < size and pos + diag < source_size:
            is_match = words[pos] == source[pos + diag]
            advanced[diag] = (
                _extend_diagonal(words, source, pos, diag) if is_match else pos
            )
        elif -size <= diag <= source_size:
            advanced[diag] = min(size, source_size - diag)
    return advanced


def edit_distance(
    words: Sequence[int], source: Sequence[int], max_edits: int
) -> int | None:
    """Return the word-level Levenshtein distance, or None if it exceeds `max_edits`."""
    if (
        max(abs(len(words) - len(source)), len(set(words).difference(source)))
        > max_edits
    ):
        return None
    wavefront = {0: _extend_diagonal(words, source, 0, 0)}
    for edits in range(max_edits + 1):
        if wavefront.get(len(source) - len(words)) == len(words):
            return edits
        wavefront = _advance_wavefront(wavefront, words, source)
    return None


def _extend_alignment(
    words: Sequence[int], source: Sequence[int], edit_cost: float
) -> Match:
    """Return the best prefix alignment found by X-drop extension, scoring 1 per word."""
    prefix_len = (
        _extend_diagonal(words, source, 0, 0)
        if words and source and words[0] == source[0]
        else 0
    )
    best = Match(0, prefix_len, 0, prefix_len)
    # Fast path: most matches end in unrelated text, where X-drop would stop before any shared word.
    lookahead_end = prefix_len + int(X_DROP_EDITS * edit_cost / (edit_cost - 1)) + 2
    if set(words[prefix_len:lookahead_end]).isdisjoint(
        source[prefix_len:lookahead_end]
    ):
        return best
    wavefront = {0: prefix_len}
    best_score = prefix_len
    edits = 0
    while wavefront and len(words) - edit_cost * edits > best_score:
        diag = max(wavefront, key=wavefront.get)
        if (score := wavefront[diag] - edit_cost * edits) > best_score:
            best = Match(0, wavefront[diag], 0, wavefront[diag] + diag, edits)
            best_score = score
        edits += 1
        min_pos = best_score + edit_cost * (edits - X_DROP_EDITS)
        advanced = _advance_wavefront(wavefront, words, source)
        wavefront = {diag: pos for diag, pos in advanced.items() if pos >= min_pos}
    return best


def _merge_across_gaps(
    chain: list[Match], words: Sequence[int], source: Sequence[int], edit_cost: float
) -> list[Match]:
    """Merge consecutive matches in a chain when the gap aligns within the edit budget."""
    merged = [chain[0]]
    for match in chain[1:]:
        prev = merged[-1]
        edit_budget = int((match.end - prev.start) / edit_cost) - prev.edits
        gaps = (
            words[prev.end : match.start],
            source[prev.source_end : match.source_start],
        )
        edits = edit_distance(*gaps, min(edit_budget, MAX_GAP_EDITS))
        if edits is None:
            merged.append(match)
        else:
            ends = {"end": match.end, "source_end": match.source_end}
            merged[-1] = prev._replace(edits=prev.edits + edits, **ends)
    return merged


def align_passages(
    chains: Iterable[list[Match]],
    words: Sequence[int],
    source: Sequence[int],
    min_words: int,
    words_per_edit: float,
) -> list[Match]:
    """Align and extend chains, keeping passages of at least `min_words` that cover new words."""
    passages, covered = [], bytearray(len(words))
    for chain in chains:
        for seed in _merge_across_gaps(chain, words, source, words_per_edit):
            if (
                covered.find(0, max(seed.start - min_words, 0), seed.end + min_words)
                < 0
            ):
                continue
            left_context = words[: seed.start][::-1], source[: seed.source_start][::-1]
            left = _extend_alignment(*left_context, words_per_edit)
            right = _extend_alignment(
                words[seed.end :], source[seed.source_end :], words_per_edit
            )
            start = seed.start - left.end
            end = seed.end + right.end
            if end - start >= min_words and covered.find(0, start, end) >= 0:
                covered[start:end] = b"\1" * (end - start)
                source_span = (
                    seed.source_start - left.source_end,
                    seed.source_end + right.source_end,
                )
                passages.append(
                    Match(
                        start, end, *source_span, left.edits + seed.edits + right.edits
                    )
                )
    return passages


def _reaches(
    words: Sequence[int], source: Sequence[int], edit_cost: float, patience: int
) -> list[Match]:
    """Return the longest prefix alignments that end in a matching word, by rising edit count."""
    prefix_len = _extend_diagonal(words, source, 0, 0)
    wavefront = {0: prefix_len}
    alignments = [Match(0, prefix_len, 0, prefix_len)]
    best_score = prefix_len
    edits = 0
    while wavefront and alignments[-1].end < len(words):
        edits += 1
        min_pos, longest = best_score + edit_cost * edits - patience, alignments[-1]
        advanced = _advance_wavefront(wavefront, words, source)
        wavefront = {diag: pos for diag, pos in advanced.items() if pos >= min_pos}
        for diag, furthest in wavefront.items():
            for pos in range(furthest, max(longest.end, -diag), -1):
                if words[pos - 1] == source[pos + diag - 1]:
                    longest = Match(0, pos, 0, pos + diag, edits)
                    break
        if longest.edits == edits:
            alignments.append(longest)
            best_score = max(best_score, longest.end - edit_cost * edits)
    return alignments


def _enough_words(
    contexts: Iterable[tuple[Sequence[int], Sequence[int]]],
    seed_len: int,
    min_words: int,
    edit_cost: float,
    patience: int,
) -> bool:
    """Check whether `_reaches` could yield a passage, using a lower bound on the edit count.

    Only unmatched words count as edits: those with no remaining counterpart in the source prefix
    of the same length. Each costs one edit, either to the word itself or to delete a source word
    and reach a later match. A passage cannot end in a word that is absent from the source.
    """
    scores = []
    min_extension = min_words - seed_len
    score_cutoff = -patience - 2 * edit_cost
    for words, source in contexts:
        if (prefix_len := _extend_diagonal(words, source, 0, 0)) >= min_extension:
            return True
        count_diffs, unmatched, edits = {}, 0, 0
        scores_by_length = list(range(prefix_len + 1))
        source_vocab = set(source)
        for word, source_word in zip_longest(
            words[prefix_len:], source[prefix_len : len(words)]
        ):
            if word != source_word:
                word_diff = count_diffs.get(word, 0)
                source_diff = count_diffs.get(source_word, 0)
                count_diffs[word], count_diffs[source_word] = (
                    word_diff + 1,
                    source_diff - 1,
                )
                unmatched += (word_diff >= 0) - (source_diff > 0)
                edits += unmatched > edits
            score = len(scores_by_length) - edit_cost * edits
            if (
                score >= 0
                and len(scores_by_length) >= min_extension
                and word in source_vocab
            ):
                return True
            if score < score_cutoff:
                break
            scores_by_length.append(score if word in source_vocab else score_cutoff)
        scores.append(scores_by_length)
    suffix_max = list(accumulate(reversed(scores[1]), max))[::-1]
    # With a fractional edit cost, floating-point error can leave the sum just below zero.
    return any(
        round(score + seed_len + suffix_max[max(min_extension - length, 0)]) >= 0
        for length, score in enumerate(scores[0])
        if min_extension - length < len(suffix_max)
    )


def find_fuzzy_passage(
    seed: Match,
    words: Sequence[int],
    source: Sequence[int],
    min_words: int,
    words_per_edit: float,
) -> Match | None:
    """Extend `seed` to the best alignment of at least `min_words` with matching end words, if any.

    Slower than `align_passages`, but handles clustered edits and passages right at the maximum
    edit rate, and accepts low-scoring extensions when needed to reach the minimum length.
    """

    def score_and_length(*parts: Match) -> tuple[float, int]:
        length = sum(part.end - part.start for part in parts)
        return length - words_per_edit * sum(part.edits for part in parts), length

    if words[seed.start : seed.end] != source[seed.source_start : seed.source_end]:
        return None
    left_context = words[: seed.start][::-1], source[: seed.source_start][::-1]
    right_context = words[seed.end :], source[seed.source_end :]
    # To offset a larger score drop, the text on one side of it must be a passage by itself.
    x_drop = 2 * min_words
    seed_len = seed.end - seed.start
    if not _enough_words(
        (left_context, right_context), seed_len, min_words, words_per_edit, x_drop
    ):
        return None
    candidates = [
        _reaches(*context, words_per_edit, x_drop)
        for context in (left_context, right_context)
    ]
    extensions = [max(alignments, key=score_and_length) for alignments in candidates]
    if score_and_length(seed, *extensions)[1] < min_words:
        valid_pairs = (
            pair
            for pair in product(*candidates)
            if score_and_length(seed, *pair)[1] >= min_words
        )
        extensions = max(
            valid_pairs, key=lambda pair: score_and_length(*pair), default=None
        )
    if not extensions or score_and_length(seed, *extensions)[0] < 0:
        return None
    left, right = extensions
    source_span = (
        seed.source_start - left.source_end,
        seed.source_end + right.source_end,
    )
    return Match(
        seed.start - left.end,
        seed.end + right.end,
        *source_span,
        left.edits + right.edits,
    )
