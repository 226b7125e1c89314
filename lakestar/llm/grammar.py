"""Re-Pair compression of token ids (Larsson and Moffat, 2000), with random access.

Re-Pair repeatedly replaces the most frequent pair of adjacent symbols with a new symbol. This implementation merges
many pairs per pass: an occurrence is replaced unless it overlaps an occurrence of a more frequent pair. A few
vectorized passes therefore do the work of thousands of individual replacements.
"""

from dataclasses import dataclass

import numpy as np

from lakestar.llm.arrays import sizes_to_offsets, find_run_starts

# Storing a rule costs slightly more than three symbols, and each use saves one.
MIN_USES = 4
# Stop once a pass shortens the sequence by less than this fraction.
MIN_GAIN = 0.01


@dataclass(frozen=True)
class Grammar:
    """Compressed documents, stored as a ragged ``sequence`` of symbols with document offsets in ``bounds``.

    Symbols below ``first_rule`` are token ids. Symbol ``first_rule + n`` represents the symbol pair ``rules[n]``,
    which expands to ``lengths[n]`` token ids.
    """

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray
    bounds: np.ndarray

    def _lengths_of(self, symbols: np.ndarray) -> np.ndarray:
        return _expansion_lengths(symbols, self.first_rule, self.lengths)

    def token_bounds(self) -> np.ndarray:
        """Return the document offsets in the decompressed token sequence."""
        return sizes_to_offsets(self._lengths_of(self.sequence))[self.bounds]

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decompress the token ids in ``[start, stop)``, expanding only the rules that overlap that range."""
        token_ids = np.empty(stop - start, np.uint32)
        symbols = self.sequence
        positions = sizes_to_offsets(self._lengths_of(self.sequence))[:-1] - start
        while len(symbols):
            in_range = (positions < len(token_ids)) & (
                positions + self._lengths_of(symbols) > 0
            )
            is_token = symbols < self.first_rule
            token_indices = np.flatnonzero(in_range & is_token)
            rule_indices = np.flatnonzero(in_range & ~is_token)
            token_ids[positions[token_indices]] = symbols[token_indices]
            left, right = self.rules.take(
                symbols[rule_indices] - self.first_rule, axis=0
            ).T
            symbols = np.concatenate([left, right])
            positions = np.tile(positions[rule_indices], 2)
            positions[len(rule_indices) :] += self._lengths_of(left)
        return token_ids


def compress(token_ids: np.ndarray, offsets: np.ndarray) -> Grammar:
    """Compress one or more non-empty documents into a grammar. Rules never cross document boundaries."""
    first_rule = int(token_ids.max()) + 1
    sequence = token_ids.astype(np.int64)
    rules = np.empty((0, 2), np.int64)
    lengths = np.empty(0, np.int64)
    while len(sequence) > MIN_USES:
        pair_ids, frequencies = _count_pairs(sequence, first_rule + len(rules))
        priorities = frequencies[pair_ids]
        priorities[offsets[1:-1] - 1] = 0
        positions = _select_pairs_to_merge(priorities)
        selected_pair_ids = pair_ids[positions]
        is_rule = np.bincount(selected_pair_ids, minlength=len(frequencies)) >= MIN_USES
        should_merge = is_rule[selected_pair_ids]
        positions = positions[should_merge]
        rule_indices = np.cumsum(is_rule)[selected_pair_ids[should_merge]] - 1

        rule_positions = np.empty(np.count_nonzero(is_rule), np.int64)
        rule_positions[rule_indices] = positions
        new_rules = np.column_stack(
            [sequence[rule_positions], sequence[rule_positions + 1]]
        )
        sequence[positions] = first_rule + len(rules) + rule_indices
        sequence = np.delete(sequence, positions + 1)
        offsets = offsets - np.searchsorted(positions, offsets)
        lengths = np.concatenate(
            [lengths, _expansion_lengths(new_rules, first_rule, lengths).sum(axis=1)]
        )
        rules = np.concatenate([rules, new_rules])
        if len(positions) <= MIN_GAIN * len(sequence):
            break
    return Grammar(first_rule, rules, lengths, sequence, offsets)


def _expansion_lengths(
    symbols: np.ndarray, first_rule: int, lengths: np.ndarray
) -> np.ndarray:
    return np.concatenate([[1], lengths]).take(symbols - (first_rule - 1), mode="clip")


def _count_pairs(sequence: np.ndarray, n_symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the id of the pair starting at each position and the frequency of each pair id."""
    pairs = sequence[:-1] * n_symbols + sequence[1:]
    position_bits = len(pairs).bit_length()
    if 2 * n_symbols.bit_length() + position_bits < 64:
        # Packing the position into the low bits and sorting is several times faster than argsort.
        packed = np.sort(pairs << position_bits | np.arange(len(pairs)))
        order = packed & (1 << position_bits) - 1
        sorted_pairs = packed >> position_bits
    else:
        order = np.argsort(pairs)
        sorted_pairs = pairs[order]
    frequencies = np.diff(find_run_starts(sorted_pairs), append=len(pairs)).astype(
        np.int32
    )
    pair_ids = np.empty(len(pairs), np.int32)
    pair_ids[order] = np.repeat(
        np.arange(len(frequencies), dtype=np.int32), frequencies
    )
    return pair_ids, frequencies


def _select_pairs_to_merge(priorities: np.ndarray) -> np.ndarray:
    """Return positions of frequent pairs that are local maxima, taking every other adjacent tie to avoid overlaps."""
    is_candidate = priorities >= MIN_USES
    is_candidate[1:] &= priorities[1:] >= priorities[:-1]
    is_candidate[:-1] &= priorities[:-1] >= priorities[1:]
    positions = np.flatnonzero(is_candidate)
    run_start = np.maximum.accumulate(positions * (np.diff(positions, prepend=-2) > 1))
    return positions[(positions - run_start) & 1 == 0]
