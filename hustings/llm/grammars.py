"""Vectorised Re-Pair grammar induction (Larsson and Moffat, 2000) over a batch of texts.

Texts are ragged arrays of word ids, each less than the total word count. Ids are not shared
between texts, so each text gets its own grammar.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

from hustings.llm.arrays import parent_indices, concat_ranges, run_offsets

# Fibonacci hashing multiplier (2**32 / golden ratio), which spreads consecutive integers evenly.
_ZIGZAG = 0x9E3779B1


class Derivation(NamedTuple):
    """The internal nodes of the texts' derivation trees, stored as one array per field.

    Each node expands a ``rule`` to the words in ``[start, end)``. Words before ``middle`` come
    from the rule's left symbol. Nodes with the same rule expand to the same words.
    """

    rule: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray


def re_pair(word_ids: np.ndarray, offsets: np.ndarray) -> Derivation:
    """Replace the most frequent symbol pair with a new symbol until no pair repeats.

    A pair that outranks all overlapping pairs is unaffected by earlier replacements, so all such
    pairs are replaced in one pass. A unique pair can never become repeated, so later passes skip
    it. The remaining symbols of each text are then combined into a single binary tree.
    """
    symbols = word_ids.astype(np.int64)
    starts = np.arange(len(word_ids))
    ends = starts + 1
    is_merged = np.zeros(len(word_ids), bool)
    derivations, num_rules = [], 0
    while len(symbols):
        left_indices, pair_ids, replace_mask = _select_pairs(
            symbols, np.flatnonzero(ends[:-1] == starts[1:])
        )
        rule_codes, unique_pairs = pd.factorize(pair_ids[replace_mask])
        positions = left_indices[replace_mask]
        derivations.append(
            Derivation(
                num_rules + rule_codes,
                starts[positions],
                ends[positions],
                ends[positions + 1],
            )
        )
        is_merged[ends[positions]] = True
        symbols[positions], ends[positions] = (
            len(word_ids) + num_rules + rule_codes,
            ends[positions + 1],
        )
        num_rules += len(unique_pairs)
        is_active = np.zeros(len(symbols), bool)
        is_active[left_indices] = is_active[left_indices + 1] = True
        is_active[positions + 1] = False
        symbols = symbols[is_active]
        starts = starts[is_active]
        ends = ends[is_active]
    derivations.append(
        _build_balanced_trees(np.flatnonzero(~is_merged), offsets, num_rules)
    )
    return Derivation(*map(np.concatenate, zip(*derivations)))


def _select_pairs(
    symbols: np.ndarray, left_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left indices and ids of repeated pairs, and a mask of those to replace this pass."""
    pair_ids = pd.factorize(symbols[left_indices] << 32 | symbols[left_indices + 1])[0]
    is_repeated = np.bincount(pair_ids)[pair_ids] > 1
    left_indices, pair_ids = left_indices[is_repeated], pair_ids[is_repeated]
    # Adjacent pairs overlap in a run of identical symbols, so count only every other one.
    non_overlapping = (
        concat_ranges(
            0,
            np.diff(run_offsets(pair_ids, left_indices - np.arange(len(left_indices)))),
        )
        % 2
        == 0
    )
    counts = np.bincount(pair_ids[non_overlapping])[pair_ids]
    left_indices, pair_ids, non_overlapping, counts = (
        field[counts > 1] for field in (left_indices, pair_ids, non_overlapping, counts)
    )

    priorities = np.zeros(len(symbols), np.int64)
    priorities[left_indices] = counts << 32 | pair_ids * _ZIGZAG & 0xFFFFFFFF
    is_outranked = (
        np.maximum(priorities[left_indices - 1], priorities[left_indices + 1])
        > priorities[left_indices]
    )
    return (
        left_indices,
        pair_ids,
        non_overlapping & (np.bincount(pair_ids, is_outranked)[pair_ids] == 0),
    )


def _build_balanced_trees(
    starts: np.ndarray, offsets: np.ndarray, first_rule_id: int
) -> Derivation:
    """Build a balanced binary tree over each text's symbols, which begin at ``starts``."""
    symbol_offsets = np.searchsorted(starts, offsets)
    boundaries = np.append(starts, offsets[-1])
    positions = concat_ranges(0, np.diff(symbol_offsets))
    split_indices = np.flatnonzero(positions)
    half_widths = positions[split_indices] & -positions[split_indices]
    end_indices = np.minimum(
        split_indices + half_widths,
        symbol_offsets[parent_indices(symbol_offsets)[split_indices] + 1],
    )
    rule_ids = first_rule_id + np.arange(len(split_indices))
    return Derivation(
        rule_ids,
        boundaries[split_indices - half_widths],
        boundaries[split_indices],
        boundaries[end_indices],
    )
