"""Order text windows like the suffixes of a suffix array, to a fixed depth.

Shallow part: multikey quicksort that takes eight bytes as one character and sorts only what is
still tied.  Deep part: the groups left share a long prefix, so each becomes a blind trie; a node
stores just how deep its members agree and branches on the character there, skipping the rest.
All groups advance together, level by level.
"""

from __future__ import annotations

import numpy as np

CHARACTER = 8
SHALLOW = 24


def _characters(data: bytes, starts: np.ndarray, depth: int | np.ndarray) -> np.ndarray:
    return np.ndarray((len(data) - CHARACTER + 1,), ">u8", data, strides=(1,))[starts + depth]


def _split(order: np.ndarray, group: np.ndarray, character: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort within groups by a character and renumber the groups; both results are in the new order."""
    by = np.lexsort((character, group))
    order, group, character = order[by], group[by], character[by]
    fresh = np.ones(len(by), dtype=bool)
    fresh[1:] = (group[1:] != group[:-1]) | (character[1:] != character[:-1])
    return order, np.cumsum(fresh) - 1


def _tied(order: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keep = np.bincount(group)[group] > 1 if len(group) else np.zeros(0, dtype=bool)
    return order[keep], group[keep]


def equal_windows(data: bytes, starts: np.ndarray, depth: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Windows of ``depth`` >= 24 bytes that occur more than once, as (windows, group) arrays.

    ``windows`` index ``starts``; members of a group hold the same bytes and lie side by side.
    """
    order, group = np.arange(len(starts)), np.zeros(len(starts), dtype=np.int64)
    for at in range(0, SHALLOW, CHARACTER):
        order, group = _tied(*_split(order, group, _characters(data, starts[order], at)))
    # The last character may overlap the one before it.
    deep = np.array([*range(SHALLOW, depth - CHARACTER, CHARACTER), depth - CHARACTER])
    found = []
    while len(order):
        head = np.concatenate([[0], np.nonzero(np.diff(group))[0] + 1])
        size = np.diff(np.append(head, len(order)))
        first = np.repeat(starts[order[head]], size)
        agree = np.full(len(order), len(deep))
        undecided = np.arange(len(order))
        for level, at in enumerate(deep):
            differ = _characters(data, starts[order[undecided]], at) != _characters(data, first[undecided], at)
            agree[undecided[differ]] = level
            undecided = undecided[~differ]
            if not len(undecided):
                break
        node = np.repeat(np.minimum.reduceat(agree, head), size)
        same = node == len(deep)
        if same.any():
            found.append((order[same], group[same]))
        order, group, node = order[~same], group[~same], node[~same]
        if len(order):
            order, group = _tied(*_split(order, group, _characters(data, starts[order], deep[node])))
    return found
