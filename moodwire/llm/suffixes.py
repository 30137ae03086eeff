"""Suffix arrays of many short texts at once, by induced sorting, and their common prefixes.

Texts are laid end to end. Every step handles one character of all texts together, as numpy
arrays, so the number of steps follows the widest alphabet and not the number of texts. Each text
ends with a 0, which occurs nowhere else in it.
"""

from __future__ import annotations

import numpy as np

LARGER, SMALLER, END = 0, 1, 2  # a suffix against the next one; the end of a text


def _kinds(text: np.ndarray) -> np.ndarray:
    """Classify every suffix as larger or smaller than the one after it."""
    following = np.append(text[1:], 0)
    decided = np.flatnonzero((text != following) | (text == 0))  # equal characters go with the next that differ
    smaller = (text < following)[decided].astype(np.int8)
    kinds = np.repeat(smaller, np.diff(decided, prepend=-1))
    kinds[text == 0] = END
    return kinds


def _deal(found: np.ndarray, chars: np.ndarray, array: np.ndarray, at: np.ndarray, step: int) -> None:
    """Put suffixes into the buckets of their first characters, in order, from ``at`` on in direction ``step``."""
    order = np.argsort(chars, kind="stable")
    found, chars = found[order], chars[order]
    first = np.concatenate(([0], (chars[1:] != chars[:-1]).nonzero()[0] + 1))
    sizes = np.concatenate((first[1:], [len(chars)])) - first
    heads = chars[first]
    array[np.repeat(at[heads] - step * first, sizes) + step * np.arange(len(chars), dtype=np.int64)] = found
    at[heads] += step * sizes


def _induce(text: np.ndarray, kinds: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order all suffixes, given the leftmost smaller ones in order.

    A larger suffix follows from the one after it, in a pass over the characters upwards, and a smaller one in a pass downwards.
    """
    sizes = np.bincount(text)
    ends = np.cumsum(sizes)
    array = np.empty(len(text), np.int32)
    seeds = seeds[np.argsort(text[seeds], kind="stable")]
    seed_ends = np.cumsum(np.bincount(text[seeds], minlength=len(sizes)))
    head = ends - sizes

    def before(suffixes: np.ndarray, kind: int, at: np.ndarray, step: int) -> None:
        found = suffixes - 1
        found = found[kinds[found] == kind]
        if len(found):
            _deal(found, text[found], array, at, step)

    for char in np.flatnonzero(sizes):
        done = ends[char] - sizes[char]
        while done < head[char]:
            start, done = done, head[char]
            before(array[start:done], LARGER, head, 1)
        before(seeds[seed_ends[char - 1] if char else 0:seed_ends[char]], LARGER, head, 1)
    tail = ends - 1
    array[:sizes[0]] = seeds[:sizes[0]]  # the ends of the texts
    for char in np.flatnonzero(sizes)[:0:-1]:
        done = ends[char] - 1
        while done > tail[char]:
            start, done = done, tail[char]
            before(array[done + 1:start + 1][::-1], SMALLER, tail, -1)
        before(array[ends[char] - sizes[char]:head[char]][::-1], SMALLER, tail, -1)
    return array


def _names(text: np.ndarray, owner: np.ndarray, leftmost: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, bool]:
    """Number the substrings between leftmost smaller suffixes by their order, from 0 in each text, and say if any repeat."""
    lengths = np.diff(leftmost, append=len(text)) + 1  # up to and with the next one's first character
    number = np.empty(len(text), np.int32)
    number[leftmost] = np.arange(len(leftmost))
    order = number[order[np.argsort(owner[order], kind="stable")]]
    a, b = order[:-1], order[1:]
    differ = (lengths[a] != lengths[b]) | (owner[leftmost[a]] != owner[leftmost[b]])
    open_ = np.flatnonzero(~differ)
    offset = 0
    while len(open_):
        unequal = text[leftmost[a[open_]] + offset] != text[leftmost[b[open_]] + offset]
        differ[open_[unequal]] = True
        offset += 1
        open_ = open_[~unequal & (lengths[a[open_]] > offset)]
    repeats = not differ.all()
    ranks = np.append(0, np.cumsum(differ))
    firsts = np.append(True, owner[leftmost[order[1:]]] != owner[leftmost[order[:-1]]])
    ranks -= np.repeat(ranks[firsts], np.diff(np.flatnonzero(firsts), append=len(ranks)))
    names = np.empty(len(leftmost), np.int32)
    names[order] = ranks
    return names, repeats


def sort_suffixes(text: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Positions of all suffixes of all texts, by text and in each in order.

    ``owner`` numbers the texts from 0, in ascending order. Suffixes that are leftmost of a run of smaller ones are
    sorted by the substrings between them, recursively where these repeat; all others follow by induction.
    """
    kinds = _kinds(text)
    leftmost = np.flatnonzero((kinds != LARGER) & (np.append(SMALLER, kinds[:-1]) == LARGER) | (kinds == END))
    array = _induce(text, kinds, leftmost)
    if len(leftmost) > 1:
        chosen = np.zeros(len(text), bool)
        chosen[leftmost] = True
        names, repeats = _names(text, owner, leftmost, array[chosen[array]])
        order = sort_suffixes(names, owner[leftmost]) if repeats else np.argsort(names, kind="stable")
        array = _induce(text, kinds, leftmost[order].astype(np.int32))
    return array[np.argsort(owner[array], kind="stable")]


def common_prefixes(text: np.ndarray, owner: np.ndarray, array: np.ndarray, room: np.ndarray) -> np.ndarray:
    """For every position the length of the prefix that its suffix shares with the one before it in order.

    No prefix is longer than ``room`` at its position. Where a suffix and the one before it in order also share the character
    to their left, the length is one less than that of the position to the left; only the others are compared.
    """
    previous = np.full(len(text), -1, np.int64)
    within = owner[array[1:]] == owner[array[:-1]]
    previous[array[1:][within]] = array[:-1][within]
    place = np.arange(len(text))
    left = (previous > 0) & (place > 0) & (np.append(0, room[:-1]) > 0)
    left[left] = text[place[left] - 1] == text[previous[left] - 1]
    compared = np.flatnonzero(~left)
    length = np.zeros(len(compared), np.int64)
    open_ = np.flatnonzero(previous[compared] >= 0)
    padded = np.append(text, np.zeros(8, text.dtype)).astype(np.uint8)
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)[:len(text)].copy().view(np.uint64).ravel()
    while len(open_):
        at = compared[open_]
        a, b = at + length[open_], previous[at] + length[open_]
        unequal = words[np.minimum(a, len(text) - 1)] ^ words[np.minimum(b, len(text) - 1)]
        lowest = unequal & (~unequal + np.uint64(1))
        equal = np.where(unequal == 0, 8, np.log2(np.maximum(lowest, 1).astype(np.float64)) // 8).astype(np.int64)
        length[open_] += equal
        open_ = open_[(equal == 8) & (length[open_] < room[at])]
    since = np.maximum.accumulate(np.where(left, 0, place))
    whole = np.zeros(len(text), np.int64)
    whole[compared] = np.minimum(length, room[compared])
    return whole[since] - (place - since)
