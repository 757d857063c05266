"""Document fingerprints from closed syncmers.

A substring of K characters is an anchor if, of all its inner substrings of S characters, the one
with the smallest hash is the first or the last. Whether a substring is an anchor depends on its own
characters only, never on what stands around it, so a passage has the same anchors in every
document and at every position. At least one of any K - S substrings in a row is an anchor, so an
edit anywhere but in the last few characters at either end changes some.

A fingerprint holds all anchors of a document with their positions, so it grows with the text: an
anchor takes four bytes, and there is one for about four characters. Two fingerprints are matched by
anchors that both have at the same distance from each other. They tell which passages their texts
share, where these lie, and which share of the texts they make up.
"""

from __future__ import annotations

import base64

import numpy as np

K, S = 12, 5
# Bits of an anchor's entry that hold its distance from the anchor before, which is at most K - S.
GAP_BITS = 3


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def substring_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every substring of ``size`` characters."""
    out = np.zeros(len(codes) - size + 1, dtype=np.uint64)
    for i in range(size):
        out = out * np.uint64(0x100000001B3) + codes[i : i + len(out)]
    return mix(out)


def anchors(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions and 32-bit hashes of a text's anchors. A text shorter than K is its own anchor."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    if len(codes) < K:
        whole = substring_hashes(np.r_[codes, np.uint64(len(codes) + 1)], len(codes) + 1)
        return np.zeros(min(1, len(codes)), dtype=np.int64), (whole >> np.uint64(32)).astype(np.uint32)[: len(codes)]
    inner, last = substring_hashes(codes, S), K - S
    n = len(codes) - K + 1
    between = inner[1 : 1 + n]
    for i in range(2, last):
        between = np.minimum(between, inner[i : i + n])
    least = np.minimum(inner[:n], inner[last : last + n])
    at = np.flatnonzero(least <= between)
    found = np.zeros(len(at), dtype=np.uint64)
    for i in range(K):
        found = found * np.uint64(0x100000001B3) + codes[at + i]
    return at, (mix(found) >> np.uint64(32)).astype(np.uint32)


def fingerprint(text: str) -> str:
    """All anchors in order, as base64; empty for an empty text. An entry has the upper bits of the
    anchor's hash and its distance from the anchor before, or for the first, from the text's start."""
    at, codes = anchors(text)
    gaps = np.diff(at, prepend=0).astype(np.uint32)
    return base64.b64encode((codes >> GAP_BITS << GAP_BITS | gaps).astype("<u4").tobytes()).decode()


def links(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The position of each anchor, and a code for it, the anchor before, and their distance."""
    before = np.r_[np.uint32(0), entries[:-1] >> GAP_BITS].astype(np.uint64)
    return np.cumsum(entries & ((1 << GAP_BITS) - 1), dtype=np.int64), before << np.uint64(32) | entries


def passages(one: str, other: str) -> np.ndarray:
    """Passages that two texts share, from their fingerprints: a row for each with its start in the
    one, its start in the other, and its number of links between anchors. A start is that of the
    passage's first anchor. Of a passage that occurs several times, the first occurrence in one text
    is matched with the first in the other, the second with the second, and so on."""
    a, b = (np.frombuffer(base64.b64decode(x), dtype="<u4") for x in (one, other))
    if not len(a) or not len(b):
        return np.zeros((0, 3), dtype=np.int64)
    (at, own), (to, theirs) = links(a), links(b)
    order, there = np.argsort(own, kind="stable"), np.argsort(theirs, kind="stable")
    own, theirs = own[order], theirs[there]
    occurrence = np.arange(len(own)) - np.searchsorted(own, own)
    match = np.searchsorted(theirs, own) + occurrence
    found = np.flatnonzero(theirs[np.minimum(match, len(theirs) - 1)] == own)
    found = found[match[found] < len(theirs)]
    i, j = order[found], there[match[found]]
    j, i = j[np.argsort(i)], np.sort(i)
    offset = to[j] - at[i]
    first = np.flatnonzero(np.r_[True, (np.diff(i) != 1) | (np.diff(offset) != 0)][: len(i)])
    start = at[np.maximum(i[first] - 1, 0)]
    return np.c_[start, start + offset[first], np.diff(np.r_[first, len(i)])]


def likeness(one: str, other: str) -> float:
    """The share of two texts that lies in common passages, from their fingerprints: 1 for equal texts, 0
    for texts without a common passage. If a text keeps two thirds of another, it is about two thirds."""
    if not one or not other:
        return float(one == other)
    size = sum(len(base64.b64decode(x)) // 4 for x in (one, other))
    return float(2 * passages(one, other)[:, 2].sum() / size)
