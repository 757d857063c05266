"""Runs in texts: stretches of words that repeat with a period, at least twice in full.

Words at the distance of the period are equal inside a run, so

* for short periods, every distance is tried on all words at once;
* longer periods come by scales, each twice the last. A window moves over the text, and the block of
  words with the smallest hash in it is marked. Inside a run the same blocks are marked again one period
  later, so two equal marked blocks at a distance of the scale may lie in a run of that period. The
  stretch around them over which words at this distance agree is the run.

Blocks that repeat within half their length are never marked. They lie in runs of shorter periods, which
are known by then, so few blocks are marked, however repetitive a text is. Where two runs of one short
period meet, runs of longer periods may lie across them without other marks; their periods follow from
the shift between the two.

All texts of a batch are searched together, as one row of word numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from geopulse.llm.words import split_words, text_parts

LEAST_LENGTH = 12
# Periods below twice this many words are tried one by one.
SHORTEST_BLOCK = 12

Runs = np.ndarray  # Rows of start, length, period.


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of blocks from those of their halves."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


def agreeing(words: np.ndarray, lag: int) -> Runs:
    """Runs that one distance alone shows; their smallest period may be a part of it."""
    if len(words) <= lag:
        return np.zeros((0, 3), dtype=np.int64)
    same = np.concatenate([[False], words[lag:] == words[:-lag], [False]])
    edge = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
    edge = edge[edge[:, 1] - edge[:, 0] >= max(LEAST_LENGTH - lag, lag)]
    return np.column_stack([edge[:, 0], edge[:, 1] - edge[:, 0] + lag, np.full(len(edge), lag)])


def window_minima(values: np.ndarray, size: int, least=np.minimum) -> np.ndarray:
    """The minimum of every ``size`` consecutive values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = least(values[:-step], values[step:])
        done += step
    return values


def marked(hashes: np.ndarray, size: int) -> np.ndarray:
    """Places whose hash is the smallest of some window of ``size`` places."""
    if len(hashes) < size:
        return np.zeros(0, dtype=np.int64)
    pad = np.zeros(size - 1, dtype=hashes.dtype)
    largest = window_minima(np.concatenate([pad, window_minima(hashes, size), pad]), size, np.maximum)
    return np.flatnonzero((largest == hashes) & (hashes != np.iinfo(np.uint64).max))


def extended(words: np.ndarray, start: np.ndarray, end: np.ndarray, lag: np.ndarray, near: int) -> Runs:
    """The widest stretches around the given ones in which each word equals that at the distance ``lag``, as
    runs. ``words`` begins and ends with numbers that occur once."""
    order = np.lexsort((start, start // near, lag))
    start, end, lag, found = start[order], end[order], lag[order], []
    while len(start):
        # The first stretch of every distance and part of the text; those it then covers need no look.
        new = np.r_[True, (lag[1:] != lag[:-1]) | (start[1:] // near != start[:-1] // near)]
        first = np.flatnonzero(new)
        low = start[first] - equal_words(words, start[first] - 1, lag[first], -1)
        high = end[first] + equal_words(words, end[first], lag[first], 1)
        found.append(np.column_stack([low, high - low + lag[first], lag[first]]))
        left = (end > high[np.cumsum(new) - 1]) | (start >= high[np.cumsum(new) - 1])
        left[first] = False
        start, end, lag = start[left], end[left], lag[left]
    found = np.concatenate([np.zeros((0, 3), dtype=np.int64), *found])
    return found[found[:, 1] >= np.maximum(LEAST_LENGTH, 2 * found[:, 2])]


def equal_words(words: np.ndarray, at: np.ndarray, lag: np.ndarray, way: int) -> np.ndarray:
    """For each place how many words from there on, in direction ``way``, equal those ``lag`` later."""
    reach, active, step, last = np.zeros(len(at), dtype=np.int64), np.arange(len(at)), 16, len(words) - 1
    while len(active):
        place = np.clip(at[active, None] + way * (reach[active, None] + np.arange(step)), 0, last)
        other = np.minimum(place + lag[active, None], last)
        differ = (words[place] != words[other]) | (other == last)
        ends = differ.any(axis=1)
        reach[active] += np.where(ends, differ.argmax(axis=1), step)
        active = active[~ends]
        step = min(2 * step, max(16, 2_000_000 // max(1, len(active))))
    return reach


def smallest_periods(runs: Runs) -> Runs:
    """One run for each stretch, with its smallest period, in order of starts and periods."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][: len(runs)]
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def place_in(words: np.ndarray, pattern: np.ndarray) -> int:
    """Where ``pattern`` first occurs in ``words``; -1 if it doesn't."""
    inside, wanted, size = words.tobytes(), pattern.tobytes(), words.itemsize
    at = inside.find(wanted)
    while at % size and at >= 0:
        at = inside.find(wanted, at + 1)
    return at // size


def across(words: np.ndarray, runs: Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches with their distances that agree where two of ``runs`` with one period touch or overlap."""
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    start, end, period = runs[:, 0], runs[:, 0] + runs[:, 1], runs[:, 2]
    found = [np.zeros((3, 0), dtype=np.int64)]
    for i in np.flatnonzero((period[1:] == period[:-1]) & (start[1:] <= end[:-1])).tolist():
        a, b, p = int(start[i]), int(start[i + 1]), int(period[i])
        # The first period of the one run occurs in the other at one shift, or at none.
        shift = place_in(words[b : b + 2 * p - 1], words[a : a + p])
        if shift < 0:
            continue
        lag = np.arange((b + shift - a) % p, min(runs[i, 1], runs[i + 1, 1]) + 1, p)
        lag = lag[lag >= 2 * SHORTEST_BLOCK]
        low, high = np.maximum(a, b - lag), np.minimum(end[i], end[i + 1] - lag)
        found.append(np.stack([low, high, lag])[:, high - low >= lag])
    low, high, lag = np.concatenate(found, axis=1)
    return low, high, lag


def equal_blocks(hashes: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of marked blocks that occur, equal and marked, again at a distance of this scale; and the
    distances."""
    place = marked(hashes, block + 1)
    place = place[np.lexsort((place, hashes[place]))]
    at, lags = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for ahead in range(1, len(place)):
        lag = place[ahead:] - place[:-ahead]
        equal = (hashes[place[ahead:]] == hashes[place[:-ahead]]) & (lag < 4 * block)
        if not equal.any():
            break
        equal &= lag >= 2 * block
        at.append(place[:-ahead][equal])
        lags.append(lag[equal])
    return np.concatenate(at), np.concatenate(lags)


def find_runs(words: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, Runs]:
    """All runs of at least ``LEAST_LENGTH`` words in texts of the given sizes, whose numbered words follow
    each other in ``words``: the text of each run, and rows of start, length and smallest period, in order
    of texts, starts and periods."""
    order = np.argsort(-size, kind="stable")
    size, source = size[order], (np.cumsum(size) - size)[order]
    # Texts by length. Between them stand numbers that occur once, so that no run crosses them.
    begin = np.cumsum(size + 1) - size
    line = np.empty(int((size + 1).sum()) + 1, dtype=np.int64)
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    line[np.repeat(begin, size) + within] = words[np.repeat(source, size) + within]
    edges = np.r_[begin - 1, len(line) - 1]
    line[edges] = -1 - np.arange(len(edges))

    runs = smallest_periods(np.concatenate([agreeing(line, lag) for lag in range(1, 2 * SHORTEST_BLOCK)]))
    hashes = mix(line.view(np.uint64))
    hashes = joined(joined(hashes[:-2], hashes[1:-1]), hashes[2:])
    hashes = joined(hashes[:-3], hashes[3:])
    hashes = joined(hashes[:-6], hashes[6:])
    block, crossed = SHORTEST_BLOCK, 0
    # Only texts that hold two of the scale's periods matter.
    while number := int(np.searchsorted(-size, -4 * block, side="right")):
        line = line[: begin[number - 1] + size[number - 1] + 1]
        hashes = hashes[: len(line) - block + 1].copy()
        short = runs[(runs[:, 2] <= block // 2) & (runs[:, 0] < len(line))]
        usable = hashes.copy()
        usable[covered(short, block, len(usable))] = np.iinfo(np.uint64).max
        at, lag = equal_blocks(usable, block)
        low, high, far = across(line, short[short[:, 2] > crossed])
        found = extended(line, np.r_[at, low], np.r_[at, high], np.r_[lag, far], 64 * block)
        runs, crossed = smallest_periods(np.concatenate([runs, found])), block // 2
        hashes, block = joined(hashes[:-block], hashes[block:]), 2 * block
    text = np.searchsorted(begin, runs[:, 0], side="right") - 1
    runs[:, 0] -= begin[text]
    back = np.argsort(order[text], kind="stable")
    return order[text][back], runs[back]


def covered(runs: Runs, block: int, places: int) -> np.ndarray:
    """Whether the block at each place lies in one of ``runs``."""
    runs = runs[runs[:, 1] >= block]
    change = np.zeros(places + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1] - block + 1, -1)
    return np.cumsum(change[:-1]) > 0


def repeated_words(size: int, runs: Runs) -> np.ndarray:
    """Whether each word of a text lies in one of its runs behind that run's first period."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


@F.pandas_udf(StructType([StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())]))
def repetition(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """The runs of each text, and its words, one space apart, without those that repeat an earlier period of
    a run. A null or empty text has no runs and collapses to an empty one."""
    for batch in texts:
        array = pa.array(batch, pa.string())
        for part in text_parts(array, size=2 << 20):
            words = split_words(array[part], lower=False)
            size = np.bincount(words.text, minlength=words.texts)
            text, runs = find_runs(words.place, size)
            cut, end, out = np.searchsorted(text, np.arange(words.texts + 1)), np.cumsum(size), []
            for i in range(words.texts):
                own, place = runs[cut[i] : cut[i + 1]], words.place[end[i] - size[i] : end[i]]
                if len(own):
                    place = place[~repeated_words(len(place), own)]
                out.append(([dict(zip(("start", "length", "period"), run)) for run in own.tolist()], " ".join(map(words.distinct.__getitem__, place.tolist()))))
            # In parts, so that few results are held at a time.
            yield pd.DataFrame(out, columns=["runs", "collapsed"])


def find_repetition(docs: DataFrame, text: str = "text", into: str = "repetition") -> DataFrame:
    """Adds ``into``: a struct of :func:`repetition`'s ``runs`` and ``collapsed``."""
    return docs.withColumn(into, repetition(F.col(text)))
