"""Working through batches of rows: texts in parts of bounded size, and groups of rows as a whole."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd


def parts(texts: Sequence[str | None], chars: int = 2_000_000) -> Iterator[list[str]]:
    """Consecutive texts, null as empty, with about ``chars`` characters together. A longer text
    comes alone and whole."""
    part: list[str] = []
    size = 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Frames that hold all rows of each of their groups, from batches in which the rows of a group
    follow each other but may be cut off at a batch's end."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        if held and held[-1][key].iloc[-1] != batch[key].iloc[0]:
            yield pd.concat(held)
            held = []
        last = batch[key] == batch[key].iloc[-1]
        if not last.all():
            yield pd.concat([*held, batch[~last]])
            held = []
        held.append(batch[last])
    if held:
        yield pd.concat(held)


def group_slices(keys: pd.Series) -> list[slice]:
    """Where each run of equal keys begins and ends."""
    cuts = [0, *(i for i, new in enumerate((keys != keys.shift()).tolist()) if new and i), len(keys)]
    return [slice(a, b) for a, b in zip(cuts, cuts[1:])]
