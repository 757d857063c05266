"""Words of whole texts by way of Arrow: what lies between ASCII white space."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass
class Words:
    """The words of some texts: for each word its text's number, and its place among the distinct ones."""

    texts: int
    text: np.ndarray
    place: np.ndarray
    distinct: list[str]


def text_parts(texts: pa.Array, size: int = 4 << 20) -> Iterator[slice]:
    """Slices of consecutive texts with about ``size`` bytes together. A longer text comes alone and whole."""
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(total):
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + size, side="right")))
        yield slice(start, end)
        start = end


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """The words of ``texts``, by default with A-Z in lower case; a null text has none."""
    # Large offsets, since the words of many texts may take more than 2 GB.
    # Taken, not sliced: casts of slices may read beyond them.
    texts = pc.fill_null(texts.take(pa.array(np.arange(len(texts)))).cast(pa.large_string()), "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    coded = lists.flatten().dictionary_encode()
    text, place, distinct = pc.list_parent_indices(lists).to_numpy(), coded.indices.to_numpy(), coded.dictionary.to_pylist()
    if "" in distinct:  # white space at the start or end of a text
        found = place != distinct.index("")
        text, place = text[found], place[found]
    return Words(len(texts), text.astype(np.int64), place.astype(np.int64), distinct)
