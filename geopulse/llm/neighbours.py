"""Each document beside the next one in the order of ids, with one shuffle of the texts.

A window over the whole table would put all texts in one task. Here the ids are cut into ranges of
about equal numbers of rows; a range is sorted and read as a stream, and the first document of each
range also goes to the range before it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

MOST_RANGES = 10_000


def with_next(docs: DataFrame, visit: Callable[[int | None, str, str], tuple], schema: str, doc_id: str = "doc_id",
              text: str = "text", range_rows: int = 5_000) -> DataFrame:
    """Rows of ``schema`` made by ``visit(id, text, next_text)`` for every document.

    The next document is the one with the next smaller id; after the smallest comes the largest. Equal
    ids are ordered by text, null ids come last, and null texts count as empty."""
    # No id is as small as the number that stands for null.
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63))).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    n = rows.count()
    parts = min(MOST_RANGES, max(1, n // range_rows))
    cuts = rows.agg(F.percentile_approx("id", [i / parts for i in range(1, parts)] or [0.5], 100_000)).first()[0] or []
    cuts = np.unique(np.array(cuts, dtype=np.int64))
    # By range: its largest id. There is one for each range, at most MOST_RANGES.
    ids = rows.select("id")

    @F.pandas_udf(IntegerType())
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy(), side="left"), dtype="int32")

    tops = sorted(map(tuple, ids.groupBy(range_of("id").alias("range")).agg(F.max("id")).collect()))
    above = {top: tops[(i + 1) % len(tops)][0] for i, (_, top) in enumerate(tops)}

    @F.pandas_udf(ArrayType(IntegerType()))
    def goes_to(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(cuts, ids.to_numpy(), side="left").tolist()
        return pd.Series([[r, above[i]] if i in above else [r] for r, i in zip(own, ids.tolist())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            out = []
            for part, guest, own_id, own_text in zip(batch["range"], batch["guest"], batch["id"], batch["text"]):
                if held and held[0] == part:
                    out.append(visit(held[1], held[2], own_text))
                held = None if guest else (part, None if own_id == -(1 << 63) else own_id, own_text)
            yield pd.DataFrame(out, columns=names)

    names = [c.split()[0] for c in schema.split(", ")]
    sent = rows.select("id", "text", F.posexplode(goes_to("id")).alias("guest", "range"))
    ordered = sent.repartition(parts, "range").sortWithinPartitions("range", "guest", F.desc("id"), "text")
    return ordered.mapInPandas(run, schema)
