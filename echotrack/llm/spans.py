"""Cutting byte spans out of documents."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cut_spans(documents: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Removes all bytes that any span covers: (id, n_bytes, n_removed, removed, kept).

    ``spans`` has (id, start, size) in bytes of the UTF-8 text and may overlap;
    ``removed`` lists the merged (start, size) runs, and ``kept`` holds the
    other bytes. A null text is empty.
    """
    per_document = spans.groupBy("id").agg(F.collect_list(F.struct("start", "size")).alias("spans")).withColumnRenamed("id", "of")
    rows = documents.select(F.col(id_col).alias("id"), F.encode(F.coalesce(text_col, F.lit("")), "UTF-8").alias("data"))
    rows = rows.join(per_document, F.col("id") == F.col("of"), "left").select("id", "data", "spans")
    kind = documents.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_bytes long, n_removed long, removed array<struct<start: long, size: long>>, kept binary"

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [_cut(data, [] if found is None else found) for data, found in zip(batch["data"], batch["spans"], strict=True)]
            frame = pd.DataFrame(out, columns=["n_bytes", "n_removed", "removed", "kept"])
            frame.insert(0, id_col, batch["id"].to_numpy())
            yield frame

    return rows.mapInPandas(cut, schema)


def _cut(data: bytes, spans) -> tuple[int, int, list[dict], bytes]:
    runs: list[list[int]] = []
    for start, end in sorted((s["start"], min(s["start"] + s["size"], len(data))) for s in spans):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        elif start < end:
            runs.append([start, end])
    kept, at = [], 0
    for start, end in runs:
        kept.append(data[at:start])
        at = end
    kept.append(data[at:])
    removed = [{"start": int(a), "size": int(b - a)} for a, b in runs]
    return len(data), sum(r["size"] for r in removed), removed, b"".join(kept)
