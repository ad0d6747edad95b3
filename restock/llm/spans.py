"""Kinds of spans found in texts: one column type, one way to run a finder over documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from restock.llm.tasks import mapped

Span = tuple[str, int, int]  # kind, start and end in code points, end exclusive
ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def ordered(spans: list[Span], kinds: tuple[str, ...]) -> list[Span]:
    """Spans by start, then by their kind's place in kinds, each once."""
    return sorted(set(spans), key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def found(docs: DataFrame, finder: Callable[[], Callable[[str], list[Span]]]) -> DataFrame:
    """doc_id and spans of every row; finder makes the function that a task then calls on each text (null: empty)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = finder()
        for b in batches:
            spans = [[{"kind": k, "start": s, "end": e} for k, s, e in find(t.as_py() or "")] for t in b["text"]]
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(spans, ARROW)], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return mapped(docs.select("doc_id", "text"), run, f"doc_id {kind}, spans array<struct<kind:string,start:int,end:int>>")
