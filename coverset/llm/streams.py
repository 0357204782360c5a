"""Hashes of long sequences of rows, read in order and never held whole."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIGESTS_AT_ONCE = 1 << 14


def joined_sha256(rows: DataFrame, key: str, order: str, piece: str, separator: str, name: str) -> DataFrame:
    """(key, name): the SHA-256 of each key's pieces in order, joined by ``separator``, as lowercase hex.

    A key's rows pass through one task, which holds a batch of them at a time.
    """
    kind = rows.schema[key].dataType.simpleString()
    between = separator.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return

        def digests() -> Iterator[tuple]:
            read = (row for b in chain([first], batches) for row in zip(*(c.to_pylist() for c in b.columns)))
            for value, group in groupby(read, key=lambda row: row[0]):
                found = hashlib.sha256()
                for n, (_, text) in enumerate(group):
                    found.update(between + text.encode() if n else text.encode())
                yield value, found.hexdigest()

        for some in batched(digests(), DIGESTS_AT_ONCE):
            keys, found = zip(*some)
            yield pa.record_batch([pa.array(keys, first.column(0).type), pa.array(found)], names=[key, name])

    ordered = rows.repartition(key).sortWithinPartitions(key, order).select(key, F.col(piece).cast("string"))
    return ordered.mapInArrow(digest, f"{key} {kind}, {name} string")
