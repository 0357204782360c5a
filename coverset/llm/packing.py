"""Packing documents into training sequences along a space-filling curve.

A document's token ids are hashed into a short vector: each id adds a fixed random direction of a
few dimensions.  The Hilbert curve through that space gives each document a key, and documents
with near keys have similar content.  Documents are laid end to end in key order and the line is
cut every ``length`` tokens, so neighbours share sequences and only the last sequence is short.

1. Tasks encode the texts and write ids, key and token count to the checkpoint folder, once.
2. Quantiles of the key split the curve into ranges of about equal size, and the token counts of
   the ranges (a few numbers for each) give the position at which each range starts.
3. Each range is brought into one task, sorted by key, and cut at the sequence boundaries.

Equal documents have equal places on the curve.  A hash of the document's id and token count
follows as the lower half of the key, so a large group of copies spreads over several ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverset.llm.batches import as_text, mixed, slices
from coverset.llm.tokens import ENCODED_BYTES, encoder, shared_tokenizer
from coverset.session import shared_dir

DIMENSIONS = 3
BITS = 10


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of points with integer coordinates below 2**bits, row by row.

    The coordinates' bits are turned into those of the curve's position plane by plane, from the
    highest: each plane swaps or inverts the lower bits according to where the curve enters the
    sub-cube (Skilling, "Programming the Hilbert curve", 2004).
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for i in range(n):
            inside = (x[i] >> b) & 1 == 1
            swap = np.where(inside, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inside, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where((x[n - 1] >> b) & 1 == 1, (1 << b) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> b) & 1)
    return key


def content_keys(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hilbert keys of texts from their token ids (at least one each)."""
    counts = np.diff(offsets)
    top = int(ids.max()) + 1 if len(ids) else 0
    points = []
    for d in range(DIMENSIONS):
        signs = (mixed(np.arange(top) + (d << 32)) >> np.uint64(11)).astype(np.float64) / (1 << 52) - 1
        mean = np.add.reduceat(signs[ids], offsets[:-1]) / counts if len(counts) else np.zeros(0)
        # Means of many ids lie near 0; a square root spreads them over the cube.
        points.append((np.sign(mean) * np.sqrt(np.abs(mean)) + 1) / 2 * ((1 << BITS) - 1))
    return hilbert_keys(np.stack(points, axis=1), BITS)


def encoded_documents(documents: DataFrame, key: str, text: str, tokenizer: str, end_id: int) -> DataFrame:
    """(doc, n_tokens, place, ids): ids as little-endian 32-bit integers, ``end_id`` last."""
    spec = shared_tokenizer(documents.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_text(batch.column(1))
            for a, b in slices(texts, ENCODED_BYTES):
                ids, offsets = encoder(spec.value).encode(texts[a:b])
                n = b - a
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
                offsets = offsets + np.arange(n + 1)
                places = content_keys(ids, offsets)
                yield pa.record_batch({
                    "doc": batch.column(0)[a:b],
                    "n_tokens": pa.array(np.diff(offsets)),
                    "place": pa.array(places),
                    "ids": pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), n, [None, pa.py_buffer(offsets * 4), pa.py_buffer(ids)]).cast(pa.binary()),
                })

    kind = documents.schema[key].dataType.simpleString()
    out = documents.select(key, text).mapInArrow(encode, f"doc {kind}, n_tokens long, place long, ids binary")
    spread = F.shiftrightunsigned(F.xxhash64("doc", "n_tokens"), 64 - 32)
    return out.withColumn("place", F.shiftleft("place", 32) + spread)


def packed(documents: DataFrame, key: str, text: str, tokenizer: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """One row for each piece of a document that lies within one sequence.

    Columns: ``key``'s own, ``start`` (the document's ids before the piece), ``length``,
    ``ids`` (little-endian 32-bit integers), ``doc_tokens`` (ids of the document with the end id),
    ``sequence_id`` and ``offset`` (place in that sequence, gapless from 0).  Every sequence but
    the last holds exactly ``length`` ids.  Null and empty texts hold the end id only; null keys
    and repeated rows are packed like any other row; other columns are ignored; an empty table
    gives no pieces.
    """
    spark = documents.sparkSession
    folder = shared_dir(spark, "encoded-documents")
    encoded_documents(documents, key, text, tokenizer, end_id).write.parquet(folder)
    encoded = spark.read.parquet(folder)

    ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    levels = [i / ranges for i in range(1, ranges)]
    bounds = sorted(set(encoded.agg(F.percentile_approx("place", levels, 10 * ranges)).first()[0] or [])) if levels else []
    passed = F.filter(F.lit(bounds), lambda bound: F.col("place") > bound)
    split = encoded.withColumn("part", F.size(passed) if bounds else F.lit(0))
    totals = dict(split.groupBy("part").agg(F.sum("n_tokens")).collect())
    starts, at = {}, 0
    for part in sorted(totals):
        starts[part] = at
        at += totals[part]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position = None, 0
        for batch in batches:
            rows: list[tuple] = []
            parts, ids = batch.column(0).to_pylist(), batch.column(3)
            for i, part in enumerate(parts):
                if part != current:
                    current, position = part, starts[part]
                data = ids[i].as_buffer()
                n, start = len(data) // 4, 0
                while start < n:
                    offset = position % length
                    size = min(n - start, length - offset)
                    rows.append((i, start, size, data[4 * start:4 * (start + size)].to_pybytes(), n, position // length, offset))
                    start += size
                    position += size
            columns = list(zip(*rows)) if rows else [()] * 7
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            arrays[0] = batch.column(2).take(arrays[0])
            yield pa.RecordBatch.from_arrays(
                arrays, names=[key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    kind = documents.schema[key].dataType.simpleString()
    return (
        split.select("part", "place", "doc", "ids").repartitionById(max(starts, default=0) + 1, F.col("part"))
        .sortWithinPartitions("part", "place", "doc")
        .mapInArrow(cut, f"`{key}` {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    )
