"""Shuffle small integer records as compressed payloads, which is much cheaper than shuffling rows.

Each record is one column of a 2D array. Its first field is a key and its second is a document id.

Payloads are only efficient when each holds many records, so a task splits its records at most
``FAN_OUT`` ways. With more buckets than that, payloads are routed through multiple shuffle stages,
each narrowing the bucket range.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from skysieve.llm.texts import run_bounds

PAYLOAD_SCHEMA = "bucket long, kind long, n_fields long, content binary"
FAN_OUT = 1024
_DECODE_CHUNK_BYTES = 2**20


def encode_payloads(
    kind: int, bucket: np.ndarray, records: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Encode records as ``PAYLOAD_SCHEMA`` rows for the first shuffle stage."""
    return _encode_bucket_ranges(
        kind, bucket.astype(np.int64), records, _initial_range_width(n_buckets)
    )


def shuffle_payloads(payloads: DataFrame, n_buckets: int) -> DataFrame:
    """Distribute buckets evenly across partitions and sort each partition by bucket and kind."""
    n_partitions = min(
        n_buckets, int(payloads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    width = _initial_range_width(n_buckets)
    while True:
        # A payload for a bucket range can be split in the partition of any bucket in that range.
        target_bucket = col("bucket") + pmod(F.hash("content"), lit(width))
        payloads = payloads.repartitionById(
            n_partitions, (target_bucket % n_partitions).cast("int")
        )
        payloads = payloads.sortWithinPartitions("bucket", "kind")
        if width == 1:
            return payloads
        width //= FAN_OUT
        payloads = payloads.mapInArrow(
            partial(_reroute_payloads, width=width), PAYLOAD_SCHEMA
        )


def decode_payloads(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Decode shuffled payloads, yielding (bucket, kind, records) in chunks of bounded size."""
    decompress = zstandard.ZstdDecompressor().decompress

    def decode_records(content: bytes, n_fields: int) -> np.ndarray:
        byte_planes = np.frombuffer(decompress(content), np.uint8).reshape(
            n_fields, 8, -1
        )
        records = byte_planes.swapaxes(1, 2).copy().view(np.int64).reshape(n_fields, -1)
        records[1:2] = np.cumsum(records[1:2], axis=1)
        return records

    for batch in batches:
        bucket, kind, n_fields, contents = (
            c.to_numpy(zero_copy_only=False) for c in batch.columns
        )
        chunk_ids = np.cumsum([*map(len, contents)]) // _DECODE_CHUNK_BYTES
        for start, end in pairwise(run_bounds(bucket, kind, chunk_ids)):
            decoded = map(decode_records, contents[start:end], n_fields[start:end])
            yield bucket[start], kind[start], np.hstack([*decoded])


def _initial_range_width(n_buckets: int) -> int:
    return next(
        FAN_OUT**depth for depth in count() if n_buckets <= FAN_OUT ** (depth + 1)
    )


def _reroute_payloads(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for range_start, kind, records in decode_payloads(batches):
        yield _encode_bucket_ranges(
            kind, range_start + records[-1], records[:-1], width
        )


def _encode_bucket_ranges(
    kind: int, bucket: np.ndarray, records: np.ndarray, width: int
) -> pa.RecordBatch:
    """Encode one payload per range of ``width`` buckets.

    If ``width > 1``, an extra trailing field stores each record's bucket offset within the range.
    Ids are delta-encoded and each field is split into byte planes, so the keys account for most of
    the compressed size.
    """
    if width > 1:
        bucket, records = bucket - bucket % width, np.vstack((records, bucket % width))
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    bounds = run_bounds(bucket[order])
    compress = zstandard.ZstdCompressor(1).compress
    contents = []
    for start, end in pairwise(bounds):
        range_records = records.take(order[start:end], axis=1)
        range_records[1:2] = np.diff(range_records[1:2], prepend=0)
        byte_planes = (
            range_records.view(np.uint8)
            .reshape(len(range_records), -1, 8)
            .swapaxes(1, 2)
        )
        contents.append(compress(byte_planes.tobytes()))
    return pa.record_batch(
        {
            "bucket": bucket[order[bounds[:-1]]],
            "kind": np.full(len(contents), kind),
            "n_fields": np.full(len(contents), len(records)),
            "content": pa.array(contents, pa.binary()),
        }
    )
