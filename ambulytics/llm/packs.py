"""Pack many small records into one compressed row per shard to reduce shuffle size.

Records are stored as a uint64 matrix with one row per field. Using one Spark row per record would take
several times as much disk space.
"""

import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from ambulytics.llm.arrays import lengths_to_offsets

PACK_SCHEMA = "shard int, records binary"

_HEADER = struct.Struct("<IHH")


def to_records(*fields: np.ndarray) -> np.ndarray:
    """Stack the fields into a record matrix. Floats are bit-cast; recover them with ``view(float)``."""
    int_fields = [
        field.view(np.uint64) if field.dtype.kind == "f" else field for field in fields
    ]
    return np.stack(int_fields, dtype=np.uint64, casting="unsafe")


def hash_to_shard(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Map each hash to a shard. Shards are hash ranges, so sorting by hash also sorts by shard."""
    return ((hashes >> 32) * n_shards >> 32).view(np.int64)


def pack(records: np.ndarray, n_words: int = 0) -> bytes:
    """Serialize and compress records whose first ``n_words`` fields are word hashes.

    Word hashes repeat, so they compress best as whole values. Counts and sorted hashes compress best
    when split into byte planes.
    """
    numeric_fields = np.ascontiguousarray(records[n_words:])
    byte_widths = bytes(
        (int(field.max(initial=0)).bit_length() + 7) // 8 for field in numeric_fields
    )
    byte_planes = [
        field.view(np.uint8)[i::8]
        for field, width in zip(numeric_fields, byte_widths)
        for i in range(width)
    ]
    payload = b"".join(part.tobytes() for part in [records[:n_words], *byte_planes])
    header = _HEADER.pack(records.shape[1], n_words, len(byte_widths))
    return header + byte_widths + pa.compress(payload, "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    """Decompress and deserialize the output of ``pack``."""
    n_records, n_words, n_numeric_fields = _HEADER.unpack_from(packed)
    payload_start = _HEADER.size + n_numeric_fields
    byte_widths = packed[_HEADER.size : payload_start]
    payload = pa.decompress(
        packed[payload_start:],
        n_records * (8 * n_words + sum(byte_widths)),
        "zstd",
        asbytes=True,
    )
    records = np.zeros((n_words + n_numeric_fields, n_records), np.uint64)
    records[:n_words] = np.frombuffer(payload, np.uint64, n_words * n_records).reshape(
        n_words, n_records
    )
    byte_planes = iter(
        np.frombuffer(payload, np.uint8)[8 * n_words * n_records :].reshape(
            sum(byte_widths), n_records
        )
    )
    for field, width in zip(records[n_words:], byte_widths):
        for i in range(width):
            field.view(np.uint8)[i::8] = next(byte_planes)
    return records


def unpack_all(table: pa.Table) -> np.ndarray:
    """Unpack and concatenate the records from a table of one or more rows."""
    return np.hstack([unpack(packed.as_py()) for packed in table["records"]])


def pack_rows(shards: Iterable[int], packs: Iterable[bytes], **labels: int) -> pa.Table:
    """Build a table with one row per pack, appending a constant long column for each label."""
    columns = {
        "shard": pa.array(shards, pa.int32()),
        "records": pa.array(packs, pa.binary()),
    }
    n_rows = len(columns["shard"])
    return pa.table(
        columns
        | {name: np.full(n_rows, label, np.int64) for name, label in labels.items()}
    )


def partition_records(
    records: np.ndarray, shards: np.ndarray, n_words: int = 0, **labels: int
) -> pa.Table:
    """Pack the records into one row per non-empty shard, preserving their order within each shard."""
    shard_sizes = np.bincount(shards)
    order = np.argsort(
        shards.astype(np.min_scalar_type(len(shard_sizes))), kind="stable"
    )
    offsets = lengths_to_offsets(shard_sizes)
    nonempty_shards = np.flatnonzero(shard_sizes)
    packs = [
        pack(records.take(order[offsets[shard] : offsets[shard + 1]], axis=1), n_words)
        for shard in nonempty_shards
    ]
    return pack_rows(nonempty_shards, packs, **labels)
