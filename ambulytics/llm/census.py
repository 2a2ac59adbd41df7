"""Identify the hashed keys that occur exactly once in a large corpus.

Deduplication uses this as a prefilter that costs a few bytes per key and rules out the bulk of text
that cannot match anything. Keys are shuffled as packed records, one row per text chunk and shard.
A record stores 31 bits of its key in addition to those that selected the shard. Hash collisions can
only make a key appear shared, so a key reported as unique is guaranteed to be unique.
"""

import numpy as np
import pandas as pd
import pyarrow as pa

from ambulytics.llm.arrays import binary_array, mix64, to_utf8_buffers

PACK_SCHEMA = "shard int, records binary"

_KNOWN_SHARED = np.uint32(1)


def record_dtype(**payload: type) -> np.dtype:
    """Return a structured dtype with a ``key`` and the payload fields that identify its source."""
    return np.dtype([("key", np.uint32), *payload.items()])


def pack(
    keys: np.ndarray, dtype: np.dtype, n_shards: int, **fields: np.ndarray
) -> pa.RecordBatch:
    """Build one record per key and hash-partition the records into shards.

    A key that repeats within this chunk is already known to be shared. Its first record flags this
    to the key's shard and the duplicates are spread across all shards, so hot keys cause no skew.
    """
    codes, _ = pd.factorize(keys)
    is_repeated = np.bincount(codes)[codes] > 1
    duplicate_indices = np.flatnonzero(
        np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
    )

    records = np.empty(len(keys), dtype)
    for name, values in fields.items():
        records[name] = values
    records["key"] = keys.astype(np.uint32) & ~_KNOWN_SHARED | is_repeated
    records["key"][duplicate_indices] = _KNOWN_SHARED
    partition_hashes = keys >> 32
    partition_hashes[duplicate_indices] = mix64(duplicate_indices + len(keys)) >> 32
    shard_ids = (partition_hashes.astype(np.uint32) % n_shards).astype(
        np.min_scalar_type(n_shards)
    )

    sort_order = np.argsort(shard_ids, kind="stable")
    shard_ids = shard_ids[sort_order].astype(np.int32)
    shard_starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    packed = binary_array(np.append(shard_starts, len(keys)), records.take(sort_order))
    return pa.record_batch({"shard": shard_ids[shard_starts], "records": packed})


def unpack(shard: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's records and a mask of those whose key may also occur elsewhere."""
    records = to_utf8_buffers(shard["records"].combine_chunks())[1].view(dtype)
    keys = records["key"] | _KNOWN_SHARED
    return records, pd.Series(keys).duplicated(keep=False).to_numpy() | (
        keys == records["key"]
    )
