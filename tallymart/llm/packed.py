"""Helpers for storing document blocks as wide rows with varint-encoded word codes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymart.llm.arrays import sizes_to_offsets
from tallymart.runtime import Workspace

# Rows are megabytes in size, so row groups must be flushed after only a few rows.
WIDE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
# Encode and decode values in chunks of this size so that intermediate arrays fit in the CPU cache.
_CHUNK_SIZE = 2**14


def materialize_by_part(workspace: Workspace, df: DataFrame) -> DataFrame:
    """Materialize rows just grouped by ``part``, bucketed so that later joins and cogroups need not shuffle them."""
    return workspace.store(df, bucket_by="part", options=WIDE_ROW_WRITE_OPTIONS)


def row_to_dict(rows: pa.Table | pa.RecordBatch, index: int = 0) -> dict:
    """Return one row as a dict. Lists remain Arrow arrays to avoid creating a Python object per element."""
    cells = {name: rows[name][index] for name in rows.schema.names}
    return {
        name: cell.values if isinstance(cell, pa.ListScalar) else cell.as_py()
        for name, cell in cells.items()
    }


def matrix(*columns: np.ndarray) -> np.ndarray:
    """Stack vectors and matrices of non-negative integers column-wise into a uint64 matrix."""
    return np.column_stack([column.astype(np.uint64, copy=False) for column in columns])


def encode_varints(rows: np.ndarray) -> bytes:
    """Encode ``rows`` as LEB128 varints: seven data bits and one continuation bit per byte."""
    flat_values, chunks = rows.ravel(), []
    for start in range(0, len(flat_values), _CHUNK_SIZE):
        values = flat_values[start : start + _CHUNK_SIZE]
        sizes = np.ones(len(values), np.uint8)
        for bits in range(7, int(values.max()).bit_length(), 7):
            sizes += values >= 1 << bits
        offsets = sizes_to_offsets(sizes)
        encoded = np.empty(offsets[-1], np.uint8)
        positions = offsets[:-1]
        while len(positions):
            has_more = values >= 128
            encoded[positions] = values.astype(np.uint8) | has_more.view(np.uint8) * 128
            continuation_idx = np.flatnonzero(has_more)
            values = values[continuation_idx] >> 7
            positions = positions[continuation_idx] + 1
        chunks.append(encoded)
    return b"".join(chunks)


def decode_varints(data: bytes, width: int) -> np.ndarray:
    encoded = np.frombuffer(data, np.uint8)
    ends = np.flatnonzero(encoded < 128)
    values = encoded[ends].astype(np.uint64)
    for start in range(0, len(ends), _CHUNK_SIZE):
        positions = ends[start : start + _CHUNK_SIZE] - 1
        chunk = values[start : start + _CHUNK_SIZE]
        pending = np.arange(len(positions))
        # Index -1 wraps around to the last byte, which always ends a varint, so the first value needs no special case.
        while len(
            continuation_idx := np.flatnonzero(
                (prev_bytes := encoded[positions]) >= 128
            )
        ):
            positions = positions[continuation_idx] - 1
            pending = pending[continuation_idx]
            chunk[pending] = chunk[pending] << 7 | prev_bytes[continuation_idx] & 127
    return values.reshape(-1, width)
