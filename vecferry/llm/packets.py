"""Batch small records into compressed binary packets to reduce shuffle row count and size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from vecferry.llm.arrays import find_runs

PACKET_SCHEMA = "route int, packet binary"

_HEADER_DTYPE = np.dtype([("dtype", "S3"), ("count", "<u4"), ("stored_bytes", "<u4")])


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize one-dimensional numeric arrays into a compressed packet.

    Each array is split into byte planes: the first byte of every value, then the second, and so
    on. This groups the zero bytes of small values together, which improves compression.
    """
    codec = pa.Codec("zstd", compression_level=1)
    byte_planes = (
        np.ascontiguousarray(a).view(np.uint8).reshape(-1, a.itemsize).T for a in arrays
    )
    payloads = [
        codec.compress(planes.tobytes(), asbytes=True) for planes in byte_planes
    ]
    header = np.array(
        [(a.dtype.str, len(a), len(p)) for a, p in zip(arrays, payloads)], _HEADER_DTYPE
    )
    return b"".join([bytes([len(arrays)]), header.tobytes(), *payloads])


def unpack(packet: bytes) -> list[np.ndarray]:
    """Deserialize the arrays in a packet created by ``pack``."""
    codec = pa.Codec("zstd")
    arrays = []
    offset = 1 + packet[0] * _HEADER_DTYPE.itemsize
    for dtype_code, count, stored_bytes in np.frombuffer(
        packet, _HEADER_DTYPE, packet[0], 1
    ).tolist():
        dtype = np.dtype(dtype_code.decode())
        payload = packet[offset : offset + stored_bytes]
        byte_planes = np.frombuffer(
            codec.decompress(payload, count * dtype.itemsize, asbytes=True), "u1"
        )
        arrays.append(
            np.stack(byte_planes.reshape(dtype.itemsize, count), axis=1)
            .view(dtype)
            .ravel()
        )
        offset += stored_bytes
    return arrays


def group_by_route(routes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct route with the indices where it occurs, in ascending order."""
    downcast_routes = routes.astype(np.min_scalar_type(routes.max(initial=0)))
    order = np.argsort(downcast_routes, kind="stable")
    for start, length in zip(*find_runs(downcast_routes[order])):
        yield int(routes[order[start]]), order[start : start + length]


def to_packet_batch(packets: Iterable[tuple[int, bytes]]) -> pa.RecordBatch:
    """Convert (route, packet) pairs to a record batch matching ``PACKET_SCHEMA``."""
    row_type = pa.struct([("route", pa.int32()), ("packet", pa.binary())])
    return pa.RecordBatch.from_struct_array(pa.array(list(packets), row_type))


def iter_rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """Yield the selected columns as tuples of Python values, converting one row at a time."""
    for batch in batches:
        for row in zip(*(batch[column] for column in columns)):
            yield tuple(value.as_py() for value in row)
