"""Compress blocks of token ids as separate byte planes or bit planes.

A plane holds one byte, or one bit, of every id in the block. High-order planes have much lower
entropy than low-order ones, which zstandard can only exploit if they are compressed separately.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import zstandard

from starloom.llm.document_encoder import ID_TYPE

BIT_PLANES, BYTE_PLANES = 1, 8


def compress_block(ids: np.ndarray, plane_bits: int, level: int) -> list[bytes]:
    """Return one zstandard frame per plane, lowest first, omitting planes above the largest id."""
    planes = ids.astype(ID_TYPE).view(np.uint8).reshape(len(ids), ID_TYPE.itemsize).T
    if plane_bits == BIT_PLANES:
        planes = np.packbits(np.unpackbits(planes, axis=0, bitorder="little"), axis=1)
    n_planes = -(-int(ids.max(initial=0)).bit_length() // plane_bits)
    compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
    return [
        compressor.compress(np.ascontiguousarray(plane)) for plane in planes[:n_planes]
    ]


def decompress_block(
    frames: Sequence[bytes], plane_bits: int, count: int
) -> np.ndarray:
    """Decompress a block of ``count`` token ids. A corrupt frame fails its checksum and raises."""
    planes = np.zeros(
        (8 * ID_TYPE.itemsize // plane_bits, -(-count * plane_bits // 8)), np.uint8
    )
    for plane, frame in zip(planes, frames):
        plane[:] = np.frombuffer(zstandard.decompress(frame), np.uint8)
    if plane_bits == BIT_PLANES:
        planes = np.packbits(
            np.unpackbits(planes, axis=1, count=count), axis=0, bitorder="little"
        )
    return np.stack(list(planes), axis=1).view(ID_TYPE).ravel()
