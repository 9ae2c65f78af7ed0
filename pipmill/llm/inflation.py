"""Decompress streams incrementally, recovering all output that precedes any corruption."""

import bz2
import lzma
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial

# Magic bytes of each compression format, as Latin-1 characters. Raw deflate has none.
MAGIC = re.compile(
    "(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9]1AY)"
    "|(?P<xz>\xfd7zXZ\x00)"
)

# An xz stream declares how much memory it needs; the highest preset uses an eighth of this limit.
XZ_MEMORY_LIMIT = 1 << 29
BLOCK_BYTES = 1 << 12

_STEP_BYTES = 1 << 16
_DECOMPRESSION_ERRORS = (OSError, EOFError, zlib.error, lzma.LZMAError)


def inflated(codec: str, blocks: Iterable[bytes]) -> Iterator[bytes]:
    """Yield decompressed chunks of bounded size until the stream ends or corrupt data is reached.

    Raises ``MemoryError`` if the stream needs more than ``XZ_MEMORY_LIMIT`` bytes of memory.
    """
    make_decompressor = {
        "gzip": partial(zlib.decompressobj, 31),
        "zlib": zlib.decompressobj,
        "deflate": partial(zlib.decompressobj, -15),
        "bzip2": bz2.BZ2Decompressor,
        "xz": partial(lzma.LZMADecompressor, memlimit=XZ_MEMORY_LIMIT),
    }[codec]
    # A failed call discards its output, so a backup decompressor lags one call behind for recovery.
    primary = make_decompressor()
    backup = make_decompressor()
    for data in blocks:
        while not primary.eof:
            try:
                output = primary.decompress(data, _STEP_BYTES)
            except _DECOMPRESSION_ERRORS as error:
                if "Memory usage limit" in str(error):
                    raise MemoryError(
                        f"{codec} stream needs more than {XZ_MEMORY_LIMIT} bytes"
                    ) from error
                yield _recover_partial_output(backup, data)
                return
            backup.decompress(data, _STEP_BYTES)
            data = getattr(primary, "unconsumed_tail", b"")
            if not output and not data:
                break
            yield output
        if primary.eof:
            return


def is_raw_deflate(data: bytes) -> bool:
    """Return whether ``data`` is exactly one deflate stream, or a valid start of a long one."""
    decompressor = zlib.decompressobj(-15)
    try:
        decompressor.decompress(data[:BLOCK_BYTES])
    except zlib.error:
        return False
    return (
        decompressor.eof == (len(data) <= BLOCK_BYTES) and not decompressor.unused_data
    )


def _recover_partial_output(decompressor, data: bytes) -> bytes:
    """Replay a failed call one input and output byte at a time, returning the recovered output."""
    output = bytearray()
    with suppress(*_DECOMPRESSION_ERRORS):
        for offset in range(len(data) + 1):
            pending = data[offset : offset + 1]
            while byte := decompressor.decompress(pending, 1):
                output += byte
                pending = getattr(decompressor, "unconsumed_tail", b"")
    return bytes(output)
