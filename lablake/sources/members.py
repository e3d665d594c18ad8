"""One delivered file's bytes: inflated once, in bounded steps, checked, and cut at line ends.

Both ways of reading archives share this code: from a table that holds them, and
from their paths. It runs inside tasks and handles one member at a time.
"""

from __future__ import annotations

import hashlib
import io
import itertools
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator

STORED, DEFLATED = 0, 8
#: A member whose data can't be found; it counts as damaged.
UNREADABLE = -1
#: At most so many bytes are inflated at a time, however well they were packed.
STEP_BYTES = 1 << 20

BOM = b"\xef\xbb\xbf"
#: What can go wrong while an archive or a member is read.
DAMAGE = (zlib.error, zipfile.BadZipFile, struct.error, EOFError, ValueError, NotImplementedError, RuntimeError)


def kept_members(members: list[zipfile.ZipInfo]) -> list[bool]:
    """Which members land: those outside folders, and of a name that comes more than once only the last."""
    last = {m.filename: i for i, m in enumerate(members)}
    return ["/" not in m.filename and last[m.filename] == i for i, m in enumerate(members)]


def data_start(header: bytes, at: int) -> int:
    """Where a member's data begins, from the 30 bytes of its local header at ``at``."""
    if header[:4] != b"PK\x03\x04":
        raise zipfile.BadZipFile("no local header")
    name, extra = struct.unpack("<HH", header[26:30])
    return at + 30 + name + extra


def is_plain(info: zipfile.ZipInfo) -> bool:
    """Whether the member's packed bytes can be read without the archive around them."""
    return info.compress_type in (STORED, DEFLATED) and not info.flag_bits & 1


def unpacked(archive: io.IOBase, info: zipfile.ZipInfo, size: int) -> Iterator[bytes]:
    """A member in another codec, inflated by the standard library in blocks of ``size``."""
    with zipfile.ZipFile(archive) as whole, whole.open(info) as member:
        try:
            while block := member.read(size):
                yield block
        except (OSError, lzma.LZMAError) as error:  # how these codecs report bad data
            raise zipfile.BadZipFile(str(error)) from error


def _inflated(pieces: Iterable[bytes], method: int) -> Iterator[bytes]:
    if method == UNREADABLE:
        raise EOFError("no data")
    if method == STORED:
        yield from pieces
        return
    codec = zlib.decompressobj(-15)
    for piece in pieces:
        while piece:
            yield codec.decompress(piece, STEP_BYTES)
            piece = codec.unconsumed_tail
    yield codec.flush()
    if not codec.eof:
        raise EOFError("the data ends too early")


def _checked(blocks: Iterable[bytes], size: int | None, crc: int | None) -> Iterator[bytes]:
    """Pass blocks on; raise if their length or CRC-32 isn't the recorded one. None isn't checked."""
    total, found = 0, 0
    for block in blocks:
        total, found = total + len(block), zlib.crc32(block, found)
        if size is not None and total > size:
            raise ValueError("longer than recorded")
        yield block
    if size not in (None, total) or crc not in (None, found):
        raise ValueError("length or checksum differs from the recorded one")


def _at_line_ends(blocks: Iterable[bytes], limit: int) -> Iterator[bytes]:
    """Chunks of about ``limit`` bytes, each ending on a line break but for the last one."""
    waiting, searched = bytearray(), 0
    for block in blocks:
        waiting += block
        while len(waiting) >= limit:
            cut = waiting.rfind(b"\n", 0, limit) if searched < limit else -1
            if cut < 0:
                cut = waiting.find(b"\n", max(limit, searched))
            if cut < 0:
                searched = len(waiting)
                break
            yield bytes(waiting[: cut + 1])
            del waiting[: cut + 1]
            searched = 0
    yield bytes(waiting)


def filled_lines(chunk: bytes, first: bool) -> tuple[int, bytes | None]:
    """How many lines aren't blank, and the first of them."""
    lines = chunk.removeprefix(BOM if first else b"").split(b"\n")
    filled = (line for line in lines if line not in (b"", b"\r"))
    header = next(filled, None)
    return (0, None) if header is None else (1 + sum(1 for _ in filled), header.removesuffix(b"\r"))


def chunks_of(
    pieces: Iterable[bytes], method: int, size: int | None, crc: int | None, keep: bool, limit: int
) -> Iterator[dict]:
    """The member's chunks with what later steps need; the last one tells whether it is intact.

    A member that isn't to be kept is inflated and checked too, but gives no
    bytes. A damaged one ends with an empty chunk where the damage shows.
    """
    digest, total, part, before, header = hashlib.sha256(), 0, 0, 0, None
    blocks = _checked(_inflated(pieces, method), size, crc)
    end = {"ultima": True, "manter": keep, "tamanho": None, "sha256": None, "dados": None}
    try:
        if not keep:
            for _ in blocks:
                pass
            yield end | {"parte": 0, "linhas_antes": 0, "cabecalho": None, "intacto": True}
            return
        waiting = None
        for chunk in itertools.chain(_at_line_ends(blocks, limit), [None]):
            if waiting is not None:
                digest.update(waiting)
                total += len(waiting)
                count, found = filled_lines(waiting, part == 0)
                if header is None and found is not None:
                    header = found.decode("utf-8", "replace")
                last = chunk is None
                yield {
                    "parte": part, "dados": waiting, "linhas_antes": before, "cabecalho": header, "ultima": last,
                    "manter": True, "intacto": True, "tamanho": total if last else None, "sha256": digest.hexdigest() if last else None,
                }
                part, before = part + 1, before + count
            waiting = chunk
    except DAMAGE:
        yield end | {"parte": part, "linhas_antes": before, "cabecalho": header, "intacto": False}
