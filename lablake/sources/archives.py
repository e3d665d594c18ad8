"""Delivered files as Spark rows: ZIP members, byte chunks and text lines.

Spark has no ZIP codec. An Arrow function reads each archive's directory and
copies out every member's still-compressed bytes in bounded pieces; pieces are
then grouped by member, so the members of one archive inflate in parallel,
each streamed through its own decompressor. Members are cut into chunks that
end on a line break, each chunk carrying its exact bytes, how many non-blank
lines came before it and the member's header line. Later steps work chunk by
chunk, in parallel, without reopening anything: history stores the chunks
(exact bytes, restorable by concatenation), and line splitting runs on each
chunk independently.

Loose files take the same path as a single-member "archive".
"""

from __future__ import annotations

import io
import itertools
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lablake.sources.members import DAMAGE, STORED, UNREADABLE, chunks_of, data_start, is_plain, kept_members, unpacked
from lablake.sources.shipping import ship_package
from lablake.workspace import parallelism

MEMBER_SCHEMA = (
    "origem_id long, origem_nome string, recebido timestamp, membro string, tamanho long"
)
CHUNK_SCHEMA = (
    "origem_id long, origem_nome string, recebido timestamp, membro string, ordem int, parte int, dados binary, "
    "linhas_antes long, cabecalho string, ultima boolean, manter boolean, intacto boolean, tamanho long, sha256 string"
)
LINE_SCHEMA = (
    "origem_id long, origem_nome string, recebido timestamp, membro string, parte int, "
    "cabecalho string, linha long, texto string"
)

DEFAULT_CHUNK_BYTES = 8 << 20


def _source(df: DataFrame, id_col: str, name_col: str, time_col: str, content_col: str) -> DataFrame:
    return df.select(
        F.col(id_col).cast("long").alias("origem_id"),
        F.col(name_col).alias("origem_nome"),
        F.col(time_col).alias("recebido"),
        F.col(content_col).alias("conteudo"),
    )


def archive_members(
    archives: DataFrame,
    id_col: str = "ID_REMESSA",
    name_col: str = "NM_ARQUIVO",
    time_col: str = "DT_RECEBIMENTO",
    content_col: str = "CONTEUDO",
) -> DataFrame:
    """One row per member of every archive, from the ZIP directory alone (no inflating)."""
    ship_package()

    def list_members(batches):
        import io
        import zipfile

        import pyarrow as pa

        for batch in batches:
            out = {k: [] for k in ("origem_id", "origem_nome", "recebido", "membro", "tamanho")}
            ids = batch.column("origem_id").to_pylist()
            names = batch.column("origem_nome").to_pylist()
            times = batch.column("recebido")
            contents = batch.column("conteudo")
            for i in range(batch.num_rows):
                data = contents[i].as_py()
                with zipfile.ZipFile(io.BytesIO(data)) as zf:
                    for info in zf.infolist():
                        out["origem_id"].append(ids[i])
                        out["origem_nome"].append(names[i])
                        out["recebido"].append(times[i].as_py())
                        out["membro"].append(info.filename)
                        out["tamanho"].append(info.file_size)
            yield pa.RecordBatch.from_pydict(
                out,
                schema=pa.schema(
                    [
                        ("origem_id", pa.int64()),
                        ("origem_nome", pa.string()),
                        ("recebido", times.type),
                        ("membro", pa.string()),
                        ("tamanho", pa.int64()),
                    ]
                ),
            )

    src = _source(archives, id_col, name_col, time_col, content_col)
    return src.mapInArrow(list_members, MEMBER_SCHEMA)


def member_headers(
    sources: DataFrame,
    id_col: str,
    name_col: str = "NM_ARQUIVO",
    time_col: str = "DT_RECEBIMENTO",
    content_col: str = "CONTEUDO",
    zipped: bool = True,
) -> DataFrame:
    """First non-blank line of every file: (origem_id, membro, cabecalho).

    A leading byte-order mark and the line end are dropped; a file of blank
    lines gives ''. Reading stops there, so a large member is hardly inflated.
    """
    ship_package()

    def read_headers(batches):
        import io
        import zipfile

        import pyarrow as pa

        def header(file):
            for number, line in enumerate(file):
                line = line.removeprefix(b"\xef\xbb\xbf") if number == 0 else line
                if line := line.removesuffix(b"\n").removesuffix(b"\r"):
                    return line.decode("utf-8", "replace")
            return ""

        schema = pa.schema([("origem_id", pa.int64()), ("membro", pa.string()), ("cabecalho", pa.string())])
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                origin, name, data = (batch.column(c)[i].as_py() for c in ("origem_id", "origem_nome", "conteudo"))
                if not zipped:
                    rows.append((origin, name, header(io.BytesIO(data))))
                    continue
                with zipfile.ZipFile(io.BytesIO(data)) as archive:
                    for info in archive.infolist():
                        with archive.open(info) as file:
                            rows.append((origin, info.filename, header(file)))
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    src = _source(sources, id_col, name_col, time_col, content_col)
    return src.mapInArrow(read_headers, "origem_id long, membro string, cabecalho string")


def put_archives(archives: DataFrame, folder: str, id_col: str) -> DataFrame:
    """Write every archive of a table to its own file; return (origem_id, origem_nome, recebido, caminho).

    Each file is ``<folder>/<id>.zip``, as names may hold anything. A task that
    runs again writes the same files again. The result is computed once and small: one row per archive.
    """
    ship_package()

    def put(batches):
        import re

        import pyarrow as pa
        from pyarrow import fs

        system, root = fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))
        system.create_dir(root)
        for batch in batches:
            paths = []
            for i in range(batch.num_rows):
                file = f"{batch.column('origem_id')[i].as_py()}.zip"
                with system.open_output_stream(f"{root}/{file}") as out:
                    out.write(batch.column("conteudo")[i].as_buffer() or b"")
                paths.append(f"{folder}/{file}")
            yield batch.drop_columns(["conteudo"]).append_column("caminho", pa.array(paths, pa.string()))

    src = _source(archives, id_col, "NM_ARQUIVO", "DT_RECEBIMENTO", "CONTEUDO")
    return src.mapInArrow(put, "origem_id long, origem_nome string, recebido timestamp, caminho string")


def damaged_archives(
    archives: DataFrame, id_col: str = "ID_REMESSA", name_col: str = "NM_ARQUIVO",
    time_col: str = "DT_RECEBIMENTO", content_col: str = "CONTEUDO",
) -> DataFrame:
    """Archives that can't be extracted in full: (origem_id, origem_nome, motivo, membros).

    'ilegivel' when the list of members can't be read; 'membro_danificado' when
    a member's data can't be inflated or differs in length or CRC-32 from what
    the list records. Members are inflated in bounded steps and thrown away.
    """
    ship_package()

    def is_intact(data, info):
        import io
        import struct
        import zipfile
        import zlib

        try:
            at = info.header_offset
            if data[at : at + 4] != b"PK\x03\x04":
                return False
            name_len, extra_len = struct.unpack("<HH", data[at + 26 : at + 30])
            start = at + 30 + name_len + extra_len
            rest = memoryview(data)[start : start + info.compress_size]
            if len(rest) != info.compress_size:
                return False
            if info.compress_type == 0:
                return info.file_size == len(rest) and zlib.crc32(rest) == info.CRC
            if info.compress_type != 8 or info.flag_bits & 1:
                with zipfile.ZipFile(io.BytesIO(data)) as zf, zf.open(info) as member:
                    while member.read(1 << 20):
                        pass
                return True
            codec, size, crc = zlib.decompressobj(-15), 0, 0
            while not codec.eof:
                block = codec.decompress(rest, 1 << 20)
                rest = codec.unconsumed_tail
                size, crc = size + len(block), zlib.crc32(block, crc)
                if size > info.file_size or (not block and not rest):
                    break
            return codec.eof and size == info.file_size and crc == info.CRC
        except (zlib.error, zipfile.BadZipFile, struct.error, EOFError, NotImplementedError, RuntimeError):
            return False

    def inspect(batches):
        import io
        import struct
        import zipfile

        import pyarrow as pa

        schema = pa.schema([("origem_id", pa.int64()), ("origem_nome", pa.string()), ("motivo", pa.string()),
                            ("membros", pa.list_(pa.string()))])
        for batch in batches:
            for i in range(batch.num_rows):
                data = batch.column("conteudo")[i].as_py()
                try:
                    with zipfile.ZipFile(io.BytesIO(data)) as zf:
                        members = zf.infolist()
                    bad = sorted({m.filename for m in members if not is_intact(data, m)})
                    reason = "membro_danificado" if bad else None
                except (zipfile.BadZipFile, struct.error, EOFError, ValueError, NotImplementedError):
                    bad, reason = [], "ilegivel"
                if reason:
                    row = {"origem_id": batch.column("origem_id")[i].as_py(), "membros": bad,
                           "origem_nome": batch.column("origem_nome")[i].as_py(), "motivo": reason}
                    yield pa.RecordBatch.from_pylist([row], schema=schema)

    source = _source(archives, id_col, name_col, time_col, content_col)
    return source.mapInArrow(inspect, "origem_id long, origem_nome string, motivo string, membros array<string>")


PIECE_SCHEMA = (
    "origem_id long, origem_nome string, recebido timestamp, membro string, ordem int, manter boolean, "
    "metodo int, esperado long, crc long, peca int, dados binary"
)
DEFAULT_PIECE_BYTES = 4 << 20


def member_pieces(
    sources: DataFrame,
    id_col: str,
    name_col: str,
    time_col: str,
    content_col: str,
    zipped: bool,
    piece_bytes: int = DEFAULT_PIECE_BYTES,
) -> DataFrame:
    """The still-compressed bytes of every member, cut into pieces.

    Nothing is inflated here: a member's compressed data is a contiguous range
    of the archive, found from the ZIP directory and local header, and is
    copied out in ``piece_bytes`` slices (method 0 = stored, 8 = deflate).
    Members in other codecs are inflated here and passed on as stored. Loose
    files are one stored member each. Every member gives at least one piece,
    and so does an archive whose directory can't be read. ``manter`` marks the
    members that land (see :func:`lablake.sources.members.kept_members`).
    """
    ship_package()
    size = int(piece_bytes)

    def members(name, data):
        """(name, order, kept, method, size, CRC-32, pieces) of every member."""
        cut = lambda raw: (raw[at : at + size] for at in range(0, max(1, len(raw)), size))
        if not zipped:
            yield name, 0, True, STORED, None, None, cut(memoryview(data))
            return
        try:
            with zipfile.ZipFile(io.BytesIO(data)) as archive:
                infos = archive.infolist()
        except DAMAGE:
            yield None, -1, False, UNREADABLE, None, None, [b""]
            return
        for order, (info, keep) in enumerate(zip(infos, kept_members(infos))):
            method, at = info.compress_type, info.header_offset
            try:
                start = data_start(data[at : at + 30], at)
                raw = cut(memoryview(data)[start : start + info.compress_size])
                if not is_plain(info):
                    method, raw = STORED, itertools.chain([b""], unpacked(io.BytesIO(data), info, size))
            except DAMAGE:
                method, raw = UNREADABLE, [b""]
            yield info.filename, order, keep, method, info.file_size, info.CRC, raw

    def pieces(batches):
        for batch in batches:
            schema = pa.schema(
                [("origem_id", pa.int64()), ("origem_nome", pa.string()), ("recebido", batch.column("recebido").type),
                 ("membro", pa.string()), ("ordem", pa.int32()), ("manter", pa.bool_()), ("metodo", pa.int32()),
                 ("esperado", pa.int64()), ("crc", pa.int64()), ("peca", pa.int32()), ("dados", pa.binary())]
            )
            for i in range(batch.num_rows):
                origin, name, received, data = (batch.column(c)[i].as_py() for c in ("origem_id", "origem_nome", "recebido", "conteudo"))
                for member, order, keep, method, length, crc, raw in members(name, data or b""):
                    own = {"origem_id": origin, "origem_nome": name, "recebido": received, "membro": member, "ordem": order,
                           "manter": keep, "metodo": method, "esperado": length, "crc": crc}
                    number = 0
                    try:
                        for number, piece in enumerate(raw):
                            yield pa.RecordBatch.from_pylist([own | {"peca": number, "dados": bytes(piece)}], schema=schema)
                    except DAMAGE:  # another codec's data; a missing end shows in the length
                        continue

    src = _source(sources, id_col, name_col, time_col, content_col)
    return src.mapInArrow(pieces, PIECE_SCHEMA)


def inflate_chunks(pieces: DataFrame, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Inflate each member's pieces in order and cut the bytes into chunks.

    Pieces are hash-partitioned by member and sorted, so different members of
    one archive inflate in different tasks. Each chunk ends on a line break
    (or at the member's end), so no line and no UTF-8 sequence spans two
    chunks; an empty member still gives one empty chunk. ``tamanho``, ``sha256``
    and ``intacto`` (length and CRC-32 as recorded) are set on the last chunk.
    """
    ship_package()
    limit = int(chunk_bytes)
    ordered = pieces.repartition(parallelism(pieces.sparkSession), "origem_id", "ordem").sortWithinPartitions(
        "origem_id", "ordem", "peca"
    )

    def inflate(batches):
        schema = None

        def rows():
            nonlocal schema
            for batch in batches:
                schema = schema or chunk_schema(batch.column("recebido").type)
                for i in range(batch.num_rows):
                    yield batch, i

        value = lambda row, column: row[0].column(column)[row[1]].as_py()
        for (origin, order), own in itertools.groupby(rows(), key=lambda row: (value(row, "origem_id"), value(row, "ordem"))):
            first = next(own)
            meta = {c: value(first, c) for c in ("origem_nome", "recebido", "membro")} | {"origem_id": origin, "ordem": order}
            packed = (value(row, "dados") for row in itertools.chain([first], own))
            how = [value(first, c) for c in ("metodo", "esperado", "crc", "manter")]
            for chunk in chunks_of(packed, *how, limit):
                yield pa.RecordBatch.from_pylist([meta | chunk], schema=schema)

    return ordered.mapInArrow(inflate, CHUNK_SCHEMA)


def chunk_schema(time_type: pa.DataType) -> pa.Schema:
    """The Arrow form of ``CHUNK_SCHEMA``."""
    return pa.schema(
        [("origem_id", pa.int64()), ("origem_nome", pa.string()), ("recebido", time_type), ("membro", pa.string()),
         ("ordem", pa.int32()), ("parte", pa.int32()), ("dados", pa.binary()), ("linhas_antes", pa.int64()),
         ("cabecalho", pa.string()), ("ultima", pa.bool_()), ("manter", pa.bool_()), ("intacto", pa.bool_()),
         ("tamanho", pa.int64()), ("sha256", pa.string())]
    )


def checked_chunks(
    sources: DataFrame,
    id_col: str,
    name_col: str,
    time_col: str,
    content_col: str,
    zipped: bool,
    chunk_bytes: int = DEFAULT_CHUNK_BYTES,
    piece_bytes: int = DEFAULT_PIECE_BYTES,
) -> DataFrame:
    """Chunks of every member (every file, for loose files), each inflated once and checked.

    One task per archive copies out each member's compressed bytes; members
    then inflate in parallel, each in its own task, into newline-aligned
    chunks (see :func:`inflate_chunks`). Members that don't land give one row
    without bytes, which tells whether they are intact.
    """
    pieces = member_pieces(sources, id_col, name_col, time_col, content_col, zipped, piece_bytes)
    return inflate_chunks(pieces, chunk_bytes)


def member_chunks(*args, **kwargs) -> DataFrame:
    """The chunks of members that land; takes what :func:`checked_chunks` does."""
    return checked_chunks(*args, **kwargs).where("manter")


def chunk_lines(chunks: DataFrame) -> DataFrame:
    """Non-blank data lines of every chunk, numbered 1.. within their member.

    The header (the member's first non-blank line) is left out. Bytes are read
    as UTF-8 with U+FFFD for invalid sequences; a leading byte-order mark is
    dropped; lines end in LF or CR LF. The chunk's origin columns and header
    ride along with every line, so parsing needs no join back to the chunks.
    """
    ship_package()

    def lines(batches):
        import pyarrow as pa

        for batch in batches:
            parts = batch.column("parte").to_pylist()
            befores = batch.column("linhas_antes").to_pylist()
            datas = batch.column("dados")
            keep_cols = ["origem_id", "origem_nome", "recebido", "membro", "parte", "cabecalho"]
            for i in range(batch.num_rows):
                data = datas[i].as_py() or b""
                if parts[i] == 0 and data.startswith(b"\xef\xbb\xbf"):
                    data = data[3:]
                text = data.decode("utf-8", "replace")
                out_line, out_text = [], []
                g = befores[i]
                for piece in text.split("\n"):
                    if piece.endswith("\r"):
                        piece = piece[:-1]
                    if piece == "":
                        continue
                    if g > 0:
                        out_line.append(g)
                        out_text.append(piece)
                    g += 1
                n = len(out_line)
                if n:
                    row = batch.slice(i, 1)
                    arrays = [pa.repeat(row.column(c)[0], n) for c in keep_cols]
                    arrays += [pa.array(out_line, pa.int64()), pa.array(out_text, pa.string())]
                    yield pa.RecordBatch.from_arrays(arrays, names=keep_cols + ["linha", "texto"])

    return chunks.select(
        "origem_id", "origem_nome", "recebido", "membro", "parte", "cabecalho", "dados", "linhas_antes"
    ).mapInArrow(lines, LINE_SCHEMA)

