"""WARC framing for the archive scan, run inside Spark tasks.

This module holds only the per-archive byte work that no built-in Spark
expression can do: undoing gzip (one member per record, one member for the
file, or none) and cutting records by their declared ``Content-Length``.
It is pickled by value, so executors need no copy of the package.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
import pyarrow.fs as pafs

GZIP_MAGIC = b"\x1f\x8b"
INPUT_PIECE = 1 << 20
RECORDS_PER_BATCH, BYTES_PER_BATCH = 512, 1 << 25


def _next_member(content: bytes, start: int, stop: int | None = None) -> int | None:
    """Where the next gzip member from ``start`` to before ``stop`` that opens with a WARC record begins."""
    at = content.find(GZIP_MAGIC, start)
    while 0 <= at < (len(content) if stop is None else stop):
        try:
            if zlib.decompressobj(31).decompress(content[at : at + 4096], 64).lstrip(b"\r\n").startswith(b"WARC/"):
                return at
        except zlib.error:
            pass
        at = content.find(GZIP_MAGIC, at + 1)
    return None


def _salvaged(inflater, piece: bytes) -> bytes:
    """What a damaged piece gives before the damage, fed byte by byte."""
    out = bytearray()
    try:
        for at in range(len(piece)):
            out += inflater.decompress(piece[at : at + 1])
    except zlib.error:
        pass
    return bytes(out)


class FileBytes:
    """A file read on demand through the slices and searches that framing makes of ``bytes``."""

    def __init__(self, file, size: int):
        self._file = file
        self._size = size
        self._at, self._piece = 0, b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, part: slice) -> bytes:
        start, end = part.start or 0, min(self._size, self._size if part.stop is None else part.stop)
        if start < self._at or end > self._at + len(self._piece):
            self._file.seek(start)
            self._at, self._piece = start, self._file.read(max(end - start, INPUT_PIECE))
        return self._piece[start - self._at : end - self._at]

    def find(self, token: bytes, start: int) -> int:
        while start < self._size:
            found = self[start : start + INPUT_PIECE].find(token)
            if found >= 0:
                return start + found
            start += INPUT_PIECE - len(token) + 1
        return -1


def decompressed_pieces(content: bytes, pos: int, state: dict, stop: int | None = None):
    """Yield the decompressed bytes of ``content`` from ``pos`` on, up to the first damage.

    Members from ``stop`` on are left out, but for those that go on with a record.

    Gzip input may hold any number of members; plain input is passed through.
    At a member that is cut short, cannot be decompressed or fails its
    checksum, or at stray bytes between members, ``state["damaged"]`` becomes
    true and ``state["next"]`` is where the next readable member starts, or
    None. ``state["partial"]`` says whether the damaged member gave any bytes.
    """
    if content[:2] != GZIP_MAGIC:
        for at in range(0, len(content), INPUT_PIECE):
            yield content[at : at + INPUT_PIECE]
        return
    while pos < len(content):
        if stop is not None and pos >= stop and _next_member(content, pos, pos + 1) == pos:
            return
        member, given = pos, False
        if content[pos : pos + 2] != GZIP_MAGIC:
            state["next"] = _next_member(content, pos + 1)
            state["damaged"] = bool(content[pos : state["next"]].strip(b"\0\r\n"))
            return
        inflater = zlib.decompressobj(31)
        while not inflater.eof:
            piece = content[pos : pos + INPUT_PIECE]
            before = inflater.copy()
            try:
                out = inflater.decompress(piece) if piece else None
            except zlib.error:
                out = _salvaged(before, piece)
                piece = b""
            if out:
                given = True
                yield out
            if not piece:
                state.update(damaged=True, partial=given, next=_next_member(content, member + 1))
                return
            pos += len(piece) - len(inflater.unused_data)


class _Buffer:
    """Bytes read so far from a stream of pieces, consumed from the front."""

    def __init__(self, pieces):
        self._pieces = iter(pieces)
        self._data = bytearray()
        self._start = 0
        self.exhausted = False

    def _more(self) -> bool:
        if self.exhausted:
            return False
        for piece in self._pieces:
            if self._start > (1 << 22) and self._start * 2 > len(self._data):
                del self._data[: self._start]
                self._start = 0
            self._data += piece
            return True
        self.exhausted = True
        return False

    def find(self, token: bytes, offset: int = 0) -> int:
        """Offset of ``token`` from the front, reading on; -1 at the end."""
        searched = self._start + offset
        while True:
            at = self._data.find(token, searched)
            if at >= 0:
                return at - self._start
            searched = max(self._start, len(self._data) - len(token) + 1)
            if not self._more():
                return -1

    def available(self, n: int) -> int:
        while len(self._data) - self._start < n and self._more():
            pass
        return min(n, len(self._data) - self._start)

    def peek(self, n: int) -> bytes:
        self.available(n)
        return bytes(self._data[self._start : self._start + n])

    def take(self, n: int) -> bytes:
        n = self.available(n)
        out = bytes(self._data[self._start : self._start + n])
        self._start += n
        return out

    def skip_line_ends(self) -> None:
        while self.available(1) and self._data[self._start] in (0x0A, 0x0D):
            self._start += 1

    def at_end(self) -> bool:
        return self.available(1) == 0


def _header_end(buf: _Buffer) -> tuple[int, int]:
    """Length of a header block through its last line end, and of the blank line.

    Scans line ends one at a time, so CRLF and LF framing are both found
    without reading past the header block.
    """
    searched = 0
    while True:
        nl = buf.find(b"\n", searched)
        if nl < 0:
            return -1, 0
        following = buf.peek(nl + 3)[nl + 1 :]
        if following[:1] == b"\n":
            return nl + 1, 1
        if following[:2] == b"\r\n":
            return nl + 1, 2
        searched = nl + 1


def _parse_headers(text: str) -> dict:
    headers = {}
    name = None
    for line in text.replace("\r\n", "\n").split("\n")[1:]:
        if line[:1] in (" ", "\t") and name is not None:
            headers[name] = (headers[name] + " " + line.strip()).strip()
            continue
        if ":" not in line:
            continue
        key, value = line.split(":", 1)
        name = key.strip().lower()
        if name:
            headers[name] = value.strip()
    return headers


def _split_http(block: bytes):
    """HTTP head text and body bytes of an ``application/http`` block."""
    crlf = block.find(b"\r\n\r\n")
    lf = block.find(b"\n\n")
    if crlf < 0 and lf < 0:
        return block.decode("latin-1"), b""
    if lf < 0 or (0 <= crlf < lf):
        return block[:crlf].decode("latin-1"), block[crlf + 4 :]
    return block[:lf].decode("latin-1"), block[lf + 2 :]


def _framed(buf: _Buffer, state: dict):
    """Yield ``(headers, http_head, body, error)`` per record up to the next damage."""
    while True:
        buf.skip_line_ends()
        if buf.at_end():
            break
        start = buf.find(b"WARC/")
        if start < 0:
            break
        buf.take(start)
        end, sep = _header_end(buf)
        if end < 0:
            text = buf.take(1 << 62).decode("latin-1")
            yield _parse_headers(text), None, b"", "truncated header"
            return
        headers = _parse_headers(buf.take(end).decode("latin-1"))
        buf.take(sep)
        error = None
        declared = headers.get("content-length", "")
        if declared.isdigit():
            block = buf.take(int(declared))
            if len(block) < int(declared):
                error = "truncated block"
        else:
            error = "missing content-length"
            nxt = buf.find(b"\nWARC/")
            block = buf.take(nxt + 1 if nxt >= 0 else 1 << 62)
        buf.skip_line_ends()
        last = buf.at_end()
        if error is None and last and state["partial"]:
            error = "damaged compression"
        if headers.get("content-type", "").lower().startswith("application/http"):
            http_head, body = _split_http(block)
        else:
            http_head, body = None, block
        yield headers, http_head, body, error
        if last and error is not None:
            return
    if state["damaged"]:
        yield {}, None, b"", "damaged compression"


def frame_records(content: bytes, start: int = 0, stop: int | None = None):
    """Yield ``(record_index, headers, http_head, body, error)`` per record.

    Records are cut by ``Content-Length`` so a body holding ``WARC/1.0``
    stays inside its record. A record cut short, or one whose length is
    missing, is yielded with an error and whatever could be read. Framing
    goes on with the next readable gzip member after any damage; damage
    that left nothing of a record is a row without headers.

    With ``start`` and ``stop``, only records whose gzip member starts between
    them are framed, counted from 0. Ranges that follow each other share a
    file without loss or repeats; one that isn't in several members, or isn't
    compressed, belongs to the first range.
    """
    index, pos = 0, start
    if start:
        pos = _next_member(content, start, stop) if content[:2] == GZIP_MAGIC else None
    while pos is not None and (stop is None or pos < stop):
        state = {"damaged": False, "partial": False, "next": None}
        for record in _framed(_Buffer(decompressed_pieces(content, pos, state, stop)), state):
            yield index, *record
            index += 1
        pos = state["next"]


SCAN_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("record_index", pa.int64()),
        ("warc_headers", pa.map_(pa.string(), pa.string())),
        ("http_head", pa.string()),
        ("body", pa.binary()),
        ("error", pa.string()),
    ]
)


def _batch(rows):
    columns = list(zip(*rows)) if rows else [[] for _ in SCAN_SCHEMA]
    arrays = [
        pa.array(columns[0], pa.string()),
        pa.array(columns[1], pa.int64()),
        pa.array([list(h.items()) for h in columns[2]], pa.map_(pa.string(), pa.string())),
        pa.array(columns[3], pa.string()),
        pa.array(columns[4], pa.binary()),
        pa.array(columns[5], pa.string()),
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=SCAN_SCHEMA)


def scan_batches(batches, failfast: bool = False, record_types=None):
    """``mapInArrow`` body: archive rows (file_name, content) to record rows."""
    for batch in batches:
        names = batch.column("file_name").to_pylist()
        contents = batch.column("content")
        for i, name in enumerate(names):
            content = contents[i].as_py()
            if content is not None:
                yield from _scanned(name, frame_records(content), 0, failfast, record_types)


def _scanned(name: str, records, first: int, failfast: bool, record_types):
    """Record rows in bounded batches, numbered from ``first`` on."""
    wanted = {t.lower() for t in record_types} if record_types else None
    rows, size = [], 0
    for index, headers, head, body, error in records:
        if error is not None and failfast:
            raise ValueError(f"{name}: record {first + index}: {error}")
        unknown = error is not None and "warc-type" not in headers
        if wanted is not None and not unknown and headers.get("warc-type", "").lower() not in wanted:
            continue
        rows.append((name, first + index, headers, head, body, error))
        size += len(body)
        if len(rows) >= RECORDS_PER_BATCH or size >= BYTES_PER_BATCH:
            yield _batch(rows)
            rows, size = [], 0
    if rows:
        yield _batch(rows)


def _ranges(batch):
    """(row, file name, first record, records) of each range of a batch, read from its file."""
    for at, row in enumerate(batch.to_pylist()):
        fs, path = pafs.FileSystem.from_uri(row["path"])
        with fs.open_input_file(path) as file:
            records = frame_records(FileBytes(file, row["length"]), row["start"], row["stop"])
            yield at, row["file_name"], row.get("first", 0), records


def count_ranges(batches):
    """``mapInArrow`` body: ranges of archives to the same rows with their number of ``records``."""
    for batch in batches:
        counts = [sum(1 for _ in records) for _, _, _, records in _ranges(batch)]
        yield batch.append_column("records", pa.array(counts, pa.int64()))


def scan_ranges(batches, failfast: bool = False, record_types=None):
    """``mapInArrow`` body: ranges of archives, with their ``first`` record's number, to record rows."""
    for batch in batches:
        for _, name, first, records in _ranges(batch):
            yield from _scanned(name, records, first, failfast, record_types)
