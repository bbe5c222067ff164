"""WARC archives of web captures, written and read in parallel.

Every record is a gzip member of its own, so a reader can start at any record
and a damaged one does not spoil those behind it.  Captures are ``response``
records.  A capture whose payload another record holds already is a ``revisit``:
it names that record and repeats only the HTTP header.

Each task writes archives of its own and reads whole archives in sequence, with
at most one record and a few blocks in memory.  Archives lie in a folder that
all of the cluster can reach.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsieve.llm.stored import small, stored

CHUNK = 256 << 10
END = b"\r\n\r\n"
GZIP_START = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: A task begins a new archive when its last one has this many bytes.
ARCHIVE_BYTES = 256 << 20
#: Payloads are handed on when a batch of records has this many bytes of them.
BATCH_BYTES = 4 << 20
BATCH_RECORDS = 1000

RECORDS = pa.schema(
    [
        ("archive", pa.string()),
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("target_uri", pa.string()),
        ("refers_to", pa.string()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
        ("problem", pa.string()),
    ]
)
RECORD_COLUMNS = (
    "archive string, record_type string, record_id string, target_uri string, refers_to string,"
    " payload_digest string, payload_bytes long, payload binary, problem string"
)


def member(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """One compressed record; fields without a value are left out."""
    fields = [*fields, ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"), ("Content-Length", str(len(block)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n") + packer.compress(block + END) + packer.flush()


def capture(row: dict, date: str) -> bytes:
    """A ``response``, or a ``revisit`` where the row refers to another record."""
    other = row["refers_to"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    uri = row["target_uri"]
    fields = [
        ("WARC-Type", "response" if other is None else "revisit"),
        ("WARC-Record-ID", f"<{row['record_id']}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", uri and quote(uri, safe="!\"#$%&'()*+,/:;<=>?@[\\]^_`{|}~-.")),
        ("WARC-Refers-To", other and f"<{other}>"),
        ("WARC-Profile", other and REVISIT_PROFILE),
        ("WARC-Payload-Digest", f"sha256:{row['payload_digest']}"),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    return member(fields, http.encode() + (row["payload"] or b""))


def write_archives(captures: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write the captures to archives in ``folder``; returns their ``path`` and
    number of ``records``.

    ``captures`` has ``record_id, target_uri, refers_to, payload_digest,
    payload_bytes, payload``.  A task that runs again writes archives with new
    names, and only those of the run that counted are returned.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    columns = ["record_id", "target_uri", "refers_to", "payload_digest", "payload_bytes", "payload"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, path, count, done = None, "", 0, []
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None:
                    name = f"captures-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
                    path, count = f"{folder}/{name}", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                    info = [("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<{uuid.uuid4().urn}>"), ("WARC-Date", date), ("WARC-Filename", name)]
                    out.write(member([*info, ("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.1\r\n"))
                out.write(capture(batch.slice(i, 1).to_pylist()[0], date))
                count += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    done.append((path, count))
                    out = None
        if out is not None:
            out.close()
            done.append((path, count))
        yield pa.RecordBatch.from_pylist([{"path": path, "records": count} for path, count in done], pa.schema([("path", pa.string()), ("records", pa.int64())]))

    listing = f"{folder}/archives"
    captures.select(columns).mapInArrow(write, "path string, records long").write.parquet(listing)
    return captures.sparkSession.read.schema("path string, records long").parquet(listing)


class Members:
    """The members of a gzip file, inflated a chunk at a time."""

    def __init__(self, file: fs.NativeFile) -> None:
        self.file, self.input, self.data = file, b"", b""

    def start(self) -> bool:
        """Go on to the next member; false at the end of the file."""
        self.input = self.input or self.file.read(CHUNK)
        self.inflater, self.data = zlib.decompressobj(31), b""
        return bool(self.input)

    def fill(self) -> bool:
        """Inflate some more of this member; false at its end."""
        if self.inflater.eof:
            return False
        self.input = self.input or self.file.read(CHUNK)
        more = self.inflater.decompress(self.input, CHUNK)
        if not (self.input or more or self.inflater.eof):
            raise EOFError("the archive ends within a record")
        self.data += more
        self.input = self.inflater.unconsumed_tail or self.inflater.unused_data
        return True

    def until(self, mark: bytes) -> bytes:
        """All before the next ``mark``, which is passed over."""
        while mark not in self.data:
            if not self.fill():
                raise ValueError("a record has no end of its header")
        found, self.data = self.data.split(mark, 1)
        return found

    def take(self, length: int) -> Iterator[bytes]:
        """The next ``length`` bytes in pieces."""
        while length:
            if not self.data and not self.fill():
                raise ValueError("a record is shorter than its Content-Length")
            piece, self.data = self.data[:length], self.data[length:]
            length -= len(piece)
            yield piece

    def finish(self) -> bytes:
        """What is left of this member, up to a few bytes."""
        while len(self.data) <= len(END) and self.fill():
            pass
        return self.data

    def skip_damage(self) -> None:
        """Go on behind the broken part, where another member may begin."""
        self.input = self.input[1:]
        while GZIP_START not in self.input:
            more = self.file.read(CHUNK)
            if not more:
                self.input = b""
                return
            self.input = self.input[-2:] + more
        self.input = self.input[self.input.index(GZIP_START) :]


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def read_record(members: Members, payloads: bool) -> dict:
    """The record of the current member, with both digests checked."""
    fields = _fields(members.until(END))
    http = fields.get("content-type", "").startswith("application/http")
    whole, content = hashlib.sha256(), hashlib.sha256()
    head, size, kept = b"", 0, []
    for piece in members.take(int(fields["content-length"])):
        whole.update(piece)
        if http:
            head, mark, piece = (head + piece).partition(END)
            http = not mark
        content.update(piece)
        size += len(piece)
        if payloads:
            kept.append(piece)
    if members.finish() != END:
        raise ValueError("a record is longer than its Content-Length")
    wanted = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    revisit = fields.get("warc-type") == "revisit"
    problem = None
    if fields.get("warc-block-digest", f"sha256:{whole.hexdigest()}") != f"sha256:{whole.hexdigest()}":
        problem = "the block does not match its digest"
    elif wanted and not revisit and wanted != content.hexdigest():
        problem = "the payload does not match its digest"
    name = lambda field: fields[field].strip("<>") if field in fields else None
    return {
        "record_type": fields.get("warc-type"),
        "record_id": name("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": name("warc-refers-to"),
        "payload_digest": wanted if revisit else content.hexdigest(),
        "payload_bytes": int(_fields(head).get("content-length", 0)) if revisit else size,
        "payload": b"".join(kept) if payloads and not revisit else None,
        "problem": problem,
    }


def read_archive(file: fs.NativeFile, payloads: bool) -> Iterator[dict]:
    """All records in order.  One that cannot be read is a row with only its
    ``problem``, and reading goes on with the next member that begins."""
    members = Members(file)
    while members.start():
        try:
            yield read_record(members, payloads)
        except (zlib.error, EOFError) as broken:
            yield {"problem": str(broken)}
            members.skip_damage()
        except (ValueError, KeyError) as broken:
            yield {"problem": f"not a WARC record: {broken}"}
            try:
                while members.fill():
                    members.data = b""
            except (zlib.error, EOFError):
                members.skip_damage()


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records (:data:`RECORD_COLUMNS`) of all archives in column ``path``.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, also
    for revisits, whose ``payload`` is null.  Without ``payloads`` it is null
    everywhere.  Records in good order have no ``problem``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            rows, size = [], 0
            with store.open_input_stream(name, compression=None) as file:
                for record in read_archive(file, payloads):
                    rows.append({"archive": path, **record})
                    size += len(record.get("payload") or b"")
                    if len(rows) >= BATCH_RECORDS or size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORDS)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, RECORDS)

    paths = archives.select("path").na.drop()
    return paths.repartition(max(1, paths.count())).mapInArrow(read, RECORD_COLUMNS)


def page_captures(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """``pages (page_id, url, html)`` as rows for :func:`write_archives`.

    Of pages with equal payloads of at least ``least_bytes``, those with the
    smallest ``page_id`` hold it and the others refer to it; a page without an
    id always refers, if there is one with an id.  A null html is an empty
    payload.  A record's id is ``urn:page:`` and the page's.
    """
    name = lambda page: F.concat(F.lit("urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")))
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", F.col("url").alias("target_uri"), html.alias("payload"))
    rows = rows.withColumns({"payload_digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("long")})
    shared = rows.filter(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
    first = stored(shared.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1 AND first IS NOT NULL").drop("n"))
    refers = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    return rows.join(small(first), "payload_digest", "left").select(
        name("page_id").alias("record_id"),
        "target_uri",
        F.when(refers, name("first")).alias("refers_to"),
        "payload_digest",
        "payload_bytes",
        F.when(~refers, F.col("payload")).alias("payload"),
    )
