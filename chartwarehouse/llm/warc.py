"""WARC archives written and read in bounded memory.

Payloads travel as a chunked record table: one row for each piece of
``CHUNK`` bytes, with the record's id and the piece's number. Digests are
carried from piece to piece, and archives are written and read as streams,
so no task ever holds a whole payload in Python.

1. Each page gets a record id of its own, whatever its page id, and is stored with it.
2. The pieces of each record pass a running SHA-1 in the task that read it.
3. Records with equal payloads are grouped by digest; the one with the smallest
   page id keeps the payload, the others become ``revisit`` records that refer to it.
4. One shuffle by record id brings each record's header row and pieces together
   in order, and every task streams them into its own ``.warc.gz`` files.

Every attempt of a task writes files of its own, and the returned list names
those of the attempts that counted, so a lost executor does no harm.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from chartwarehouse.llm.tables import stored
from chartwarehouse.session import new_run_dir
from chartwarehouse.sources.filesystems import open_folder

CHUNK = 1 << 20
#: A task begins a new archive file when one has reached this size.
ARCHIVE_BYTES = 1 << 30
#: Bytes gathered before a batch of rows is handed to Spark.
BATCH_BYTES = 8 << 20

_CHUNKS = (
    "record_id string, chunk_no int, record_type string, uri string, refers_to string, "
    "payload_bytes bigint, payload_digest string, data binary"
)
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_chunks(records: DataFrame, id_col: str, payload_col: str, *keep: str) -> DataFrame:
    """``(record_id, *keep, chunk_no, data)``: the payloads in pieces, each record's together and in order.

    Texts are taken as UTF-8. A null or empty payload is one empty piece.
    """
    data = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = records.select(F.col(id_col).alias("record_id"), *keep, data.alias("payload"))
    last = F.greatest(F.ceil(F.octet_length("payload") / CHUNK) - 1, F.lit(0)).cast("int")
    rows = rows.select("record_id", *keep, "payload", F.explode(F.sequence(F.lit(0), last)).alias("chunk_no"))
    piece = F.substring("payload", F.col("chunk_no") * CHUNK + 1, F.lit(CHUNK))
    return rows.select("record_id", *keep, "chunk_no", piece.alias("data"))


def chunk_digests(chunks: DataFrame, *keep: str) -> DataFrame:
    """``(record_id, *keep, read_bytes, read_digest)`` by a running SHA-1 over each record's pieces.

    The pieces of a record must lie together and in order, as
    :func:`payload_chunks` and :func:`read_archives` give them. The columns in
    ``keep`` are taken from the record's first piece.
    """
    names = ["record_id", *keep]
    fields = [chunks.schema[name] for name in names]
    schema = StructType([*fields, StructField("read_bytes", LongType()), StructField("read_digest", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record, size, digest, types = (), 0, None, []

        def result(done: list[tuple]) -> pa.RecordBatch:
            columns = zip(*done) if done else [()] * len(types)
            arrays = [pa.array(column, kind) for column, kind in zip(columns, types)]
            return pa.RecordBatch.from_arrays(arrays, names=schema.names)

        def ended() -> tuple:
            return (*record, size, base64.b32encode(digest.digest()).decode())

        for batch in batches:
            types = [*(batch.schema.field(name).type for name in names), pa.int64(), pa.string()]
            done = []
            for *first, chunk_no, data in zip(*(column.to_pylist() for column in batch.columns)):
                if chunk_no == 0:
                    if digest:
                        done.append(ended())
                    record, size, digest = first, 0, hashlib.sha1()
                size += len(data)
                digest.update(data)
            yield result(done)
        if digest:
            yield result([ended()])

    return chunks.select(*names, "chunk_no", "data").mapInArrow(run, schema)


def with_revisits(digests: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``record_type`` and ``refers_to``: later copies of a payload revisit the record with the smallest ``page_id``.

    Null ones come last, and equal ones in the order of their record ids. Payloads under ``least_bytes`` are all responses. The first of each digest is
    found by an aggregation, so a payload that most records share is no burden.
    """
    large = digests.where(F.col("payload_bytes") >= least_bytes)
    order = F.struct(F.col("page_id").isNull(), "page_id", "record_id")
    firsts = large.groupBy("payload_digest").agg(F.min(order)["record_id"].alias("first"), F.count("*").alias("n"))
    firsts = firsts.where("n > 1").drop("n")
    copy = (F.col("payload_bytes") >= least_bytes) & (F.col("record_id") != F.col("first"))
    return digests.join(firsts, "payload_digest", "left").select(
        *digests.columns,
        F.when(copy, "revisit").otherwise("response").alias("record_type"),
        F.when(copy, F.col("first")).alias("refers_to"),
    )


def _header(record: dict, date: str) -> tuple[bytes, bytes]:
    """The WARC header and the HTTP header inside the block."""
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {record['payload_bytes']}\r\n\r\n"
    ).encode()
    revisit = record["record_type"] == "revisit"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {record['record_type']}",
        f"WARC-Record-ID: <urn:record:{quote(record['record_id'], safe='')}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(record['uri'] or 'about:blank', safe='%/:?#[]@!$&()*+,;=~')}",
        f"WARC-Payload-Digest: sha1:{record['payload_digest']}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (0 if revisit else record['payload_bytes'])}",
    ]
    if revisit:
        lines += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <urn:record:{quote(record['refers_to'], safe='')}>"]
    return ("\r\n".join(lines) + "\r\n\r\n").encode(), http


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    uri_col: str = "url",
    payload_col: str = "html",
    least_bytes: int = 0,
) -> DataFrame:
    """Write one record for each page to ``.warc.gz`` files in ``folder``; returns their ``(path, records)``.

    Page ids may repeat or be null: a record's id is a number of its own, then a
    colon and the page id if there is one. A null URI is written as ``about:blank``.
    """
    page_id = F.col(id_col)
    record_id = F.concat_ws(":", F.monotonically_increasing_id().cast("string"), page_id.cast("string"))
    columns = {"record_id": record_id, "page_id": page_id, "uri": F.col(uri_col), "payload": F.col(payload_col)}
    # Stored, because the numbers could differ when the pages are read again.
    pages = stored(pages.select(*(column.alias(name) for name, column in columns.items())), "pages", "zstd")
    digests = chunk_digests(payload_chunks(pages, "record_id", "payload", "page_id", "uri"), "page_id", "uri")
    digests = digests.withColumnsRenamed({"read_bytes": "payload_bytes", "read_digest": "payload_digest"})
    headers = with_revisits(stored(digests, "digests"), least_bytes).drop("page_id")
    chunks = payload_chunks(pages, "record_id", "payload")
    names = [field.split()[0] for field in _CHUNKS.split(", ")]
    rows = headers.withColumns({"chunk_no": F.lit(-1), "data": F.lit(None).cast("binary")}).unionByName(
        chunks, allowMissingColumns=True
    )
    rows = rows.select(*names)
    rows = rows.repartition("record_id").sortWithinPartitions("record_id", "chunk_no")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = open_folder(folder)
        fs.create_dir(base, recursive=True)
        out = packer = record = None
        name, records = "", 0

        def ended() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [name], "records": pa.array([records], pa.int64())})

        for batch in batches:
            for row in batch.to_pylist():
                if row["chunk_no"] < 0:
                    if packer:
                        out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                    if out and out.tell() >= ARCHIVE_BYTES:
                        yield ended()
                        out = None
                    if out is None:
                        name, records = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = fs.open_output_stream(f"{base}/{name}", compression=None)
                    packer, record, records = zlib.compressobj(wbits=31), row, records + 1
                    out.write(packer.compress(b"".join(_header(record, date))))
                elif record["record_type"] == "response":
                    out.write(packer.compress(row["data"]))
        if out:
            out.write(packer.compress(b"\r\n\r\n") + packer.flush())
            yield ended()

    files = stored(rows.mapInArrow(run, "path string, records bigint"), "archives")
    return files.select(F.concat(F.lit(f"{folder}/"), "path").alias("path"), "records")


class _Unpacked:
    """The bytes of a gzip file with several members, read as a stream."""

    def __init__(self, source) -> None:
        self.source, self.packed, self.ready = source, b"", bytearray()
        self.member = zlib.decompressobj(wbits=31)

    def more(self) -> bool:
        """Unpack up to ``CHUNK`` more bytes; false at the end."""
        while True:
            if self.member.eof:
                self.packed, self.member = self.member.unused_data or self.packed, zlib.decompressobj(wbits=31)
            if not self.packed:
                self.packed = self.source.read(CHUNK)
                if not self.packed:
                    return False
            found = self.member.decompress(self.packed, CHUNK)
            self.packed = b"" if self.member.eof else self.member.unconsumed_tail
            if found:
                self.ready += found
                return True

    def head(self) -> dict[str, str] | None:
        """The next block of header lines, keys in lower case; None at the end."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if not self.more():
                return None
        lines = bytes(self.ready[:end]).decode().split("\r\n")
        del self.ready[: end + 4]
        return {key.lower(): value for key, _, value in (line.partition(": ") for line in lines[1:])}

    def take(self, size: int) -> bytes:
        """Exactly ``size`` bytes."""
        while len(self.ready) < size:
            if not self.more():
                raise EOFError("the archive ends inside a record")
        out = bytes(self.ready[:size])
        del self.ready[:size]
        return out


def _records(source) -> Iterator[dict]:
    """The chunk rows of one archive."""
    stream = _Unpacked(source)
    while head := stream.head():
        http = stream.head()
        size = int(http["content-length"])
        row = {
            "record_id": unquote(head["warc-record-id"][len("<urn:record:") : -1]),
            "record_type": head["warc-type"],
            "uri": head["warc-target-uri"],
            "refers_to": unquote(head["warc-refers-to"][len("<urn:record:") : -1]) if "warc-refers-to" in head else None,
            "payload_bytes": size,
            "payload_digest": head["warc-payload-digest"].removeprefix("sha1:"),
        }
        held = size if row["record_type"] == "response" else 0
        for chunk_no in range(max(-(-held // CHUNK), 1)):
            yield row | {"chunk_no": chunk_no, "data": stream.take(min(CHUNK, held - chunk_no * CHUNK))}
        stream.take(4)


def read_archives(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The chunked record table of the archives that :func:`write_archives` lists, one task for each file.

    A revisit has one empty piece; its ``payload_bytes`` and ``payload_digest``
    are those of the payload it refers to.
    """
    fields = [part.split() for part in _CHUNKS.split(", ")]
    types = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, types[kind]) for name, kind in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                fs, name = open_folder(path)
                rows, size = [], 0
                with fs.open_input_stream(name, compression=None) as source:
                    for row in _records(source):
                        rows.append(row)
                        size += len(row["data"]) + 200
                        if size >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("path").repartition(max(files.count(), 1)).mapInArrow(run, _CHUNKS)


def archived_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive every page in ``folder`` and read the archives back: one row for each page.

    Sizes and digests of responses are those of the payloads read; a revisit has
    none, so its header tells them.
    """
    chunks = read_archives(pages.sparkSession, write_archives(pages, folder))
    rows = chunk_digests(chunks, "record_type", "refers_to", "payload_bytes", "payload_digest")
    revisit = F.col("record_type") == "revisit"
    page_id = lambda name: F.get(F.split(name, ":", 2), F.lit(1)).cast("bigint")
    return rows.select(
        page_id("record_id").alias("page_id"),
        F.when(revisit, F.col("payload_bytes")).otherwise(F.col("read_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("payload_digest")).otherwise(F.col("read_digest")).alias("payload_digest"),
        "record_type",
        page_id("refers_to").alias("refers_to"),
    )


def archived_pages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page of the tables in ``sf_dir`` in a new shared folder, and read it back."""
    return archived_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"), new_run_dir(spark, "warc"))
