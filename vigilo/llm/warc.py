"""Web archives: pages written as WARC files, and a two-level index to find captures in them.

Index files hold the captures sorted by URL key, in which the host is reversed,
so that a site and its subdomains lie together. Their lines are packed into
compressed blocks, and each index file ends with a sparse directory of its
blocks. A search goes from the key ranges of the files to the directory and
from there to one block, each time by binary search, and only then reads the
capture's own range of its archive.

Archives and index files are written by the tasks themselves, under new names,
into a folder that the whole cluster shares. Only the names in the returned
tables count, so what a lost or repeated task has left behind is never read.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilo.llm.text import staged
from vigilo.llm.urls import host_of

#: Shorter payloads are always stored, longer ones once.
LEAST_SHARED_BYTES = 1000
#: An archive is closed once it has this size.
ARCHIVE_BYTES = 1 << 30
#: Captures in one block of an index file.
BLOCK_LINES = 3000
#: Bytes fetched at once when neighbouring records are read.
READ_AHEAD = 1 << 20
_PAYLOAD_AT_ONCE = 16 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:x-page:"

CAPTURES = "key string, page_id long, archive string, offset long, length long"
INDEX_FILES = "first_key string, last_key string, index_file string, directory_offset long, directory_length long"
BLOCKS = "key string, index_file string, block_offset long, block_length long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, html string"


def url_key(url: Column) -> Column:
    """The sort key of a URL: ``com,example,www)/path?query``. Scheme and fragment do not matter, a null URL has an empty key."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^(?:.*?://[^/?#]*)?([^#]*)", 1)
    key = F.concat(F.array_join(F.reverse(F.split(host_of(url), r"\.")), ","), F.lit(")"), rest)
    return F.when(url.isNull(), "").otherwise(F.regexp_replace(key, r"[\x00-\x20]", "%20"))


def _record(page: dict, captured: str) -> bytes:
    """One page as a WARC record. A revisit has the headers of the response, but not its payload."""
    payload = (page["html"] or "").encode()
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload

    def uri(url: str | None) -> str:
        return "".join(char if char > " " else f"%{ord(char):02X}" for char in url or "")

    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_ID}{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Target-URI": uri(page["url"]),
        "WARC-Date": captured,
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        fields |= {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": f"<{_ID}{page['refers_to']}>", "WARC-Refers-To-Target-URI": uri(page["refers_to_url"])}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


class _NewFile:
    """A file under a new name that is written piece by piece."""

    def __init__(self, folder: str, ending: str) -> None:
        self.path, self.size = f"{folder}/{uuid.uuid4().hex}{ending}", 0
        system, path = FileSystem.from_uri(self.path)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self._stream = system.open_output_stream(path, compression=None)

    def add(self, data: bytes) -> tuple[int, int]:
        """Write ``data`` compressed on its own. Gives its place and length."""
        packed = gzip.compress(data, 6, mtime=0)
        self._stream.write(packed)
        self.size += len(packed)
        return self.size - len(packed), len(packed)

    def close(self) -> None:
        self._stream.close()


class _RangeReader:
    """Compressed pieces of files, read by their place. The file last used stays open."""

    def __init__(self, ahead: int = 0) -> None:
        self._ahead, self._path, self._file, self._start, self._data = ahead, None, None, 0, b""

    def read(self, path: str, offset: int, length: int) -> bytes:
        if path != self._path:
            if self._file:
                self._file.close()
            system, name = FileSystem.from_uri(path)
            self._path, self._file, self._data = path, system.open_input_file(name), b""
        if not self._start <= offset <= offset + length <= self._start + len(self._data):
            self._file.seek(offset)
            self._start, self._data = offset, self._file.read(max(length, self._ahead))
        return gzip.decompress(self._data[offset - self._start : offset - self._start + length])


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*rows), schema)], schema=schema)


def _arrow(columns: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in columns.split(", "))])


def write_archives(pages: DataFrame, folder: str, captured: datetime | None = None) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files under ``folder`` and return their ``CAPTURES``.

    Of equal payloads of ``LEAST_SHARED_BYTES`` or more, the one with the
    largest ``page_id`` is stored and the others become revisits that refer to
    it. Repeated rows with that id are all stored. A null text has an empty
    payload, and a null ``page_id`` is smaller than any other. ``captured`` is the date of all records, now if not given.
    """
    date = (captured or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(pages["html"], F.lit(""))
    hashed = pages.select(
        pages["page_id"].cast("long").alias("page_id"), pages["url"], pages["html"],
        F.sha1(payload).alias("digest"), (F.octet_length(payload) >= LEAST_SHARED_BYTES).alias("long"),
    )
    last = hashed.where("long").groupBy(F.col("digest").alias("known")).agg(F.count("*").alias("n"), F.max(F.struct("page_id", "url")).alias("last"))
    # Written on its own, so that Spark knows its size and pages need not move if it is small.
    shared = staged(last.where("n > 1 AND last.page_id IS NOT NULL").select("known", "last"), "shared_payloads")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("last.page_id")), F.col("last"))
    records = hashed.join(shared, F.col("digest") == F.col("known"), "left").select(
        url_key(F.col("url")).alias("key"), "page_id", "url", "html", "digest",
        refers["page_id"].alias("refers_to"), refers["url"].alias("refers_to_url"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, archive = _arrow(CAPTURES), None
        for batch in batches:
            captures = []
            for k in range(batch.num_rows):
                page = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
                if archive is None or archive.size >= ARCHIVE_BYTES:
                    if archive:
                        archive.close()
                    archive = _NewFile(folder, ".warc.gz")
                captures.append((page["key"], page["page_id"], archive.path, *archive.add(_record(page, date))))
            if captures:
                yield _rows(captures, schema)
        if archive:
            archive.close()

    return staged(records.mapInArrow(write, CAPTURES), "captures")


def build_index(captures: DataFrame, folder: str) -> DataFrame:
    """Index ``captures`` in files under ``folder`` and return one ``INDEX_FILES`` row for each, as many as there are sorted parts."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, block, directory = None, [], []

        def close_block() -> None:
            lines = "".join(f"{row['key']} {json.dumps({k: v for k, v in row.items() if k != 'key'})}\n" for row in block)
            directory.append((block[0]["key"], *file.add(lines.encode())))

        last_key = None
        for batch in batches:
            for row in batch.to_pylist():
                file = file or _NewFile(folder, ".cdxj.gz")
                block.append(row)
                last_key = row["key"]
                if len(block) == BLOCK_LINES:
                    close_block()
                    block = []
        if file:
            if block:
                close_block()
            place = file.add(json.dumps(directory).encode())
            file.close()
            yield _rows([(directory[0][0], last_key, file.path, *place)], _arrow(INDEX_FILES))

    # The id splits the captures of a very common URL.
    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return staged(ordered.mapInArrow(write, INDEX_FILES), "capture_index")


def look_up(index: DataFrame, urls: DataFrame) -> DataFrame:
    """The ``CAPTURES`` of all URLs in the only column of ``urls``, each once.

    ``index`` is the result of ``build_index``. Its rows, one for each index
    file, go to all tasks; the directories and blocks are read where they are needed.
    """
    files = sorted(map(tuple, index.collect()))
    first_keys, last_keys = [f[0] for f in files], [f[1] for f in files]

    def find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, current, directory = _RangeReader(), None, []
        for batch in batches:
            found = []
            for key in batch.column("key").to_pylist():
                # A key may end one file or block and go on in the next ones.
                for file in files[bisect_left(last_keys, key) : bisect_right(first_keys, key)]:
                    if file is not current:
                        current, directory = file, json.loads(reader.read(*file[2:]))
                    before = bisect_left(directory, key, key=itemgetter(0)) - 1
                    blocks = directory[max(before, 0) : bisect_right(directory, key, key=itemgetter(0))]
                    found += [(key, file[2], offset, length) for _, offset, length in blocks]
            if found:
                yield _rows(found, _arrow(BLOCKS))

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, current, keys, lines = _RangeReader(), None, [], []
        for batch in batches:
            found = []
            for key, *block in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if block != current:
                    split = [line.split(" ", 1) for line in reader.read(*block).decode().split("\n")[:-1]]
                    current, keys, lines = block, [line[0] for line in split], [line[1] for line in split]
                for line in lines[bisect_left(keys, key) : bisect_right(keys, key)]:
                    found.append((key, *json.loads(line).values()))
            if found:
                yield _rows(found, _arrow(CAPTURES))

    keys = urls.toDF("url").select(url_key(F.col("url")).alias("key")).distinct()
    blocks = keys.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(find_blocks, BLOCKS)
    place = ["index_file", "block_offset"]
    return blocks.repartitionByRange(*place, "key").sortWithinPartitions(*place).mapInArrow(search_blocks, CAPTURES)


def _parsed(record: bytes) -> tuple:
    """A WARC record as a row of ``RECORDS``. A payload that does not fit its digest is an error."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    page, target = (fields.get(name, "").strip("<>").removeprefix(_ID) for name in ("WARC-Record-ID", "WARC-Refers-To"))
    stored = fields["WARC-Type"] == "response"
    if stored and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return (
        int(page) if page else None, fields["WARC-Target-URI"], fields["WARC-Type"], int(target) if target else None,
        size, digest, payload.decode() if stored else None,
    )


def read_records(captures: DataFrame) -> DataFrame:
    """The ``RECORDS`` of ``captures``, each read from its own range of an archive.

    Size and digest are those of the whole payload, also for revisits, which have no ``html`` of their own.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, schema = _RangeReader(READ_AHEAD), _arrow(RECORDS)
        for batch in batches:
            records, size = [], 0
            for place in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                records.append(_parsed(reader.read(*place)))
                size += len(records[-1][-1] or "")
                if size > _PAYLOAD_AT_ONCE:
                    yield _rows(records, schema)
                    records, size = [], 0
            if records:
                yield _rows(records, schema)

    places = captures.select("archive", "offset", "length")
    # Rows are small, their records are not: with a number of its own, Spark does not merge the parts.
    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return places.repartitionByRange(parts, "archive", "offset").sortWithinPartitions("archive", "offset").mapInArrow(read, RECORDS)
