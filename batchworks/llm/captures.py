"""Web archives (WARC) with a two-level capture index.

Pages are written as gzip members of WARC files, one member a record. Pages with equal payloads
are stored once: the one with the smallest id as a ``response``, the others as ``revisit`` records
that refer to it. The capture index lists every record under its URL key, host reversed
(``com,example,blog)/path``), in sorted order:

* index files hold the sorted lines in compressed blocks of a few thousand lines;
* a sparse directory beside each index file has one line per block, with the block's first key.

A lookup finds the index file by its first key, the block by binary search in the directory, and
the line by binary search in the one block it reads; the record then takes a single range read.

Archives and index live in a folder that all executors share. Tasks write under names of their own,
and only files whose task has finished are listed, so a lost executor leaves nothing half-read.
"""

from __future__ import annotations

import gzip
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, functions as F

SHARED_BYTES = 100
BLOCK_LINES = 3000

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def url_key(url: str | None) -> str:
    """The sortable form of a URL: reversed host, then path and query. No white space is left."""
    text = url or ""
    try:
        parts = urlsplit(text if "//" in text else "//" + text)
        host = ",".join(reversed((parts.hostname or "").split(".")))
        text = host + ")" + (parts.path or "/") + ("?" + parts.query if parts.query else "")
    except ValueError:
        text = ")" + text
    return quote(text, safe="!#$%&'()*+,/:;=?@[]~")


def _record_id(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    kind, content = "response", _HTTP % len(payload) + payload
    extra = ""
    if refers_to is not None:
        kind, content = "revisit", _HTTP % len(payload)
        extra = (
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
            f"WARC-Refers-To: {_record_id(refers_to)}\r\n"
        )
    head = (
        f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {_record_id(page_id)}\r\n"
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}\r\nWARC-Date: 1970-01-01T00:00:00Z\r\n"
        f"WARC-Payload-Digest: sha256:{digest}\r\n{extra}"
        f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(content)}\r\n\r\n"
    )
    return head.encode() + content + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """The named fields of a WARC record and the payload of the page it holds."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def _open_folder(folder: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(folder)


def _revisits(pages: DataFrame) -> DataFrame:
    """``revisit`` (page id), ``same`` (payload digest) and ``refers_to`` of the pages whose payload
    an earlier page already has."""
    facts = pages.where(F.octet_length("html") >= SHARED_BYTES).select("page_id", "digest")
    first = facts.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    later = facts.join(first, "digest").where("page_id != refers_to")
    return later.select(F.col("page_id").alias("revisit"), F.col("digest").alias("same"), "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one WARC record per page below ``folder`` and return where each one lies: ``key``
    (URL key, page id and payload digest), ``page_id``, ``file``, ``offset`` and ``length``.

    ``pages`` has ``page_id``, ``url`` and ``html``. Null pages have an empty payload, null URLs an
    empty key; rows with a null ``page_id`` are left out and other columns ignored. Every row gets a
    record, rows that share a ``page_id`` too.
    """
    pages = pages.where("page_id is not null").select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2("html", 256))
    known = (F.col("page_id") == F.col("revisit")) & (F.col("digest") == F.col("same"))
    records = pages.join(_revisits(pages), known, "left").select("page_id", "url", "html", "digest", "refers_to")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open_folder(folder)
        name, out, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            keys, offsets, lengths = [], [], []
            for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                member = gzip.compress(_record(page_id, url, html.encode(), digest, refers_to), 6, mtime=0)
                if out is None:
                    files.create_dir(f"{root}/archives")
                    out = files.open_output_stream(f"{root}/archives/{name}", compression=None)
                out.write(member)
                keys.append(f"{url_key(url)} {page_id} {digest}")
                offsets.append(offset)
                lengths.append(len(member))
                offset += len(member)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), batch.column("page_id"), pa.array([name] * len(keys), pa.string()),
                 pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                names=["key", "page_id", "file", "offset", "length"],
            )
        if out is not None:
            out.close()

    places = records.mapInArrow(written, "key string, page_id long, file string, offset long, length long")
    places.write.parquet(f"{folder}/places")
    return pages.sparkSession.read.parquet(f"{folder}/places")


def write_index(places: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> None:
    """Write the sorted capture index of ``places`` and its block directories below ``folder``."""

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open_folder(folder)
        name, out, offset, lines, directory = uuid.uuid4().hex, None, 0, [], []

        def block() -> None:
            nonlocal out, offset
            if out is None:
                files.create_dir(f"{root}/index")
                out = files.open_output_stream(f"{root}/index/{name}.gz", compression=None)
            member = gzip.compress("\n".join(lines).encode(), 6, mtime=0)
            out.write(member)
            directory.append(f"{lines[0].split(chr(9))[0]}\t{offset}\t{len(member)}")
            offset += len(member)
            lines.clear()

        for batch in batches:
            for key, file, start, length in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                lines.append(f"{key}\t{file}\t{start}\t{length}")
                if len(lines) == block_lines:
                    block()
        if lines:
            block()
        if out is not None:
            out.close()
            with files.open_output_stream(f"{root}/index/{name}.directory", compression=None) as sparse:
                sparse.write("\n".join(directory).encode())
            yield pa.RecordBatch.from_arrays(
                [pa.array([directory[0].split("\t")[0]]), pa.array([name])], names=["first_key", "name"]
            )

    ordered = places.select("key", "file", "offset", "length").orderBy("key")
    ordered.mapInArrow(written, "first_key string, name string").write.parquet(f"{folder}/index_files")


class CaptureIndex:
    """Finds captures by key. ``index_files`` are the first keys and names of the index files, in
    order: one per partition of the sorted index."""

    def __init__(self, folder: str, index_files: list[tuple[bytes, str]]):
        self._files, self._root = _open_folder(folder)
        self._first_keys, self._names = [f[0] for f in index_files], [f[1] for f in index_files]
        self._directory = lru_cache(maxsize=8)(self._read_directory)
        self._block = lru_cache(maxsize=8)(self._read_block)

    def _read_directory(self, name: str) -> tuple[list[bytes], list[tuple[int, int]]]:
        with self._files.open_input_file(f"{self._root}/index/{name}.directory") as source:
            lines = [line.split(b"\t") for line in source.read().split(b"\n")]
        return [line[0] for line in lines], [(int(line[1]), int(line[2])) for line in lines]

    def _read_block(self, name: str, offset: int, length: int) -> tuple[list[bytes], list[list[bytes]]]:
        with self._files.open_input_file(f"{self._root}/index/{name}.gz") as source:
            lines = [line.split(b"\t") for line in gzip.decompress(source.read_at(length, offset)).split(b"\n")]
        return [line[0] for line in lines], lines

    def find(self, key: str) -> tuple[str, int, int] | None:
        """File, offset and length of the record with this key, or None."""
        wanted = key.encode()
        at = bisect_right(self._first_keys, wanted) - 1
        if at < 0:
            return None
        name = self._names[at]
        first_keys, blocks = self._directory(name)
        keys, lines = self._block(name, *blocks[bisect_right(first_keys, wanted) - 1])
        at = bisect_left(keys, wanted)
        if at == len(keys) or keys[at] != wanted:
            return None
        return lines[at][1].decode(), int(lines[at][2]), int(lines[at][3])


def read_captures(spark: SparkSession, keys: DataFrame, folder: str, all_known: bool = False) -> DataFrame:
    """Look up ``key`` values in the index below ``folder`` and read their records.

    Returns ``page_id``, ``record_type``, ``refers_to``, ``payload``, ``url`` and ``digest`` (that of
    the full payload, as recorded) for each key that the index has. With ``all_known``, a key that it does not have
    is an error. Keys are looked up in sorted order and records read in file order, so blocks
    and archives are each opened by few tasks.
    """
    # One row per index file, so as many as the sort had partitions.
    index_files = sorted((r.first_key.encode(), r.name) for r in spark.read.parquet(f"{folder}/index_files").collect())

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CaptureIndex(folder, index_files)
        for batch in batches:
            wanted = batch.column(0).to_pylist()
            found = [f for key in wanted if (f := index.find(key)) is not None]
            if all_known and len(found) < len(wanted):
                raise LookupError(f"{len(wanted) - len(found)} captures between {wanted[0]} and {wanted[-1]} are not in the index")
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.int64()),
                 pa.array([f[2] for f in found], pa.int64())],
                names=["file", "offset", "length"],
            )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open_folder(folder)
        source, opened = None, None
        for batch in batches:
            rows = []
            for file, offset, length in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if file != opened:
                    source, opened = files.open_input_file(f"{root}/archives/{file}"), file
                fields, payload = parse_record(gzip.decompress(source.read_at(length, offset)))
                refers_to = fields.get("WARC-Refers-To")
                rows.append({
                    "page_id": int(fields["WARC-Record-ID"][10:-1]),
                    "record_type": fields["WARC-Type"],
                    "refers_to": int(refers_to[10:-1]) if refers_to else None,
                    "payload": payload,
                    "url": fields["WARC-Target-URI"],
                    "digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                })
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema(
        [("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()), ("url", pa.string()),
         ("digest", pa.string())]
    )
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    places = keys.select("key").repartitionByRange(partitions, "key").sortWithinPartitions("key").mapInArrow(
        located, "file string, offset long, length long"
    )
    return places.repartition(partitions, "file").sortWithinPartitions("file", "offset").mapInArrow(
        read, "page_id long, record_type string, refers_to long, payload binary, url string, digest string"
    )


def captured_payloads(captures: DataFrame) -> DataFrame:
    """``payload_bytes`` and ``payload_digest`` (SHA-256) of each page's full payload; a revisit's is
    that of the response it refers to. Repeated rows of a page give one row; pages that share an id
    but not the payload give one each. A payload that differs from its recorded digest, or a revisit whose
    response is not among ``captures``, is an error."""
    facts = captures.select(
        "page_id", "record_type", "refers_to", "digest",
        F.octet_length("payload").cast("long").alias("size"), F.sha2("payload", 256).alias("actual"),
    )
    originals = facts.where("record_type = 'response'").select(
        F.col("page_id").alias("of"), F.col("size").alias("payload_bytes"), F.col("actual").alias("payload_digest")
    )
    same = (F.coalesce("refers_to", "page_id") == F.col("of")) & (F.col("digest") == F.col("payload_digest"))
    lost = F.raise_error(F.format_string("the payload of page %s is damaged or its response is missing", "page_id"))
    return facts.join(originals, same, "left").select(
        "page_id", "payload_bytes", F.coalesce("payload_digest", lost).alias("payload_digest"), "record_type", "refers_to"
    ).distinct()
