"""Web pages in WARC files packaged in ZIP archives, and back.

A package holds a WARC file, one gzip member per record, and an index of the
records, both stored uncompressed in the ZIP.  A reader therefore needs only
the archive's directory and the index to fetch any record by its byte range;
nothing is extracted.

Payloads that repeat are written once, as a response; the other pages get a
revisit record that refers to it.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.llm.tables import read_table, stored, text_or_empty
from spendtrail.session import scratch_path

MIN_REVISIT_BYTES = 100
PACKAGE_BYTES = 64 << 20
RANGE_BYTES = 4 << 20
RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
CAPTURED = "1970-01-01T00:00:00Z"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD = "page_id: string, url: string, payload_bytes: bigint, payload_digest: string, record_type: string, refers_to: string"


def _header_text(value: str | None) -> str | None:
    """Text that fits a header line: line breaks and quotes escaped as in JSON."""
    return None if value is None else json.dumps(value, ensure_ascii=False)[1:-1]


def _plain_text(value: str | None) -> str | None:
    return None if value is None else json.loads(f'"{value}"')


def warc_record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """A response record, or a revisit record that leaves the payload out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Date": CAPTURED, "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Target-URI": _header_text(url), "Page-ID": _header_text(page_id),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "WARC-Profile": None if refers_to is None else REVISIT, "Refers-To-Page-ID": _header_text(refers_to),
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parsed_record(record: bytes) -> dict:
    """The page behind a record; a response's payload must match its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(headers["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(dict(line.split(b": ", 1) for line in http.split(b"\r\n")[1:])[b"Content-Length"])
    digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha256:"), headers["WARC-Type"]
    page_id, url, refers_to = (_plain_text(headers.get(name)) for name in ("Page-ID", "WARC-Target-URI", "Refers-To-Page-ID"))
    if kind == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
        raise ValueError(f"damaged record of page {page_id}")
    return {
        "page_id": page_id, "url": url, "payload_bytes": size, "payload_digest": digest,
        "record_type": kind, "refers_to": refers_to, "payload": payload if kind == "response" else None}


def _written(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write this task's pages to packages; a row per complete package.  Each
    attempt writes under new names, so what a lost task left is never read."""
    files, root = pafs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    pages = (row for batch in batches for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))))
    page = next(pages, None)
    while page:
        name, offset, index = f"{uuid.uuid4().hex}.wacz", 0, []
        with files.open_output_stream(f"{root}/{name}", compression=None) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as records:
                while page and offset < PACKAGE_BYTES:
                    page_id, url, html, refers_to = (x.as_py() for x in page)
                    member = gzip.compress(warc_record(page_id, url, html.encode(), refers_to), 6, mtime=0)
                    records.write(member)
                    index.append({"page_id": page_id, "offset": offset, "length": len(member)})
                    offset += len(member)
                    page = next(pages, None)
            with package.open(INDEX, "w", force_zip64=True) as lines:
                lines.writelines(json.dumps(entry).encode() + b"\n" for entry in index)
        yield pa.RecordBatch.from_pydict({"package": [f"{folder}/{name}"], "records": [len(index)]})


def _with_references(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: for a payload seen before, the page that keeps it."""
    payload = F.encode("html", "UTF-8")
    pages = pages.withColumns({"digest": F.sha2(payload, 256), "large": F.octet_length("html") >= MIN_REVISIT_BYTES})
    each = pages.where("large").groupBy("digest", "page_id").agg(F.count("*").alias("n"))
    keeper = F.min(F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "n")).alias("keeper")
    repeated = each.groupBy("digest").agg(keeper, F.sum("n").alias("copies")).where("copies > 1")
    repeated = stored(repeated.select("digest", F.col("keeper.page_id").alias("first"), F.col("keeper.n").alias("ties")), "repeated-payloads")
    joined = pages.join(repeated, "digest", "left")
    tied = F.coalesce((F.col("ties") > 1) & F.col("page_id").eqNullSafe(F.col("first")), F.lit(False))
    repeats = F.col("ties").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    settled = joined.where(~tied).withColumn("refers_to", F.when(repeats, F.col("first")))
    if repeated.where("ties > 1").isEmpty():
        return settled.select("page_id", "url", "html", "refers_to")
    # The keeper's row is there more than once: one of them stays a response.
    equal = stored(joined.where(tied).withColumn("row", F.monotonically_increasing_id()), "repeated-rows")
    kept = stored(equal.groupBy("digest").agg(F.min("row").alias("kept")), "kept-rows")
    equal = equal.join(kept, "digest").withColumn("refers_to", F.when(F.col("row") != F.col("kept"), F.col("first")))
    return settled.select("page_id", "url", "html", "refers_to").unionByName(equal.select("page_id", "url", "html", "refers_to"))


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to packages in ``folder``,
    a URI that all executors share.  Returns ``package``, ``records``.

    Among pages with equal payloads of at least ``MIN_REVISIT_BYTES``, the one
    with the smallest id holds the payload.  A null ``html`` is an empty
    payload; a null id or URL stays null.
    """
    pages = pages.select("page_id", "url", text_or_empty("html").alias("html"))
    linked = _with_references(pages).withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")})
    return stored(linked.mapInArrow(lambda b: _written(b, folder), "package: string, records: bigint"), "packages")


def zip_members(size: int, read: Callable[[int, int], bytes]) -> dict[str, tuple[int, int]]:
    """Where the stored members of a ZIP archive lie: name to offset and length.

    ``read(offset, length)`` returns bytes of the archive.  Reads the end record
    (and its ZIP64 form, for large archives), the central directory and the
    header before each member.
    """
    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP archive")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if tail[end - 20 : end - 16] == b"PK\x06\x07":
        wide = read(struct.unpack_from("<Q", tail, end - 12)[0], 56)
        length, start = struct.unpack_from("<QQ", wide, 40)
    directory, at, members = read(start, length), 0, {}
    while at < len(directory):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra, field = directory[at + 46 + n_name : at + 46 + n_name + n_extra], 0
        while field < len(extra):
            kind, n = struct.unpack_from("<HH", extra, field)
            if kind == 1:  # 64-bit values, only of the fields that are full
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, field + 4))
                full, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, header))
            field += 4 + n
        if method == zipfile.ZIP_STORED:
            n_name_here, n_extra_here = struct.unpack("<HH", read(header + 26, 4))
            members[name] = (header + 30 + n_name_here + n_extra_here, packed)
        at += 46 + n_name + n_extra + n_comment
    return members


def _opened(package: str):
    files, path = pafs.FileSystem.from_uri(package)
    return files.open_input_file(path)


def _read_at(file) -> Callable[[int, int], bytes]:
    return lambda offset, length: file.read_at(length, offset)


def _ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of neighbouring records, each of about ``RANGE_BYTES``."""
    for batch in batches:
        for package in batch.column("package").to_pylist():
            with _opened(package) as file:
                members = zip_members(file.size(), _read_at(file))
                first, lengths, found = members[RECORDS][0], [], []
                offset, length = members[INDEX]
                for line in file.read_at(length, offset).splitlines():
                    entry = json.loads(line)
                    if not lengths or sum(lengths) >= RANGE_BYTES:
                        lengths = []
                        found.append((package, first + entry["offset"], lengths))
                    lengths.append(entry["length"])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], ["package", "offset", "lengths"])


def _records(batches: Iterable[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for package, offset, lengths in zip(*(batch.column(c).to_pylist() for c in ("package", "offset", "lengths"))):
            with _opened(package) as file:
                data, at, found = file.read_at(sum(lengths), offset), 0, []
            for length in lengths:
                found.append(parsed_record(gzip.decompress(data[at : at + length])))
                at += length
            names = [c.split(":")[0] for c in _RECORD.split(", ")]
            columns = {n: pa.array([r[n] for r in found], pa.int64() if n == "payload_bytes" else pa.string()) for n in names}
            if payloads:
                columns["payload"] = pa.array([r["payload"] for r in found], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)


def read_packages(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the packages named in column ``package``: ``page_id``,
    ``url``, ``payload_bytes``, ``payload_digest`` (SHA-256), ``record_type``,
    ``refers_to`` and, if asked for, ``payload`` (null in revisits)."""
    tasks = packages.sparkSession.sparkContext.defaultParallelism * 4
    ranges = packages.select("package").repartition(tasks).mapInArrow(_ranges, "package: string, offset: bigint, lengths: array<bigint>")
    ranges = stored(ranges, "record-ranges").repartition(tasks)
    return ranges.mapInArrow(lambda b: _records(b, payloads), _RECORD + ", payload: binary" * payloads)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back, and report each record."""
    pages = read_table(spark, folder, "pages")
    records = read_packages(write_packages(pages, scratch_path(spark, "web-archive")), payloads=False)
    kind = pages.schema["page_id"].dataType
    return records.select(F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))
