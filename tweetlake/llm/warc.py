"""WARC archives with an index that comes first.

Writing puts every record into a gzip member of its own and returns an index
row for it: file, offset, length, URL and digest.  Reading starts from any
selection of index rows, sorts them by place and fetches neighbouring records
with one ranged read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tweetlake.llm.text import slices
from tweetlake.session import bounded_broadcast, cut_lineage

INDEX = "file string, offset long, length long, url string, payload_digest string, page_id long"
#: Records at most this far apart are fetched together, up to so many bytes at once.
GAP, RANGE = 64 << 10, 8 << 20
#: What one task reads of the archives, in bytes.
TASK_BYTES = 8 << 20
_ID = "urn:x-page:"


def _record(page_id: int | None, url: str | None, payload: bytes, date: str, refers_to: int | None, revisit: bool) -> tuple[bytes, str]:
    """One WARC record and the payload's digest; a revisit keeps the HTTP header and leaves out the payload."""
    name = lambda i: f"<{_ID}{'' if i is None else i}>"
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    target = "".join((url or name(page_id)[1:-1]).split())
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {name(page_id)}",
        f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        lines += [f"WARC-Refers-To: {name(refers_to)}",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", digest


def _parse(record: bytes) -> dict:
    """What a record says about its page; the digest and size of a stored payload are taken from the payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda name: int(fields[name][len(_ID) + 1 : -1]) if fields.get(name, f"<{_ID}>") != f"<{_ID}>" else None
    revisit = fields["WARC-Type"] == "revisit"
    size = int(dict(line.split(b": ", 1) for line in http.split(b"\r\n")[1:])[b"Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (size, digest):
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return {
        "page_id": number("WARC-Record-ID"),
        "payload_bytes": size, "payload_digest": digest, "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"), "url": fields["WARC-Target-URI"], "payload": None if revisit else payload}


def _with_originals(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Adds ``refers_to`` and ``revisit``: whether an equal payload with a smaller id, or a copy of the row, is stored."""
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("sha"))
    large = keyed.where(F.octet_length("html") >= least_bytes)
    copies = large.groupBy("sha", "page_id").agg(F.count(F.lit(1)).alias("n"))
    first = F.min(F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "n"))
    repeated = cut_lineage(
        copies.groupBy("sha").agg(first.alias("first"), F.sum("n").alias("total")).where(F.col("total") > 1)
        .select("sha", F.col("first.page_id").alias("first_id"), F.col("first.n").alias("first_n")))
    found = keyed.join(bounded_broadcast(repeated), "sha", "left").withColumn(
        "is_first", F.col("first_n").isNull() | F.col("page_id").eqNullSafe(F.col("first_id")))
    twins = F.col("is_first") & (F.coalesce("first_n", F.lit(1)) > 1)
    place = F.lit(1)
    if not repeated.where(F.col("first_n") > 1).isEmpty():
        # Rows repeat an original: only these are brought together, to let one of them store the payload.
        order = F.row_number().over(Window.partitionBy("sha", "page_id").orderBy("url"))
        found = found.where(~twins).withColumn("place", place).unionByName(found.where(twins).withColumn("place", order))
    else:
        found = found.withColumn("place", place)
    revisit = ~F.col("is_first") | (F.col("place") > 1)
    return found.select("page_id", "url", "html", F.when(revisit, F.col("first_id")).alias("refers_to"), revisit.alias("revisit"))


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 0) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id, url, html``) and return the index.

    A null html counts as empty.  Of equal payloads of at least
    ``least_bytes`` bytes, the one with the smallest id is stored as a
    response and the others revisit it.  Each attempt of a task writes a file
    of its own and the index names the files of the attempts that counted, so
    a lost executor leaves at most an unlisted file behind.  The index is
    kept beside the archives; ``read_index`` finds it later.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        path, at, out = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in slices(batches, "html"):
            out = out or store.open_output_stream(path, compression=None)
            rows = []
            for row in batch.to_pylist():
                record, digest = _record(row["page_id"], row["url"], row["html"].encode(), date, row["refers_to"], row["revisit"])
                member = gzip.compress(record, 5, mtime=0)
                out.write(member)
                rows.append({"file": path, "offset": at, "length": len(member), "url": row["url"],
                             "payload_digest": digest, "page_id": row["page_id"]})
                at += len(member)
            yield pa.RecordBatch.from_pylist(rows, schema=_INDEX_ARROW)
        if out:
            out.close()

    records = _with_originals(pages.withColumn("page_id", F.col("page_id").cast("long")), least_bytes)
    index = f"{folder.rstrip('/')}/index/{uuid.uuid4().hex}"
    records.mapInArrow(write, INDEX).write.parquet(index)
    return pages.sparkSession.read.schema(INDEX).parquet(index)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of everything written to ``folder`` so far."""
    return spark.read.schema(INDEX).option("recursiveFileLookup", "true").parquet(f"{folder.rstrip('/')}/index")


_INDEX_ARROW = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("url", pa.string()),
                          ("payload_digest", pa.string()), ("page_id", pa.int64())])


def read_archives(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records that ``index`` selects, one row each: what ``_parse`` finds, with or without the payload."""
    columns = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    columns += ", payload binary" if with_payload else ""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file, start, stop, members in _ranges(batch.to_pylist()):
                with store.open_input_file(file) as source:
                    data = source.read_at(stop - start, start)
                rows = [_parse(gzip.decompress(data[a - start : a - start + n])) for a, n in members]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([(c.split()[0], {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]])
                        for c in columns.split(", ")])
    # Places are small, so Spark would give them all to one task, however much there is to read.
    tasks = (index.agg(F.sum("length")).head()[0] or 0) // TASK_BYTES + 1
    places = (index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset")
              .sortWithinPartitions("file", "offset"))
    return places.mapInArrow(read, columns)


def _ranges(places: list[dict]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Join neighbouring places, sorted by file and offset, into ranges to read at once."""
    current = None
    for place in places:
        a, n = place["offset"], place["length"]
        if current and place["file"] == current[0] and a - current[2] <= GAP and a + n - current[1] <= RANGE:
            current[3].append((a, n))
            current = (*current[:2], a + n, current[3])
            continue
        if current:
            yield current
        current = (place["file"], a, a + n, [(a, n)])
    if current:
        yield current
