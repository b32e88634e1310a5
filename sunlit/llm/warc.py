"""WARC archives: a writer, a normaliser for whole-file gzip streams, and an indexed reader.

Tasks write their pages as archives of one gzip stream each.  The normaliser
inflates such a stream once, writes every record again as a gzip member of its
own and lists the members' offsets in a sidecar file, so that later readers
can fetch single records.  While it does so, records whose payload another
record already holds become revisits of that record.  Pages themselves are
never shuffled, only their digests.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunlit.llm.storage import delete_own_files, open_read, open_write
from sunlit.session import new_work_dir

CHUNK = 1 << 20
#: Payloads below this many bytes are stored each time.
MIN_SHARED_BYTES = 100
#: The payload-digest profile of WARC 1.1 revisit records.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

READ_BACK = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
             "refers_to long, url string")


def format_record(fields: dict[str, str], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n"


def record_id(page_id, archive: str, number: int) -> str:
    """A URI that is unique to the record and names its page."""
    return f"<urn:page:{'' if page_id is None else page_id}:{archive}:{number}>"


def page_of(record: str | None) -> int | None:
    return int(page) if record and (page := record.split(":")[2]) else None


def page_record(page_id, url: str | None, payload: bytes, digest: str, record: str, date: str) -> bytes:
    fields = {"WARC-Type": "response", "WARC-Record-ID": record, "WARC-Date": date}
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    fields |= {"WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    return format_record(fields, head + payload)


def inflated(path: str) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, a chunk at a time."""
    with open_read(path) as source:
        engine = zlib.decompressobj(31)
        while raw := source.read(CHUNK):
            while raw:
                yield engine.decompress(raw)
                raw = engine.unused_data
                if engine.eof:
                    engine = zlib.decompressobj(31)


def parse_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an uncompressed WARC stream."""
    held = bytearray()

    def fill(size: int) -> None:
        while len(held) < size:
            chunk = next(chunks, None)
            if chunk is None:
                raise ValueError("the archive ends inside a record")
            held.extend(chunk)

    while True:
        while (end := held.find(b"\r\n\r\n")) < 0:
            chunk = next(chunks, None)
            if chunk is None:
                if held:
                    raise ValueError("the archive ends inside a record")
                return
            held.extend(chunk)
        lines = held[:end].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        size = int(fields.pop("Content-Length"))
        fill(end + 4 + size + 4)
        block = bytes(held[end + 4:end + 4 + size])
        del held[:end + 4 + size + 4]
        yield fields, block


def normalise_archive(source: str, target: str, revisits: dict[int, str] | None = None) -> str:
    """Rewrite an archive with one gzip member per record; returns the path of its offset index.

    ``revisits`` maps the number of a record to the id of the record that
    holds the same payload; of those only the HTTP header is kept.  Each line
    of the index has a member's offset and length and the record's id.
    """
    index, offset = [], 0
    with open_write(target) as out:
        for number, (fields, block) in enumerate(parse_records(inflated(source))):
            if revisits and number in revisits:
                fields |= {"WARC-Type": "revisit", "WARC-Profile": REVISIT_PROFILE,
                           "WARC-Refers-To": revisits[number]}
                block = block[:block.index(b"\r\n\r\n") + 4]
            engine = zlib.compressobj(4, zlib.DEFLATED, 31)
            member = engine.compress(format_record(fields, block)) + engine.flush()
            out.write(member)
            index.append(f"{offset}\t{len(member)}\t{fields['WARC-Record-ID']}\n")
            offset += len(member)
    with open_write(f"{target}.idx") as out:
        out.write("".join(index).encode())
    return f"{target}.idx"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one single-stream archive per partition; returns one row per record, with its digest."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, number, out = uuid.uuid4().hex, 0, None
        engine, date = zlib.compressobj(1, zlib.DEFLATED, 31), datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        for batch in batches:
            rows = []
            for page_id, url, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                out = out or open_write(f"{folder}/{name}.warc.gz")
                payload = (html or "").encode()
                digest, record = hashlib.sha256(payload).hexdigest(), record_id(page_id, name, number)
                out.write(engine.compress(page_record(page_id, url, payload, digest, record, date)))
                rows.append((name, number, page_id, record, digest, len(payload)))
                number += 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64(), pa.string(),
                                                                 pa.string(), pa.int64()), strict=True)],
                    ["archive", "number", "page_id", "record", "digest", "payload_bytes"])
        if out:
            out.write(engine.flush())
            out.close()

    records = pages.mapInArrow(
        write, "archive string, number long, page_id long, record string, digest string, payload_bytes long")
    records.write.parquet(f"{folder}/records")
    return pages.sparkSession.read.parquet(f"{folder}/records")


def find_revisits(records: DataFrame) -> DataFrame:
    """Per archive, its records that repeat a payload: their numbers and the record that they revisit.

    The record with the smallest page id holds the payload; a record without
    a page id does so only if all have none.
    """
    order = F.struct(F.col("page_id").isNull(), "page_id", "record")
    holders = (records.where(F.col("payload_bytes") >= MIN_SHARED_BYTES).groupBy("digest")
               .agg(F.min(order)["record"].alias("holder"), F.count(F.lit(1)).alias("copies"))
               .where("copies > 1").select("digest", "holder"))
    repeats = (records.join(holders, "digest").where("record != holder")
               .groupBy("archive").agg(F.collect_list(F.struct("number", "holder")).alias("revisits")))
    return records.select("archive").distinct().join(repeats, "archive", "left")


def store_pages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                html_col: str = "html") -> DataFrame:
    """Write every page as a WARC record in normalised, indexed archives; returns their paths.

    A null page is an empty payload; a null URL leaves the field out.  Repeated
    rows are records of their own, of which one holds the payload.  Other
    columns are ignored, and an empty table gives no archives.
    """
    spark = pages.sparkSession
    named = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                         F.col(html_col).alias("html"))
    records = write_archives(named, f"{folder}/streams")

    def normalise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for archive, revisits in zip(frame["archive"], frame["revisits"], strict=True):
                target = f"{folder}/{archive}-{uuid.uuid4().hex[:8]}.warc.gz"
                repeated = {} if revisits is None else {r["number"]: r["holder"] for r in revisits}
                normalise_archive(f"{folder}/streams/{archive}.warc.gz", target, repeated)
                yield pd.DataFrame({"archive": [archive], "path": [target]})

    todo = find_revisits(records)
    todo = todo.repartitionByRange(max(1, records.select("archive").distinct().count()), "archive")
    done = todo.mapInPandas(normalise, "archive string, path string").collect()
    delete_own_files([f"{folder}/streams/{r['archive']}.warc.gz" for r in done])
    return spark.createDataFrame([(r["path"],) for r in done], "path string").repartitionByRange(
        max(1, len(done)), "path")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of normalised archives, each fetched by its offset in the index.

    A response's size and digest are computed from its payload, a revisit's
    come from its headers.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for frame in frames for p in frame["path"]):
            with open_read(f"{path}.idx") as source:
                members = [line.split("\t") for line in source.read().decode().splitlines()]
            rows = []
            with open_read(path) as source:
                for offset, size, _ in members:
                    source.seek(int(offset))
                    fields, block = next(parse_records(iter([zlib.decompress(source.read(int(size)), 31)])))
                    head, _, payload = block.partition(b"\r\n\r\n")
                    kind = fields["WARC-Type"]
                    if kind == "response":
                        length, digest = len(payload), hashlib.sha256(payload).hexdigest()
                    else:
                        length = int(re.search(rb"Content-Length: (\d+)", head)[1])
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    rows.append((page_of(fields["WARC-Record-ID"]), length, digest, kind,
                                 page_of(fields.get("WARC-Refers-To")), fields.get("WARC-Target-URI")))
            frame = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type",
                                                "refers_to", "url"])
            yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    return archives.mapInPandas(read, READ_BACK)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the whole ``pages`` table and read the archives back."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return read_archives(store_pages(pages, new_work_dir(spark, "warc")))
