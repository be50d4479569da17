"""Web archives: pages written as WARC records, and archives read back even where they are damaged.

Every record lies in a gzip member of its own. The reader also takes records that are not
compressed. Where a record fails a check, it searches for the next gzip member or version
line from which a whole record can be read, goes on there, and reports the bytes between.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.common import BROADCAST_MAX_ROWS
from contrail.session import checkpoint_root, work_dir
from contrail.sources.tables import read_table

# Pages with equal payloads of so many bytes are stored once.
REVISIT_BYTES = 100
# A task starts another archive after so many bytes.
ARCHIVE_BYTES = 1 << 30
# Parts into which pages with the same payload are dealt.
SALTS = 16
# Bytes read at once, and the longest header.
CHUNK = 1 << 18
LONGEST_HEADER = 1 << 20
# Bytes of payload that are handed on together.
BATCH_BYTES = 1 << 24

GZIP_START = b"\x1f\x8b\x08"
RECORD_START = re.compile(rb"\x1f\x8b\x08|WARC/[0-9]")
BLOCK_END = b"\r\n\r\n"
UNSAFE = re.compile("[\0-\x20\x7f]")


class DamagedRecord(Exception):
    """A record that fails a check."""


def format_record(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """A page as a response record or, with ``refers_to``, as a revisit record without the payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date}
    if uri is not None:
        fields["WARC-Target-URI"] = UNSAFE.sub(lambda c: f"%{ord(c[0]):02X}", uri)
    fields["WARC-Payload-Digest"] = f"sha256:{digest}"
    if refers_to:
        fields["WARC-Refers-To"] = f"<{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    else:
        block += payload
    fields |= {"WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
               "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + BLOCK_END


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` as compressed archives under ``folder``; returns ``path``, ``records`` and ``bytes`` of each.

    ``pages`` has ``record_id``, ``uri``, ``payload`` (text), ``digest`` (SHA-256) and
    ``refers_to``, the record that already holds the payload, or NULL. A task that runs again
    writes files of its own, and only those in the returned table count. ``folder`` must lie
    where executors can write to it through pyarrow.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root)
        name = f"pages-{TaskContext.get().partitionId():05d}-{TaskContext.get().taskAttemptId()}"
        written, out = [], None
        for batch in batches:
            for page in batch.itertuples(index=False):
                if out is None:
                    archive = f"{name}-{len(written)}.warc.gz"
                    written.append([f"{folder}/{archive}", 0, 0])
                    out = files.open_output_stream(f"{root}/{archive}", compression=None)
                record = format_record(page.record_id, page.uri, page.payload.encode(), page.digest, page.refers_to, date)
                written[-1][1] += 1
                written[-1][2] += out.write(gzip.compress(record, 5))
                if written[-1][2] >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pd.DataFrame(written, columns=["path", "records", "bytes"])

    checkpoint_root(pages.sparkSession)
    return pages.select("record_id", "uri", "payload", "digest", "refers_to").mapInPandas(
        write, "path string, records long, bytes long").checkpoint()


def digest_matches(stated: str, data: bytes) -> bool:
    """Whether a digest such as ``sha1:…``, in base 16 or 32, fits the data; unknown kinds do."""
    kind, _, value = stated.partition(":")
    if kind.lower() not in ("md5", "sha1", "sha256", "sha512"):
        return True
    found = hashlib.new(kind.lower(), data)
    return value.lower() in (found.hexdigest(), b32encode(found.digest()).decode().lower().rstrip("="))


def parse_fields(lines: bytes) -> dict[str, str]:
    """Header fields by their lower-case name, without the angle brackets around ids."""
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip().strip("<>") for name, _, value in pairs}


def read_plain(file, start: int) -> tuple[dict, int]:
    """The record at ``start`` of an uncompressed ``file`` and the place after it."""
    file.seek(start)
    head = file.read(CHUNK)
    if not re.match(rb"WARC/[0-9]", head):
        raise DamagedRecord("no version line")
    while (size := head.find(b"\r\n\r\n")) < 0:
        more = file.read(CHUNK)
        if not more or len(head) > LONGEST_HEADER:
            raise DamagedRecord("no end of header")
        head += more
    fields = parse_fields(head[:size].partition(b"\r\n")[2])
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        raise DamagedRecord("no length")
    first, length = start + size + 4, int(fields["content-length"])
    # Look at the end first: a damaged length must not fill the memory.
    file.seek(first + length)
    if file.read(4) != BLOCK_END:
        raise DamagedRecord("no end of record")
    file.seek(first)
    block = file.read(length)
    if not digest_matches(fields.get("warc-block-digest", ""), block):
        raise DamagedRecord("wrong digest")
    record = {"record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"),
              "uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
              "digest": fields.get("warc-payload-digest"), "full_bytes": length, "payload": block}
    if fields.get("content-type", "").startswith("application/http"):
        http, _, record["payload"] = block.partition(b"\r\n\r\n")
        stated = parse_fields(http).get("content-length", "")
        record["full_bytes"] = int(stated) if re.fullmatch("[0-9]{1,18}", stated) else len(record["payload"])
    if record["record_type"] == "revisit":
        record["payload"] = None
    return record, first + length + 4


def read_member(file, start: int) -> tuple[list[dict], int]:
    """The records in the gzip member at ``start`` and the place after it. The member is held in memory."""
    file.seek(start)
    unpack, parts, end = zlib.decompressobj(31), [], start
    while not unpack.eof:
        chunk = file.read(CHUNK)
        if not chunk:
            raise DamagedRecord("cut off")
        end += len(chunk)
        try:
            parts.append(unpack.decompress(chunk))
        except zlib.error as error:
            raise DamagedRecord("damaged compression") from error
        if len(parts) == 1 and not parts[0].startswith(b"WARC/"[:len(parts[0])]):
            raise DamagedRecord("no version line")
    data, records, at = BytesFile(b"".join(parts)), [], 0
    while at < len(data.data):
        record, at = read_plain(data, at)
        records.append(record)
    return records, end - len(unpack.unused_data)


class BytesFile:
    """Bytes that are read like a file, without a copy of the whole."""

    def __init__(self, data: bytes):
        self.data, self.at = data, 0

    def seek(self, at: int) -> None:
        self.at = at

    def read(self, size: int) -> bytes:
        found = self.data[self.at:self.at + size]
        self.at += len(found)
        return found


def next_start(file, at: int, size: int) -> int:
    """The next place from ``at`` on where a gzip member or a version line may start; ``size`` if there is none."""
    while at < size:
        file.seek(at)
        chunk = file.read(CHUNK)
        if found := RECORD_START.search(chunk):
            return at + found.start()
        if len(chunk) < CHUNK:
            break
        # A start may lie across the border of two chunks.
        at += len(chunk) - 8
    return size


def salvage(file, size: int) -> Iterator[dict]:
    """All records of an archive that pass their checks, and the gaps between them, in order.

    Every row has ``start`` and ``end``, the bytes it covers; gaps also have a ``reason``, the
    first check that failed. A whole record inside a damaged one counts as a record.
    """
    at, lost, reason = 0, None, None
    while at < size:
        try:
            file.seek(at)
            if file.read(len(GZIP_START)) == GZIP_START:
                records, end = read_member(file, at)
            else:
                record, end = read_plain(file, at)
                records = [record]
        except DamagedRecord as error:
            if lost is None:
                lost, reason = at, str(error)
            at = next_start(file, at + 1, size)
            continue
        if lost is not None:
            yield {"start": lost, "end": at, "reason": reason}
            lost = None
        for record in records:
            yield {"start": at, "end": end, **record}
        at = end
    if lost is not None:
        yield {"start": lost, "end": size, "reason": reason}


COLUMNS = {"path": "string", "start": "long", "end": "long", "record_type": "string", "record_id": "string",
           "uri": "string", "refers_to": "string", "digest": "string", "full_bytes": "long", "payload": "binary",
           "reason": "string"}


def read_archives(archives: DataFrame) -> DataFrame:
    """Records and gaps of the archives at ``path``, as ``salvage`` finds them; a gap has a ``reason``.

    ``full_bytes`` is the length of the payload, which revisit records state but don't hold.
    One task reads an archive, record by record.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                files, name = FileSystem.from_uri(path)
                rows, held = [], 0
                with files.open_input_file(name) as file:
                    for row in salvage(file, file.size()):
                        rows.append(row)
                        held += len(row.get("payload") or b"")
                        if held > BATCH_BYTES or len(rows) == 10_000:
                            yield frame(rows, path)
                            rows, held = [], 0
                yield frame(rows, path)

    def frame(rows: list[dict], path: str) -> pd.DataFrame:
        found = pd.DataFrame(rows, columns=list(COLUMNS), dtype=object)
        return found.assign(path=path, full_bytes=found["full_bytes"].astype("Int64"))

    return archives.select("path").repartition(max(1, archives.count())).mapInPandas(
        read, ", ".join(f"{name} {kind}" for name, kind in COLUMNS.items()).replace("end long", "`end` long"))


def with_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``html``) as records, in which equal payloads refer to that of the smallest id."""
    text = F.coalesce("html", F.lit(""))
    records = pages.select("page_id", F.col("url").alias("uri"), text.alias("payload"), F.sha2(text, 256).alias("digest"))
    repeated = (records.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
                .select("digest", "first").checkpoint())
    if repeated.count() <= BROADCAST_MAX_ROWS:
        joined = records.join(F.broadcast(repeated), "digest", "left")
    else:
        salted = repeated.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        joined = records.withColumn("salt", F.pmod(F.xxhash64("page_id", "uri"), F.lit(SALTS)).cast("int")).join(
            salted, ["digest", "salt"], "left")
    name = lambda column: F.concat(F.lit("urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")))
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    return joined.select(name("page_id").alias("record_id"), "uri", "payload", "digest",
                         F.when(revisit, name("first")).alias("refers_to"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store all pages in web archives, read these back and return what they hold of every page.

    A NULL page is an empty one. Bytes that can't be read are logged in a table beside the archives.
    """
    folder = work_dir(spark, "archives")
    archives = write_archives(with_revisits(read_table(spark, base_dir, "pages")), f"{folder}/pages")
    page = lambda column: F.regexp_extract(column, r"\Aurn:page:(-?[0-9]+)\z", 1).try_cast("long")
    revisit = F.col("record_type") == "revisit"
    found = read_archives(archives).select(
        page("record_id").alias("page_id"),
        F.when(revisit, F.col("full_bytes")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.replace("digest", F.lit("sha256:"), F.lit(""))).otherwise(F.sha2("payload", 256))
        .alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"), "path", "start", "end", "reason").checkpoint()
    found.where("reason is not null").select("path", "start", "end", "reason").write.parquet(f"{folder}/gaps")
    return found.where("reason is null").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
