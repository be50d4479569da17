"""Web archives: exact round trips, and what is left of damaged files. All pages are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import random
from io import BytesIO

import pytest
from pyspark.sql import functions as F

from contrail.llm import warc


def record(n: int, payload: bytes) -> bytes:
    return warc.format_record(f"urn:page:{n}", f"http://x.org/{n}", payload, hashlib.sha256(payload).hexdigest(), None,
                              "2024-01-01T00:00:00Z")


@pytest.mark.parametrize("pack", [gzip.compress, bytes])
def test_untouched_records_survive_damage(pack):
    rng = random.Random(14)
    for _ in range(60):
        payloads = [rng.randbytes(rng.choice([0, 30, 3000])) + b"WARC/1.1\r\n" * (n % 3) for n in range(12)]
        parts = [pack(record(n, payload)) for n, payload in enumerate(payloads)]
        kept = set(range(12))
        for n in rng.sample(range(12), rng.randint(0, 5)):
            kept.discard(n)
            damage = rng.choice(["cut", "drop", "noise", "flip"])
            half = rng.randrange(1, len(parts[n]))
            flipped = bytes([parts[n][half] ^ 0x55])
            parts[n] = {"cut": parts[n][:half], "drop": b"", "noise": rng.randbytes(half),
                        "flip": parts[n][:half] + flipped + parts[n][half + 1:]}[damage]
        data = b"".join(parts)
        rows = list(warc.salvage(BytesIO(data), len(data)))
        found = {int(r["record_id"].split(":")[-1]): r["payload"] for r in rows if "reason" not in r
                 and r["record_id"] and r["record_id"].startswith("urn:page:")}
        assert all(found[n] == payloads[n] for n in kept)
        # Records and gaps cover every byte once.
        assert [r["start"] for r in rows] == [0, *(r["end"] for r in rows[:-1])][:len(rows)]
        assert not rows or rows[-1]["end"] == len(data)


def test_members_with_several_records_and_other_digests_are_read():
    plain = (b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Block-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\n"
             b"Content-Length: 3\r\n\r\nabc\r\n\r\n")
    sha1 = warc.b32encode(hashlib.sha1(b"abc").digest())
    plain = plain.replace(b"VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N", sha1)
    data = gzip.compress(plain + record(1, b"x")) + plain + plain.replace(b"abc", b"abd")
    rows = list(warc.salvage(BytesIO(data), len(data)))
    assert [(r.get("record_type"), r.get("payload"), r.get("reason")) for r in rows] == [
        ("warcinfo", b"abc", None), ("response", b"x", None), ("warcinfo", b"abc", None), (None, None, "wrong digest")]


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_pages_come_back_whole(spark, scratch, monkeypatch, broadcast_rows):
    monkeypatch.setattr(warc, "BROADCAST_MAX_ROWS", broadcast_rows)
    monkeypatch.setattr(warc, "BATCH_BYTES", 5000)
    html = [None, "", "é" * 49, "é" * 50, "WARC/1.1\r\n\r\n" * 20, "x" * 300_000, *(f"page {n % 9} " * 30 for n in range(60))]
    rows = [(n, f"http://x.org/a b\r\n{n}" if n % 5 else None, text) for n, text in enumerate(html * 2)]
    rows += [(None, None, html[5]), rows[4], rows[-1]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    pages.repartition(3).write.parquet(f"{scratch}/pages.parquet")
    first = {}
    for page_id, _, text in rows:
        if len((text or "").encode()) >= 100 and page_id is not None:
            first[text] = min(page_id, first.get(text, page_id))
    expected = []
    for page_id, _, text in rows:
        data, refers_to = (text or "").encode(), first.get(text)
        refers_to = None if refers_to == page_id else refers_to
        expected.append((page_id, len(data), hashlib.sha256(data).hexdigest(),
                         "response" if refers_to is None else "revisit", refers_to))
    assert sorted(map(str, map(tuple, warc.archived_pages(spark, scratch).collect()))) == sorted(map(str, expected))
    texts = warc.read_archives(warc.write_archives(warc.with_revisits(pages), f"file://{scratch}/out")).where(
        "record_type = 'response'").select(F.col("payload").cast("string")).distinct().collect()
    assert {text for text, in texts} == {text or "" for text in html}


def test_no_pages_give_no_archives(spark, scratch):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    assert warc.archived_pages(spark, scratch).count() == 0
