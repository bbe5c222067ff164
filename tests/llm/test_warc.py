"""WARC archives: round trips, revisits, digests and damaged records."""

import gzip
from hashlib import sha256

from eventsieve.llm import warc

PAGE = "<p>" + "long enough to be shared " * 9


def records(spark, pages, folder, **options):
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, refers_to int, first string")
    archives = warc.write_archives(warc.page_captures(frame), str(folder), **options)
    return archives, warc.read_archives(archives).filter("record_type IS NULL OR record_type != 'warcinfo'").collect()


def test_pages_come_back_whole(spark, tmp_path):
    odd = [None, "", "short", "short", "é漢\r\n\r\nWARC/1.1\r\n", "x" * 3_000_000, PAGE, PAGE, PAGE, "\x1f\x08" * 99]
    pages = [(i, "http://a.example/\r\nX: 1 é" if i % 2 else None, html, 1, "a") for i, html in enumerate(odd)]
    pages += [(6, None, PAGE, 1, "a"), (None, None, PAGE, 1, "a")]
    archives, found = records(spark, pages, tmp_path / "a", archive_bytes=2000)
    assert sum(row.records for row in archives.collect()) == len(pages) == len(found)
    assert all(row.problem is None for row in found)
    html = {f"urn:page:{'' if page is None else page}": (text or "").encode() for page, _, text, *_ in pages}
    for row in found:
        payload = html[row.record_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), sha256(payload).hexdigest())
        later = row.record_id in ("urn:page:7", "urn:page:8", "urn:page:")
        assert (row.record_type, row.refers_to) == (("revisit", "urn:page:6") if later else ("response", None))
        assert row.payload == (None if later else payload)
        assert row.target_uri in (None, "http://a.example/%0D%0AX:%201%20%C3%A9")


def test_each_record_is_a_member_of_its_own(spark, tmp_path):
    archives, found = records(spark, [(i, "http://a.example", f"{PAGE} {i}", 1, "a") for i in range(5)], tmp_path / "a")
    for row in archives.collect():
        packed = open(row.path, "rb").read()
        assert packed.count(warc.GZIP_START) >= row.records + 1
        assert gzip.decompress(packed).count(b"WARC/1.1\r\n") == row.records + 1


def test_damage_costs_one_record(spark, tmp_path):
    row = {"target_uri": None, "refers_to": None, "payload_bytes": 4}
    made = [warc.capture({**row, "record_id": f"r{i}", "payload": b"text", "payload_digest": sha256(b"text").hexdigest()}, "2025-01-01T00:00:00Z") for i in range(5)]
    wrong = warc.capture({**row, "record_id": "wrong", "payload": b"text", "payload_digest": "0" * 64}, "2025-01-01T00:00:00Z")
    broken = bytearray(made[1])
    broken[60:70] = b"\xff" * 10
    path = tmp_path / "damaged.warc.gz"
    path.write_bytes(made[0] + broken + made[2] + gzip.compress(b"no record") + wrong + made[3] + made[4][:-30])
    found = warc.read_archives(spark.createDataFrame([(str(path),)], "path string")).collect()
    assert [r.record_id for r in found if r.problem is None] == ["r0", "r2", "r3"]
    problems = [r.problem for r in found if r.problem]
    assert "the payload does not match its digest" in problems and "the archive ends within a record" in problems
    assert any(p.startswith("not a WARC record") for p in problems)


def test_no_pages_give_no_records(spark, tmp_path):
    assert records(spark, [], tmp_path / "a")[1] == []
