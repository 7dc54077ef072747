"""Archives read back against the pages that were written."""

import gzip
import hashlib

from tessera.llm.web_archives import read_archives, write_archives
from tessera.session import new_work_dir

SCHEMA = "html string, url string, page_id long, payload string"


def test_round_trip(spark):
    long, other = "é" * 700, "WARC/1.1\r\n\r\nContent-Length: 5\r\n" * 60
    pages = {1: long, 2: "short", 3: long, 4: None, 5: "short", 6: other, 7: long, 8: other + "x", 9: "", 10: other}
    rows = [(html, None if i == 4 else f"http://e.org/{i} ä\n", i, "x") for i, html in pages.items()]
    manifest = write_archives(spark.createDataFrame([*rows, (long, "u", None, "")], SCHEMA), new_work_dir(spark, "w")).cache()
    found = read_archives(manifest).collect()
    assert sorted(r["page_id"] for r in found) == sorted(pages)
    for r in found:
        payload = (pages[r["page_id"]] or "").encode()
        original = max(i for i, html in pages.items() if (html or "").encode() == payload)
        revisit = len(payload) >= 1000 and original != r["page_id"]
        assert r["refers_to"] == (original if revisit else None)
        assert r["record_type"] == ("revisit" if revisit else "response")
        assert r["payload"] == (None if revisit else payload)
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
    path = manifest.first()["path"].removeprefix("file:")
    assert gzip.open(path).read(10) == b"WARC/1.1\r\n"


def test_repeated_pages_and_empty_table(spark):
    rows = [("a" * 2000, "u", 5, "")] * 2 + [("b" * 2000, "u", 5, ""), ("a" * 2000, "u", 3, "")]
    found = read_archives(write_archives(spark.createDataFrame(rows, SCHEMA), new_work_dir(spark, "w")))
    assert sorted((r["page_id"], r["record_type"], r["refers_to"]) for r in found.collect()) == [
        (3, "revisit", 5), (5, "response", None), (5, "response", None), (5, "response", None),
    ]
    assert read_archives(write_archives(spark.createDataFrame([], SCHEMA), new_work_dir(spark, "w"))).count() == 0
