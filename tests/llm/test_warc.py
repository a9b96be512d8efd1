"""Archives: exact round trip, revisits and refusal of damaged records."""

from __future__ import annotations

import gzip
import hashlib
import io

import pytest

from ledgerflow.llm.warc import members, parse, read_archives, record, write_archives
from ledgerflow.sources.lake import Lake


def test_pages_come_back_whole(spark):
    long_page = "<p>Größe</p>" * 30
    rows = [(3, "http://a/ b", long_page), (1, "http://a\r\nX: y", long_page), (2, None, long_page), (4, "u", "short"),
            (5, "u", "short"), (6, "u", None), (7, "u", ""), (None, "u", "x" * 5), (8, "u", "\r\n\r\n" * 99_999)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in read_archives(write_archives(pages, Lake.for_session(spark))).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        payload = (html or "").encode()
        got = found[page_id]
        assert (got.payload_bytes, got.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        revisit = page_id in (2, 3)
        assert (got.record_type, got.refers_to) == (("revisit", 1) if revisit else ("response", None))
        assert got.payload == (None if revisit else payload)
    assert found[1].url == "http://a%0D%0AX:%20y" and found[2].url is None


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(pages, Lake.for_session(spark))).count() == 0


def test_members_are_plain_gzip_and_damage_is_noticed():
    one, two = record(1, "u", b"a" * 200_000, None, "2020-01-01T00:00:00Z"), record(2, None, b"b", 1, "2020-01-01T00:00:00Z")
    inflated = list(members(io.BytesIO(one + two)))
    assert b"".join(inflated) == gzip.decompress(one + two) and len(inflated) == 2
    with pytest.raises(ValueError, match="ends inside"):
        list(members(io.BytesIO(one + two[:-9])))
    with pytest.raises(ValueError, match="digest"):
        parse(inflated[0].replace(b"aaab", b"aaac").replace(b"aaaa\r", b"aaac\r"))  # deliberately corrupted
    with pytest.raises(ValueError, match="length"):
        parse(inflated[0][:-5])
