"""Archive packages: an exact round trip, ZIP directories of both kinds, and revisit records."""

from __future__ import annotations

import hashlib
import io
import zipfile

import pytest

from stoplens.llm import archives
from stoplens.runtime import fresh_dir


def test_pages_round_trip(spark):
    long, other = "<p>é</p>" * 200, "x" * 1000
    rows = [(1, "http://a/ b\n", long), (2, None, long), (3, "http://c", "short"), (4, "u", "short"), (5, "u", None), (None, "v", other), (9, "w", other), (7, "w", other), (8, "", "y" * 300_000), (6, "é\r\n\r\n", "a\r\n\r\nb\n")]
    path = fresh_dir(spark, "archives")
    archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), path)
    got = {r.page_id: r for r in archives.read_archives(spark, path).collect()}
    assert len(got) == len(rows)
    refers = {1: 2, 7: 9}
    for page, _, html in rows:
        payload, r = (html or "").encode(), got[page]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", refers[page]) if page in refers else ("response", None))
        assert r.payload == (None if page in refers else payload)


def test_no_pages(spark):
    path = fresh_dir(spark, "archives")
    archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert archives.read_archives(spark, path).count() == 0


@pytest.mark.parametrize("count", [3, 66_000])
def test_directories_with_and_without_zip64(count):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        for i in range(count):
            package.writestr(f"f{i}", str(i))
        with package.open("wide", "w", force_zip64=True) as file:
            file.write(b"wide")
        package.comment = b"a comment"
    data = out.getvalue()
    members = archives.zip_members(lambda offset, length: data[offset : offset + length], len(data))
    assert [data[m.offset : m.offset + m.length] for m in members] == [*(str(i).encode() for i in range(count)), b"wide"]


def test_compressed_members_are_refused():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr("f", "x" * 100)
    data = out.getvalue()
    with pytest.raises(ValueError, match="compressed"):
        archives.zip_members(lambda offset, length: data[offset : offset + length], len(data))
