import hashlib
import io

import pytest
import zstandard

from hirelens.llm import archives
from hirelens.llm.archives import read_archives, read_record, write_archives
from hirelens.session import scratch_path


@pytest.mark.parametrize("frame,bundle", [(1 << 18, 8 << 20), (500, 2000)])
def test_round_trip(spark, monkeypatch, frame, bundle):
    monkeypatch.setattr(archives, "FRAME_BYTES", frame)
    monkeypatch.setattr(archives, "BUNDLE_BYTES", bundle)
    pages = [(i, f"http://x/{i}\r\n", f"<p>é {i % 7}\r\n\r\n" + "z" * (i % 7) * 40) for i in range(60)]
    pages += [(60, None, None), (61, "u", ""), (62, "u", "y" * 300_000), (None, "u", "y" * 300_000), (0, *pages[0][1:])]
    path = scratch_path(spark, "archives")
    df = spark.createDataFrame(pages, "page_id int, url string, html string").selectExpr("*", "1 as digest")
    write_archives(df, path, "2026-01-01T00:00:00Z")
    got = sorted(map(tuple, read_archives(spark, path).collect()), key=str)
    expected = []
    for i, _, html in pages:
        data = (html or "").encode()
        same = [j for j, _, h in pages if h == html and j is not None]
        first = min(same) if len(data) >= 100 and len(same) else i
        revisit = first != i
        expected.append((None if i is None else str(i), "revisit" if revisit else "response",
                         str(first) if revisit else None, hashlib.sha256(data).hexdigest(), len(data),
                         None if revisit else data))
    assert got == sorted(expected, key=str)

    files = [bytes(r.content) for r in spark.read.format("binaryFile").load(path).where("length > 0").collect()]
    found = [r for r in (read_record(f, "62") for f in files) if r]
    assert len(found) == 1 and found[0]["payload"] == b"y" * 300_000
    # Any Zstandard reader gets all records of a bundle in one stream.
    text = b"".join(zstandard.ZstdDecompressor().stream_reader(io.BytesIO(f), read_across_frames=True).read()
                    for f in files)
    assert text.count(b"WARC/1.1\r\n") == len(pages)


def test_empty_table(spark):
    path = scratch_path(spark, "archives")
    write_archives(spark.createDataFrame([], "page_id int, url string, html string"), path, "2026-01-01T00:00:00Z")
    assert read_archives(spark, path).collect() == []
