import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from haulmetrics.llm import warc

HTML = [None, "", "<p>hällo</p>", "<p>hällo</p>", "a\r\n\r\nb", "WARC/1.1\r\n\r\n", "x" * 3_000_000, "<p>hällo</p>"]


def pages(spark, html):
    rows = [(i, f"https://example.com/{i}?q=a b\r\nX: 1" if i % 3 else None, text, 1) for i, text in enumerate(html)]
    return spark.createDataFrame(rows, "page_id bigint, url string, html string, first int")


def test_records_read_back_and_copies_refer_to_the_first(spark, folder):
    index = warc.write_archives(warc.with_revisits(pages(spark, HTML)), folder)
    rows = {r.page_id: r for r in warc.read_records(index, folder).collect()}
    assert len(rows) == len(HTML)
    for i, text in enumerate(HTML):
        payload, first = (text or "").encode(), min(k for k, t in enumerate(HTML) if (t or "") == (text or ""))
        assert rows[i].payload_bytes == len(payload)
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (rows[i].record_type, rows[i].refers_to) == (("response", None) if first == i else ("revisit", first))
        assert bytes(rows[i].payload) == (payload if first == i else b"")
        assert (rows[i].url is None) == (i % 3 == 0)


def test_small_payloads_can_all_be_stored_and_selections_read_alone(spark, folder):
    index = warc.write_archives(warc.with_revisits(pages(spark, HTML), min_revisit_bytes=5), folder)
    assert {r.page_id for r in index.where("record_type = 'revisit'").collect()} == {3, 7}
    picked = warc.read_records(index.where(F.col("page_id").isin(4, 6)), folder).select("page_id").collect()
    assert sorted(r.page_id for r in picked) == [4, 6]
    assert warc.write_archives(warc.with_revisits(pages(spark, HTML).limit(0)), folder).count() == 0


def test_an_archive_is_a_plain_series_of_gzip_members(spark, tmp_path):
    index = warc.write_archives(warc.with_revisits(pages(spark, HTML).coalesce(1)), f"file://{tmp_path}")
    for name in {r.file for r in index.collect()}:
        text = gzip.decompress((tmp_path / name).read_bytes())
        assert text.startswith(b"WARC/1.1\r\n") and text.endswith(b"\r\n\r\n")
