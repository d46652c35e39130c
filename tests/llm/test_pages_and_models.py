"""Archives and URL rules on invented rows; held-out accuracy of the text classifiers."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from skyframes.llm import quality_model, toxicity, url_rules, warc


@pytest.mark.parametrize("split_bytes", [50, 700, 1 << 20])
def test_archives_round_trip(spark, tmp_path, split_bytes):
    rows = [(1, "http://a", b"same"), (2, None, b"same"), (2, "http://b\nc", b"same"), (3, "http://d", b""), (4, "http://e", b""),
            (None, "http://f", b"alone"), (None, "http://g", b"same"), (5, "http://h", "long é ".encode() * 9000 + b"\x1f\x8b\x08")]
    pages = spark.createDataFrame(rows, "page_id long, url string, payload binary").repartition(2)
    got = warc.read(warc.write(pages, str(tmp_path)), split_bytes).drop("record_id").collect()
    last = {b"same": 2, b"": 4, b"alone": None, rows[-1][2]: 5}
    want = []
    for page, url, payload in rows:
        revisit = last[payload] != page
        want.append((page, url and url.replace("\n", "%0A"), "revisit" if revisit else "response", last[payload] if revisit else None,
                     len(payload), warc.digest(payload), None if revisit else payload))
    plain = lambda r: repr(tuple(bytes(x) if isinstance(x, bytearray) else x for x in r))
    assert sorted(map(plain, got)) == sorted(map(plain, want))


def _member(kind, name, body):
    return gzip.compress(f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\nContent-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n")


@pytest.mark.parametrize("split_bytes", [60, 1 << 20])
def test_foreign_and_damaged_archives(spark, tmp_path, split_bytes):
    page = b"HTTP/1.1 200 OK\r\n\r\n" + bytes(range(256)) * 40
    members = [_member("warcinfo", "<urn:uuid:1>", b"software: other"), _member("response", "<urn:uuid:2>", page),
               _member("response", "<urn:uuid:3>", page), _member("response", "<urn:uuid:4>", page)]
    members[2] = members[2][:90] + b"\xff" * 30 + members[2][120:]  # deliberately damaged
    members.append(members[1][:-60])  # and cut short
    (tmp_path / "a.gz").write_bytes(b"".join(members))
    files = spark.createDataFrame([(f"{tmp_path}/a.gz", sum(map(len, members)))], "path string, size long")
    got = {r["record_id"]: (r["record_type"], r["payload_bytes"], r["page_id"]) for r in warc.read(files, split_bytes).collect()}
    at = [sum(map(len, members[:k])) for k in range(5)]
    assert got == {"<urn:uuid:1>": ("warcinfo", 15, None), "<urn:uuid:2>": ("response", 10240, None), "<urn:uuid:4>": ("response", 10240, None),
                   f"{tmp_path}/a.gz@{at[2]}": ("damaged", 0, None), f"{tmp_path}/a.gz@{at[4]}": ("damaged", 0, None)}


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, payload binary")
    assert warc.read(warc.write(pages, str(tmp_path))).count() == 0
    assert url_rules.judge_urls(pages.select("url", *url_rules.split_url())).count() == 0


def test_url_rules(spark):
    cases = {
        "http://x.ORG/a": ("org/", "allow"), "http://www.example.org/es/1?q": ("example.org/es/", "block"),
        "https://example.org/en/123": ("example.org/en/1", "block"), "http://badexample.org/es/": ("org/", "allow"),
        "http://a.com/de/x": ("com/de/", "block"), "http://a.com/dex": (None, "allow"), "http://a.org": (None, "allow"),
        "http://a.net/casino/1": (None, "block"), "http://a.net/casinos": (None, "allow"), "no scheme": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(u,) for u in cases], "url string").select("url", *url_rules.split_url())
    found = {(r["host"], r["path"]): (r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages).collect()}
    for row in pages.collect():
        assert found.get((row["host"], row["path"]), (None, "allow")) == cases[row["url"]], row


@pytest.mark.parametrize("model, label, least", [(quality_model, "quality", 0.95), (toxicity, "toxic", 0.95)])
def test_held_out_accuracy(spark, model, label, least):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col(label).alias("label"))
    scored = model.document_scores(spark, root).join(labels, "doc_id").where("held_out")
    right = scored.agg(F.avg((F.col("predicted") == F.col("label")).cast("int"))).first()[0]
    assert right >= least
