"""Archives of pages made up here: exact round trip, equal files for equal pages."""

from __future__ import annotations

import gzip
import hashlib
import os
import random

import pytest

from voltaframe.llm import page_archive

COPY = "<p>the same page</p>" * 10


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    odd = [(900, None, None), (7, "http://a/\r\nb c?ü", "é" * 40_000), (3, "u", COPY), (9, "u", COPY), (None, "u", COPY), (5, "u", "short"), (6, "u", "short"), (6, "u", COPY)]
    return odd + [(i, f"http://host/{i}", "".join(rng.choices("<p>é\r\n\x00 ab", k=rng.randint(0, 400)))) for i in range(20, 90)]


def _archive(spark, rows, folder, partitions, **sizes):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(partitions)
    return page_archive.write_archive(pages.selectExpr("*", "1 as shard", "2 as digest"), folder, **sizes)


def test_pages_come_back_whole(spark, rows, workdir, monkeypatch):
    monkeypatch.setattr(page_archive, "LEAST_SHARDS", 2)
    manifest = _archive(spark, rows, f"{workdir}/pages", 3, file_bytes=2_000)
    # Two shards, each in several files.
    assert manifest.count() > 4
    back = page_archive.read_archive(spark, f"{workdir}/pages").collect()
    expected = []
    for page, _, html in rows:
        content = (html or "").encode()
        revisit = html == COPY and page != 3
        expected.append(
            (str(page) if page else None, "revisit" if revisit else "response", len(content), hashlib.sha256(content).hexdigest())
            + (("3", None) if revisit else (None, content))
        )
    got = [(r.record_id, r.record_type, r.payload_bytes, r.payload_digest, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in back]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert {r.url for r in back if r.record_id == "7"} == {"http://a/%0D%0Ab%20c?%C3%BC"}


def test_files_depend_on_the_pages_alone(spark, rows, workdir):
    contents = []
    for partitions in (1, 5):
        folder = f"{workdir}/{partitions}"
        names = [r.file for r in _archive(spark, rows, folder, partitions, file_bytes=3_000).collect()]
        contents.append({n: open(f"{folder}/{n}", "rb").read() for n in names})
        assert {n for n in os.listdir(folder) if n.endswith(".gz")} == set(names)
    assert contents[0] == contents[1]
    ids = [line for n in sorted(contents[0]) for line in gzip.decompress(contents[0][n]).split(b"\r\n") if line.startswith(b"WARC-Record-ID: <urn:record:")]
    numbers = [int(line[28:-1]) for line in ids if line[28:-1].isdigit()]
    assert numbers == sorted(numbers)


def test_an_archive_is_not_overwritten_and_can_be_empty(spark, workdir):
    assert _archive(spark, [], f"{workdir}/none", 1).isEmpty()
    assert page_archive.read_archive(spark, f"{workdir}/none").collect() == []
    with pytest.raises(FileExistsError):
        _archive(spark, [], f"{workdir}/none", 1)


def test_files_outside_the_manifest_and_damage_are_noticed(spark, workdir):
    manifest = _archive(spark, [(1, "u", COPY)], f"{workdir}/a", 1)
    open(f"{workdir}/a/pages-000009-00000.warc.gz", "wb").write(b"left by a stopped run")
    assert page_archive.read_archive(spark, f"{workdir}/a").count() == 1
    path = f"{workdir}/a/{manifest.first().file}"
    damaged = gzip.decompress(open(path, "rb").read()).replace(b"same", b"sane", 1)
    open(path, "wb").write(gzip.compress(damaged))
    with pytest.raises(Exception, match="damaged"):
        page_archive.read_archive(spark, f"{workdir}/a").collect()
