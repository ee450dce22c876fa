import hashlib
import io

import pytest
import zstandard

from monthwise.llm import warc as w

PAGE = "page_id bigint, url string, html string, digest string"


def archived(spark, pages, folder):
    written = w.write_archives(w.page_records(pages), str(folder))
    return w.read_archives(spark.createDataFrame(written.collect(), written.schema))


def test_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 400
    rows = [(i, f"http://example.com/{i}", f"<html>page {i} {'x' * i}</html>", "x") for i in range(300)]
    rows += [(1000, "http://e.com/a b\r\nX: y", long, None), (1001, None, long, None), (1002, "u", long, None), (1003, "u", None, None), (1004, "u", "", None), (1002, "u", long, None), (None, "u", "z", None)]
    found = archived(spark, spark.createDataFrame(rows, PAGE), tmp_path).collect()
    assert len(found) == len(rows) and all(r.problem is None for r in found)
    expected = sorted((f"urn:page:{'none' if i is None else i}", len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest()) for i, _, h, _ in rows)
    assert sorted((r.record_id, r.payload_bytes, r.payload_digest) for r in found) == expected
    assert {r.record_id: r.refers_to for r in found if r.record_type == "revisit"} == {"urn:page:1000": "urn:page:1002", "urn:page:1001": "urn:page:1002"}
    assert archived(spark, spark.createDataFrame([], PAGE), tmp_path).count() == 0


def test_damaged_records_are_named():
    good = w.record("urn:page:1", "u", b"payload", None)
    assert w.parsed(good)[-1] is None
    assert w.parsed(good.replace(b"payload", b"pAyload"))[-1] == "payload digest"
    assert w.parsed(good.replace(b"payload", b"pay"))[-1] == "record length"
    assert w.parsed(good.replace(b"WARC/1.1", b"WARC/9"))[-1] == "headers"
    assert w.parsed(b"")[-1] == "headers"


def test_frames_with_a_compressed_dictionary_and_a_cut_archive():
    texts = [f"record {i} with the same words again and again {i * i}".encode() * 3 for i in range(500)]
    shared = w.dictionary(texts)
    assert shared
    packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(shared))
    packed = zstandard.compress(shared)
    data = w.struct.pack("<II", w.DICTIONARY_FRAME, len(packed)) + packed + b"".join(map(packer.compress, texts))
    assert list(w.frames(io.BytesIO(data))) == texts
    with pytest.raises(ValueError, match="inside a record"):
        list(w.frames(io.BytesIO(data[:-3])))
