"""Shards within their limit, and archives read back."""

import hashlib
import io

from restock.llm import sharding, warc


def test_shards_keep_their_limit(documents):
    rows = [(k, "é" * (k % 50)) for k in range(2000)] + [(7, "x" * 60)] * 300 + [(None, "y" * 40)] * 300 + [(9000, "z" * 5000), (9001, None)]
    found = sharding.shards(documents(rows), limit=1000).toPandas()
    assert len(found) == len(rows) and found.n_bytes.sum() == sum(len((t or "").encode()) for _, t in rows)
    sizes = found.groupby("shard").agg(size=("n_bytes", "sum"), said=("shard_bytes", "max"), rows=("n_bytes", "size"))
    assert (sizes["size"] == sizes.said).all()
    assert ((sizes["size"] <= 1000) | (sizes.rows == 1)).all()
    names = sorted(sizes.index)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:], strict=False))
    parents = found.groupby(found.shard.str[:-1]).n_bytes.sum()
    assert all(parents[n[:-1]] + sum(s for m, s in sizes["size"].items() if m[:-1] != n[:-1] and m.startswith(n[:-1])) > 1000 for n in names)


def test_no_documents_have_no_shards(documents):
    assert sharding.shards(documents([])).count() == 0


def test_archives_read_back(spark, tmp_path):
    long = "<p>" + "ä" * 800
    rows = [(k, f"http://site.example/{k}\r\n", f"<html>{k}" * (k % 90)) for k in range(400)]
    rows += [(k, None, long) for k in range(500, 520)] + [(600, "u", "short"), (601, "u", "short"), (602, "u", None), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    found = warc.read(warc.write(warc.classify(pages), str(tmp_path / "archives"))).collect()
    want = {
        (None if i is None else str(i), len(p), hashlib.sha1(p).hexdigest(), *(("revisit", "519") if h == long and i != 519 else ("response", None)))
        for i, _, h in rows
        for p in [(h or "").encode()]
    }
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == want
    assert len(found) == len(rows)
    assert warc.read(warc.write(warc.classify(pages.limit(0)), str(tmp_path / "none"))).count() == 0


def test_an_archive_is_a_dictionary_and_one_frame_for_each_record():
    records = [warc.record(k, "u", b"<html>" + b"text %d " % k * 200, hashlib.sha1(b"").digest(), None, "2026-01-01T00:00:00Z") for k in range(60)]
    out = io.BytesIO()
    assert warc.write_archive(out, records[:40], iter(records[40:])) == len(out.getvalue())
    assert out.getvalue()[:4] == (0x184D2A5D).to_bytes(4, "little")
    assert out.getvalue().count(b"\x28\xb5\x2f\xfd") == 60
    out.seek(0)
    assert [h["WARC-Record-ID"] for h, _ in warc.read_archive(out)] == [f"<urn:page:{k}>" for k in range(60)]
