"""Frames of WARC bundles; pages built here are made up."""

import random

import pyarrow.fs as pafs
import zstandard

from featurelab.llm.warc import frames, read_records, read_seek_table, with_originals, write_archives

PAGES = "page_id long, url string, html string"


def made_up_pages(spark, n):
    rng = random.Random(n)
    rows = [(k, f"http://a.example/{k}", None if k % 9 == 0 else chr(97 + k % 26) * rng.choice([0, 10, 900, 3000, 20_000])) for k in range(n)]
    return rows, spark.createDataFrame(rows, PAGES).repartition(2)


def opened(uri):
    files, path = pafs.FileSystem.from_uri(uri if uri.startswith("file:") else f"file://{uri}")
    return path, files.open_input_file(path)


def test_frames_hold_several_records_and_bundles_are_plain_zstandard(spark):
    rows, pages = made_up_pages(spark, 150)
    index = write_archives(pages, frame_bytes=8_000, bundle_bytes=2_000)
    places = index.collect()
    assert sorted(p.page_id for p in places) == [r[0] for r in rows]
    assert len({(p.bundle, p.frame) for p in places}) < len(places) / 2 and len({p.bundle for p in places}) > 2
    whole = {row["id"]: data for row in (r.asDict() for r in with_originals(pages).collect()) for data, _ in frames([row])}
    for bundle in {p.bundle for p in places}:
        _, file = opened(bundle)
        sizes = read_seek_table(file)
        file.seek(0)
        data = zstandard.ZstdDecompressor().stream_reader(file.read(), read_across_frames=True).read()
        own = [p for p in places if p.bundle == bundle]
        assert len(data) == sum(size for _, size in sizes) == sum(p.record_bytes for p in own)
        for p in own:
            start = sum(size for _, size in sizes[: p.frame]) + p.record_offset
            assert data[start : start + p.record_bytes] == whole[p.page_id]
            assert p.record_offset + p.record_bytes <= max(8_000, p.record_bytes)


def test_a_record_is_read_from_its_own_frame_alone(spark):
    rows, pages = made_up_pages(spark, 60)
    index = write_archives(pages.coalesce(1), frame_bytes=5_000)
    places = index.collect()
    (bundle,) = {p.bundle for p in places}
    path, file = opened(bundle)
    sizes = read_seek_table(file)
    last = len(sizes) - 1
    # All other frames are deliberately overwritten for this test.
    with open(path, "r+b") as damaged:
        damaged.write(b"\0" * sum(packed for packed, _ in sizes[:last]))
    kept = {p.page_id for p in places if p.frame == last}
    back = read_records(spark, index.where(f"frame = {last}")).collect()
    assert last > 2 and {r.page_id for r in back} == kept
    assert all(r.payload is None or r.payload.decode() == (rows[r.page_id][2] or "") for r in back)


def test_no_pages_give_no_records(spark):
    empty = write_archives(spark.createDataFrame([], PAGES))
    assert empty.count() == 0 and read_records(spark, empty).count() == 0
