"""The exported search index as a data source, on documents made up for the test."""

from __future__ import annotations

import json

from shoplens.sources import index_export
from shoplens.sources.index_export import IndexExportReader, read_index_day


def _export(root, day, docs):
    folder = root / f"search-{day}"
    folder.mkdir()
    (folder / "part-0.json").write_text("\n".join(docs) + "\n", encoding="utf-8")


def _doc(number, tags, day):
    return json.dumps({"doc_id": number, "message": f"m{number} 豆浆", "tags": tags, "source": f"hits.{day.replace('-', '.')}"}, ensure_ascii=False)


def test_one_day_of_one_tag(spark, tmp_path):
    day = "2026-03-15"
    _export(tmp_path, day, [_doc(1, ["hits", "x"], day), _doc(2, ["hits2"], day), _doc(3, None, day), "{broken hits", "[\"hits\"]", _doc(4, ["hits"], "2026-03-14")])
    _export(tmp_path, "2026-03-14", [_doc(5, ["hits"], day)])
    read = lambda day, index="search": sorted(map(tuple, read_index_day(spark, str(tmp_path), index, "hits", day).collect()))
    assert read(day) == [(1, "m1 豆浆")]
    assert read("2026-03-20") == [] and read(day, "other") == []


def test_slices_read_every_line_once(tmp_path, monkeypatch):
    _export(tmp_path, "2026-03-15", [_doc(i, ["hits"] * (i % 5 + 1), "2026-03-15") for i in range(200)])
    for size in (50, 97, 1000, 1 << 20):
        monkeypatch.setattr(index_export, "SLICE_BYTES", size)
        reader = IndexExportReader(str(tmp_path), "search", "", "hits")
        ids = [i for part in reader.partitions() for batch in reader.read(part) for i in batch["doc_id"].to_pylist()]
        assert ids == list(range(200))
