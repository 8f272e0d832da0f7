"""Headered CSV reading, re-chunking and gzip shard publishing."""

from __future__ import annotations

import glob
import gzip
import os

import pytest

from clickpath.operators import chunking
from clickpath.sources import versions


def _lines(spark, n, header="k,v"):
    rows = [(7, 1, header)] + [(7, i + 2, f"{i + 1},x{i + 1}") for i in range(n)]
    return spark.createDataFrame(rows, "file_id bigint, line_no bigint, line string")


@pytest.mark.parametrize("n,sizes,equal_sizes", [
    (1, [1], [1]), (9999, [9999], [9999]), (10000, [9999, 1], [10000]),
    (25000, [9999, 10000, 5001], [10000, 10000, 5000])])
def test_chunk_sizes(spark, n, sizes, equal_sizes):
    lines = _lines(spark, n).repartition(5)
    for count_header, expect in [(True, sizes), (False, equal_sizes)]:
        m = chunking.chunk_manifest(chunking.assign_chunks(lines, count_header=count_header)).orderBy("chunk")
        assert [r.lines for r in m.collect()] == expect


def test_written_chunks(spark, tmp_path):
    lines = _lines(spark, 25000, header="a/b,c&d").repartition(8)
    dst = str(tmp_path / "chunks")
    chunks = chunking.assign_chunks(lines)
    first = chunking.write_chunks(lines, chunks, dst)
    # A smaller rerun replaces what readers see: its version holds no stale chunk.
    small = _lines(spark, 100, header="a/b,c&d")
    second = chunking.write_chunks(small, chunking.assign_chunks(small), dst)
    assert versions.latest_version(spark, dst) == second
    assert len(glob.glob(os.path.join(second, "file_id=7", "chunk=*", "part-*"))) == 1
    # The larger run is set aside: a plain read of the folder sees the newest chunks alone.
    aside = first.replace("v=", versions.REPLACED)
    assert len(glob.glob(os.path.join(aside, "file_id=7", "chunk=*", "part-*"))) == 3
    assert spark.read.text(dst).count() == 101
    third = chunking.write_chunks(lines, chunks, dst)
    seen = []
    for c in range(3):
        [f] = glob.glob(os.path.join(third, "file_id=7", f"chunk={c}", "part-*"))
        text = open(f).read().split("\n")[:-1]
        assert text[0] == "a/b,c&d"
        seen.extend(text[1:])
    assert seen == [f"{i + 1},x{i + 1}" for i in range(25000)]
    with pytest.raises(ValueError):
        chunking.write_chunks(lines, chunks, str(tmp_path), src=str(tmp_path / "src.parquet"))
