from pathlib import Path

import pytest

from flatlake.schema import BIGINT, struct_of
from flatlake.sources import parts
from flatlake.sources.parts import AppendOnlyTable, Parts


def test_part_is_not_visible_until_committed(spark, tmp_path):
    part_dir = Parts(spark, str(tmp_path))
    with part_dir.adding() as first_part_path:
        spark.range(1).write.parquet(f"{first_part_path}/table")
        assert part_dir.newest() is None
    with pytest.raises(InterruptedError), part_dir.adding():
        raise InterruptedError
    assert Parts(spark, str(tmp_path)).newest() == first_part_path
    assert list(tmp_path.iterdir()) == [Path(first_part_path)]


def test_discard_only_removes_parts_from_current_run(spark, tmp_path):
    Parts(spark, str(tmp_path)).write(spark.range(1), "earlier")
    part_dir = Parts(spark, str(tmp_path))
    part_dir.write(spark.range(1), "own")
    part_dir.discard(part_dir.complete())
    assert [part.label for part in part_dir.complete()] == ["earlier"]


def test_small_appends_do_not_rewrite_large_key_segment(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parts, "_SMALL_SEGMENT_BYTES", 0)
    table = AppendOnlyTable(spark, str(tmp_path), struct_of(id=BIGINT))
    for start, end in [(0, 50_000), *((n, n + 1) for n in range(50_000, 50_006))]:
        table.append(spark.range(start, end, numPartitions=1))
        assert table.keys().distinct().count() == table.keys().count() == end
    segments = sorted(path.name for path in (tmp_path / "_keys").iterdir())
    assert segments[0] == "00000001-1-1" and len(segments) <= 4
