import pyarrow as pa
import pyarrow.parquet as pq

from eventsieve.sources import files


def test_many_files_are_grouped_by_schema(spark, tmp_path):
    a = pa.table({"id": pa.array([1], pa.int64()), "name": ["x"]})
    b = pa.table({"id": ["1"], "name": ["x"], "extra": [True]})
    n = 36
    for i in range(n):
        pq.write_table(a if i % 3 else b, str(tmp_path / f"part{i}.parquet"))
    paths = files.list_files(spark, str(tmp_path), "*.parquet")
    assert len(paths) == n
    groups = files.group_by_schema(spark, paths)
    sizes = sorted(len(g.files) for g in groups)
    assert sizes == sorted([sum(1 for i in range(n) if i % 3 == 0), sum(1 for i in range(n) if i % 3)])
    assert {tuple(g.schema.fieldNames()) for g in groups} == {("id", "name"), ("id", "name", "extra")}
