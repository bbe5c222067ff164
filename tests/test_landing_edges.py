"""Landing files that are unusual but valid, each through a whole ingest."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from eventsieve.operators import drift
from eventsieve.streaming.ingest import LandingIngest

CONTRACT = T.StructType().add("id", "long").add("source", "string")


@pytest.fixture
def landing(spark, tmp_path):
    """Land rows as one file, and ingest what has landed."""

    class Landing:
        folder = tmp_path / "landing"

        def put(self, name, df, fmt="parquet", **options):
            df.coalesce(1).write.format(fmt).options(**options).save(str(tmp_path / name))
            (part,) = (tmp_path / name).glob("part-*")
            self.folder.mkdir(exist_ok=True)
            return part.rename(self.folder / f"{name}.{fmt}")

        def ingest(self, **options):
            run = LandingIngest(str(self.folder), str(tmp_path / "table"), str(tmp_path / "cp"), CONTRACT, **options)
            run.run(spark)
            rows = spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path / "table")).collect()
            return sorted(((r.id, r.source, r._rescued_data) for r in rows), key=str)

    return Landing()


def test_a_file_dated_1970_is_ingested_after_newer_ones(spark, landing):
    landing.put("new", spark.createDataFrame([(1, "a")], "id long, source string"))
    assert len(landing.ingest()) == 1
    old = landing.put("old", spark.createDataFrame([(2, "b")], "id long, source string"))
    os.utime(old, (86_400, 86_400))
    assert [r[0] for r in landing.ingest()] == [1, 2]


def test_a_name_that_differs_in_case_is_rescued_and_ingest_goes_on(spark, landing):
    landing.put("a", spark.createDataFrame([(1, "x")], "id long, Source string"))
    assert landing.ingest(mode=drift.ADD_NEW_COLUMNS) == [(1, None, '{"Source":"x"}')]


def test_names_with_hyphens_and_exact_times_are_rescued(spark, landing):
    rows = spark.sql("SELECT 1L id, named_struct('utm-source', 'ad') tags, timestamp_ntz'2026-06-01 10:00:00.123456' seen")
    landing.put("a", rows)
    ((_, _, rescued),) = landing.ingest()
    assert rescued == '{"seen":"2026-06-01T10:00:00.123456","tags":{"utm-source":"ad"}}'


def test_lenient_csv_drops_what_the_contract_lacks(spark, landing):
    landing.put("a", spark.createDataFrame([("1", "x", "y")], "id string, source string, extra string"), "csv", header="true")
    assert landing.ingest(fmt="csv", mode=drift.NONE) == [(1, "x", None)]


def test_a_malformed_json_line_adds_no_column(spark, landing):
    landing.put("a", spark.createDataFrame([('{"id": 1, "source": "x"}',), ("{broken",)], "value string"), "text")
    rows = landing.ingest(fmt="json", mode=drift.ADD_NEW_COLUMNS)
    assert [r[:2] for r in rows] == [(1, "x"), (None, None)]
