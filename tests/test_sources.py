"""File readers round-trip what a writer produced, odd values included."""

from eventsieve.sources import files


def test_csv_keeps_quotes_commas_line_breaks_and_empty_cells(spark, tmp_path):
    # Made-up customer rows for the test.
    rows = [(1, 'Ann "A", Jr.', "line one\nline two"), (2, None, ""), (3, "plain", None)]
    df = spark.createDataFrame(rows, "id bigint, name string, note string")
    out = str(tmp_path / "csv")
    df.write.option("header", "true").option("escape", '"').csv(out)
    back = {r.id: r for r in files.scan_csv(spark, out).collect()}
    assert all(isinstance(v, str) for r in back.values() for v in r)
    assert back["1"].name == 'Ann "A", Jr.' and back["1"].note == "line one\nline two"
    assert back["2"].name == "" and back["2"].note == ""
    assert back["3"].note == ""


def test_json_array_files_infer_types(spark, tmp_path):
    p = tmp_path / "part.json"
    p.write_text('[{"id": 1, "bal": 2.5, "name": "a"}, {"id": 2, "bal": -1, "note": "x"}]')
    df = files.scan_json(spark, str(tmp_path))
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    assert types == {"bal": "double", "id": "bigint", "name": "string", "note": "string"}
    assert sorted((r.id, r.bal) for r in df.collect()) == [(1, 2.5), (2, -1.0)]
