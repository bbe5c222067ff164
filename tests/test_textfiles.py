import json

from eventsieve.plans import retail
from eventsieve.sources.contract import retail_event_contract
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ddl(text):
    return T.StructType.fromDDL(text)

from eventsieve.sources import textfiles

CONTRACT_DDL = ("id BIGINT, ts TIMESTAMP_NTZ, value DOUBLE, name STRING")


def test_text_cells_typed_or_rescued(spark):
    df = spark.createDataFrame(
        [("1", "2026-01-01T00:00:00", "1.5", "a", None), ("x", "soon", "", None, "7"), ("3", None, "n/a", "c", "")],
        "id string, ts string, value string, name string, Value string",
    )
    out = textfiles.conform_text(df, ddl(CONTRACT_DDL)).collect()
    assert out[0]["id"] == 1 and out[0]["value"] == 1.5 and out[0]["_rescued_data"] is None
    assert out[1]["id"] is None and json.loads(out[1]["_rescued_data"]) == {"id": "x", "ts": "soon", "Value": 7}
    assert out[2]["value"] is None and json.loads(out[2]["_rescued_data"]) == {"value": "n/a"}


def test_json_landing_accepts_whole_numbers_for_doubles(spark, tmp_path):
    # Made-up records for the test.
    lines = ['{"id": 1, "value": 2, "name": "a"}', '{"id": 2, "value": 2.5, "extra": {"k": 1}}', '{"id": 3, "name": 5}']
    p = tmp_path / "events.json"
    p.write_text("\n".join(lines) + "\n")
    contract = T.StructType.fromDDL("id BIGINT, value DOUBLE, name STRING")
    out = {r["id"]: r for r in textfiles.read_json_landing(spark, [str(p)], contract).collect()}
    assert out[1]["value"] == 2.0 and out[1]["_rescued_data"] is None
    assert json.loads(out[2]["_rescued_data"]) == {"extra": {"k": 1}}


def test_json_values_are_judged_by_their_own_kind(spark):
    # Made-up JSON lines for the test, including broken ones.
    contract = ddl("id BIGINT, value DOUBLE, o STRUCT<a: STRING, items: ARRAY<STRUCT<s: STRING, q: BIGINT>>, tags: ARRAY<STRING>>")
    lines = [
        '{"id": 1, "value": 2}',
        '{"id": "4", "o": {"a": "x", "gift": true, "items": [{"s": "p", "q": 1}, {"s": "r", "q": 1.5}, null], "tags": ["a", null]}}',
        '{"id": 5, "o": {"a": 1, "items": "nope", "tags": ["a", 2]}}',
        "not json",
        '{"id": 6, "o": null, "value": null}',
    ]
    df = spark.createDataFrame([(line,) for line in lines], "value string")
    out = [r.asDict(recursive=True) for r in textfiles.conform_json_lines(df, contract).collect()]
    assert out[0]["value"] == 2.0 and out[0]["_rescued_data"] is None
    assert out[1]["id"] is None
    assert out[1]["o"]["items"] == [{"s": "p", "q": 1}, {"s": "r", "q": None}, None]
    assert json.loads(out[1]["_rescued_data"]) == {"id": "4", "o.gift": True, "o.items[1].q": 1.5}
    assert out[2]["o"] == {"a": None, "items": None, "tags": None}
    assert json.loads(out[2]["_rescued_data"]) == {"o.a": 1, "o.items": "nope", "o.tags": ["a", 2]}
    assert json.loads(out[3]["_rescued_data"]) == {"_corrupt_record": "not json"}
    assert out[4]["o"] is None and out[4]["_rescued_data"] is None


def test_only_values_that_do_not_fit_are_looked_into(spark, sf0001):
    """Events that follow the contract fit as a whole, so each is converted at once."""
    contract = retail_event_contract()
    events = retail.read_table(spark, sf0001, "landed_events").select(F.to_json(F.struct("*")).alias("value"))
    fits = lambda df, dt: [r[0] for r in df.selectExpr(textfiles._fits("parse_json(value)", dt)).collect()]
    assert all(fits(events, contract))
    # Made-up JSON for the test; the last key is written like two fields.
    odd = ['{"b": 1, "a": null}', "{}", '{"b": 1.5}', '{"a": 1}', '{"a": "x", "c": 1}', '{"a: STRING, b": 1}']
    found = fits(spark.createDataFrame([(line,) for line in odd], "value string").coalesce(1), ddl("b BIGINT, a STRING"))
    assert found == [True, True, False, False, False, False]


def test_one_and_many_csv_files_are_grouped_by_header(spark, tmp_path):
    """Long and quoted headers included, whatever the number of files."""
    long = "n" * (1 << 20)
    headers = ['a,"b,""x""",c', "a,c", f"a,{long}"]
    paths = []
    for i in range(40):
        path = tmp_path / f"f{i}.csv"
        path.write_text(headers[i % 3] + "\n1,2" + (",3" if i % 3 == 0 else "") + "\n")
        paths.append(str(path))
    found = {tuple(g.columns): g.count() for g in textfiles.csv_groups(spark, paths)}
    assert found == {("a", 'b,"x"', "c"): 14, ("a", "c"): 13, ("a", long): 13}
    (one,) = textfiles.csv_groups(spark, paths[:1])
    assert one.columns == ["a", 'b,"x"', "c"]
