"""Document collections as JSON Lines: replacement, empty-input refusal, type round trip, documents."""

import json
import math
import os

import pytest

from harrow.functions.documents import json_document
from harrow.plans.crops import load_crop_documents
from harrow.plans.jobs import publish_table
from harrow.sources.documents import read_collection, replace_collection

SCHEMA = "_id string, Country string, Year int, Area double, Yield double"
# Crop-like records made up for the test.
ROWS = [
    ("a1", "X", 2001, 448.0, 10.5),
    ("a2", ' "q" ', None, float("nan"), 3.0),
    ("a3", None, 1999, 1e20, -2.0),
]


def test_round_trip_keeps_types_nan_and_omits_nulls(spark, workdir):
    path = os.path.join(workdir, "coll")
    assert replace_collection(spark.createDataFrame(ROWS, SCHEMA), path) == 3
    raw = [json.loads(line) for f in os.listdir(path) if f.startswith("part-") for line in open(os.path.join(path, f))]
    assert all("Year" not in d for d in raw if d["_id"] == "a2")
    table = load_crop_documents(spark, path)
    types = {f.name: f.dataType.simpleString() for f in table.schema}
    assert types == {"_id": "string", "Country": "string", "Year": "bigint", "Area": "double", "Yield": "double"}
    got = {r["_id"]: r for r in table.collect()}
    assert got["a1"].Area == 448.0 and got["a2"].Year is None and math.isnan(got["a2"].Area)
    assert got["a2"].Country == ' "q" ' and got["a3"].Area == 1e20


def test_publish_replaces_old_documents_and_refuses_empty_input(spark, workdir):
    path = os.path.join(workdir, "coll")
    replace_collection(spark.createDataFrame([("old", "Z", 1, 1.0, 1.0)], SCHEMA), path)
    inserted = publish_table(spark.createDataFrame(ROWS, SCHEMA), path)
    assert inserted == 1
    assert [r["_id"] for r in read_collection(spark, path).collect()] == ["a1"]
    empty = spark.createDataFrame([], SCHEMA)
    with pytest.raises(ValueError):
        publish_table(empty, path)
    assert [r["_id"] for r in read_collection(spark, path).collect()] == ["a1"]


def test_json_document_parses_to_the_row(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    fields = [f for f in df.schema if f.name != "_id"]
    docs = {r["_id"]: r.document for r in df.select("_id", json_document(fields).alias("document")).collect()}
    parsed = {k: json.loads(v) for k, v in docs.items()}
    assert parsed["a1"] == {"Country": "X", "Year": 2001, "Area": 448.0, "Yield": 10.5}
    assert parsed["a3"]["Country"] is None and math.isnan(parsed["a2"]["Area"])
