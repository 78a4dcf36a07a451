"""Large CSV files with line breaks inside fields are read the same however they are split."""

import csv
import random

import pytest

from harrow.sources.csv import read_csv
from harrow.sources.csv_records import csv_lines, record_layout


@pytest.fixture
def small_splits(spark):
    settings = {"spark.sql.files.maxPartitionBytes": 900, "spark.sql.files.openCostInBytes": 1}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def write(path, rows, end="\r\n"):
    with open(path, "w", newline="", encoding="utf-8") as f:
        csv.writer(f, lineterminator=end).writerows([("id", "name", "size"), *rows])


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("rows_per_batch", [4, 10_000])
def test_line_breaks_in_fields_do_not_depend_on_the_splits(spark, workdir, small_splits, end, rows_per_batch):
    rng = random.Random(len(end))
    word = lambda: rng.choice(["plain", 'with "quotes"', "a\nb", "\n\n", 'end"\n"', "é, comma", "line\n" * rng.randrange(1, 300)])
    expected = {}
    for part in range(3):
        rows = [(1000 * part + i, word(), rng.randrange(99)) for i in range(200)]
        write(f"{workdir}/{part}.csv", rows, end)
        expected |= {i: (name, size) for i, name, size in rows}
    assert record_layout(csv_lines(spark, workdir)).splittable
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    try:
        found = read_csv(spark, workdir)
        assert dict(found.dtypes) == {"id": "bigint", "name": "string", "size": "bigint"}
        assert {r["id"]: (r["name"], r["size"]) for r in found.collect()} == expected
        assert found.count() == 600
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_one_large_file_uses_many_tasks(spark, workdir, small_splits):
    write(f"{workdir}/a.csv", [(i, "x", i) for i in range(2000)])
    layout = record_layout(csv_lines(spark, workdir))
    assert layout.one_line_each
    assert read_csv(spark, workdir).rdd.getNumPartitions() > 8
    write(f"{workdir}/a.csv", [(i, "x\ny", i) for i in range(2000)])
    assert read_csv(spark, workdir).count() == 2000


def test_quotes_that_quote_nothing_are_left_to_the_parser(spark, workdir):
    with open(f"{workdir}/a.csv", "w") as f:
        f.write('id,name\n1,5" pipe\n2,"a, b"\n')
    assert not record_layout(csv_lines(spark, workdir)).splittable
    assert sorted(read_csv(spark, workdir).collect()) == [(1, '5" pipe'), (2, "a, b")]
