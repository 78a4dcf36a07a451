"""Jobs in a running session see what another program wrote, and text with line breaks survives CSV."""

import pyarrow.parquet as pq

from harrow.plans import crops
from harrow.plans.jobs import write_and_reload
from harrow.sources.csv import read_csv


def test_replaced_source_gives_new_rows(spark, sf0001, workdir):
    table = pq.read_table(f"{sf0001}/crop_records.parquet")
    jobs = (crops.prepare_training_rows, crops.keyed_split, crops.remove_yield_outliers)
    pq.write_table(table, f"{workdir}/crop_records.parquet")
    before = [job(spark, workdir).count() for job in jobs]
    assert crops.profile_crop_collection(spark, workdir).first()["rows"] == len(table)
    pq.write_table(table.slice(0, 100), f"{workdir}/crop_records.parquet")
    assert all(job(spark, workdir).count() < min(100, n) + 1 for job, n in zip(jobs, before))
    assert crops.profile_crop_collection(spark, workdir).first()["rows"] == 100


def test_nothing_stays_cached_after_training(spark, sf0001):
    crops.train_linear_yield_model(spark, sf0001).count()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_line_breaks_in_text_survive(spark, workdir):
    rows = [("a\nb", 1), ("c\rd", 2), ('"q",\n', 3), ("", 4), (None, 5)]
    df = spark.createDataFrame(rows, "name string, n long")
    assert sorted(write_and_reload(df, f"{workdir}/t").collect(), key=lambda r: r.n) == rows
    found = {r.n: r.name for r in read_csv(spark, f"{workdir}/t").collect()}
    assert found == {n: name or None for name, n in rows}
