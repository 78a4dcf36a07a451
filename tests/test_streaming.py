"""The continuous line jobs equal the batch jobs, across late files and restarts."""

import os

from pyspark.sql import functions as F
from harrow.plans.reference_sql import CURRENT_DISTRICT_FIGURES_SQL
from harrow.sources import read_table
from harrow.streaming.figures import maintain_figures, read_figures
from tests.compare import assert_same

# Made-up district files; the last one lands late and carries older years.
FILES = {
    "f1.csv": ["State,District,Year,Crop,A,P,R,T,X", "Goa,N,2001,Rice,1,2,3,4,5", "Goa,N,2001,Rice,1,2,3,4,5"],
    "f2.csv": ["Free State,Y,2002,Rice,1,2,3,4,5", "Goa,Y,2002,Rice, , ,3,4,5", "bad,line"],
    "f3.csv": ["Goa,Z,1995,Rice,1,2,3,4,5", "State,District,Year,Crop,A,P,R,T,X"],
}


def land(folder, names):
    for name in names:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(FILES[name]) + "\n")
    if "f3.csv" in names:
        os.utime(os.path.join(folder, "f3.csv"), (0, 86400 * 365 * 20))


def test_current_figures_do_not_depend_on_the_order_of_arrival(spark, sf0001, workdir):
    lines = read_table(spark, sf0001, "district_lines")
    middle = lines.agg(F.percentile_approx("file_modified", 0.5)).first()[0]
    for name, newest_first in (("a", True), ("b", False)):
        landing, out, ckpt = (f"{workdir}/{name}-{part}" for part in ("landing", "out", "ckpt"))
        stream = spark.readStream.schema(lines.schema).parquet
        for newer in (newest_first, not newest_first):
            part = lines.where((F.col("file_modified") > middle) == newer)
            part.repartition(3, "file_path").write.mode("append").parquet(landing)
            maintain_figures(stream(landing), out, ckpt).awaitTermination()
        maintain_figures(stream(landing), out, ckpt).awaitTermination()
        assert_same(read_figures(spark, out), sf0001, CURRENT_DISTRICT_FIGURES_SQL)
