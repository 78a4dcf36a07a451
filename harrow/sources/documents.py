"""Document collections: one flat document per row.

A collection is addressed by a format and options, so the same code runs
against a document-store connector (for example ``format="mongodb"`` with its
connection options) or, as in the tests, JSON Lines files in a folder.  The
document-store connector is not bundled; only the JSON path is exercised here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from harrow.functions.documents import json_document


def read_collection(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "json",
    options: dict[str, str] | None = None,
    schema=None,
) -> DataFrame:
    """Scan a whole collection; field types are inferred from the stored documents.

    For JSON documents, text becomes string, integers bigint and floating-point
    numbers double (also when whole), ``NaN`` reads back as NaN, and a field
    missing from a document is NULL.  With ``schema`` nothing is inferred.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "json":
        reader = reader.option("allowNonNumericNumbers", "true")
    return reader.load(path) if path is not None else reader.load()


def to_documents(df: DataFrame, key: str | None = "_id", include_nulls: bool = True) -> DataFrame:
    """Each row as one flat JSON document of its columns (the key column kept beside it)."""
    fields = [f for f in df.schema.fields if f.name != key]
    document = json_document(fields, include_nulls=include_nulls).alias("document")
    return df.select(key, document) if key else df.select(document)


def put_in_place(spark: SparkSession, written: str, path: str) -> None:
    """Rename the complete folder ``written`` to ``path``; what was there moves aside and stays.

    The former folder becomes ``<path>.before-<id>``, so a bad load can be taken
    back; remove it when it is no longer needed.
    """
    jvm = spark.sparkContext._jvm
    new, target = jvm.org.apache.hadoop.fs.Path(written), jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    former = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}.before-{uuid.uuid4().hex}")
    had_former = files.exists(target)
    if had_former and not files.rename(target, former):
        raise OSError(f"cannot move {path} aside")
    if not files.rename(new, target):
        if had_former:
            files.rename(former, target)
        raise OSError(f"cannot move {written} to {path}")


def replace_collection(
    df: DataFrame,
    path: str | None = None,
    fmt: str = "json",
    options: dict[str, str] | None = None,
) -> int:
    """Replace every document of a collection with the rows of ``df``; return the count.

    Empty input is refused before anything is touched, so the collection keeps
    its old content.  NULL fields are left out of the documents.  The count is
    observed while writing, with no second pass over the data.

    JSON documents are written one per line by :func:`json_document`, which
    keeps NaN and infinities as bare tokens so they read back as numbers
    (Spark's own JSON writer quotes them, turning the field into text).  They are
    written beside the collection, which they replace when all are complete:
    until then, and if the write fails, the old documents stay readable.  A
    document store replaces its documents by its connector's own rules.
    """
    if df.isEmpty():
        raise ValueError("refusing to replace the collection with no documents")
    inserted = Observation("inserted")
    observed = df.observe(inserted, F.count(F.lit(1)).alias("documents"))
    if fmt == "json":
        documents = observed.select(json_document(df.schema.fields, include_nulls=False).alias("value"))
        beside = f"{path.rstrip('/')}.new-{uuid.uuid4().hex}"
        documents.write.text(beside)
        put_in_place(df.sparkSession, beside, path)
        return int(inserted.get["documents"])
    writer = observed.write.format(fmt).mode("overwrite").options(**(options or {}))
    if path is not None:
        writer.save(path)
    else:
        writer.save()
    return int(inserted.get["documents"])
