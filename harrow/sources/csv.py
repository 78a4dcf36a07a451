"""CSV files with a header, read the way a table-cleaning script expects.

Spark's CSV reader nulls a single token and infers dates; analysts' exports
use a whole family of missing-value spellings.  ``read_csv`` therefore reads
every field as text, nulls the tokens, and then types each column from one
aggregate over the data: bigint if every present value is an integer, double
if every present value is a number, string otherwise.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from harrow.functions.text import INTEGER_PATTERN, is_number_text, parse_number
from harrow.sources.csv_records import csv_lines, read_records, record_layout

# Field texts read as missing: the empty field and the default missing-value
# tokens of common data-frame CSV readers, matched exactly and case-sensitively.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def null_tokens(c: Column, tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """NULL where the text is one of ``tokens``; otherwise the text."""
    return F.when(~c.isin(*tokens), c)


def _is_long_text(c: Column) -> Column:
    # Integer text that also fits in a signed 64-bit value.
    return c.rlike(INTEGER_PATTERN) & c.try_cast("long").isNotNull()


def infer_column_types(df: DataFrame) -> dict[str, str]:
    """Choose bigint, double or string for each text column from one aggregate.

    The aggregate returns three counts per column, whatever the table size.
    """
    aggs = []
    for name in df.columns:
        c = F.col(f"`{name}`")
        aggs += [
            F.count(c).alias(f"p:{name}"),
            F.count_if(_is_long_text(c)).alias(f"i:{name}"),
            F.count_if(is_number_text(c)).alias(f"n:{name}"),
        ]
    counts = df.agg(*aggs).first()
    types = {}
    for name in df.columns:
        present, ints, nums = counts[f"p:{name}"], counts[f"i:{name}"], counts[f"n:{name}"]
        if present == 0:
            types[name] = "string"
        elif ints == present:
            types[name] = "bigint"
        elif nums == present:
            types[name] = "double"
        else:
            types[name] = "string"
    return types


def header_names(spark: SparkSession, path: str, columns: list[str]) -> list[str]:
    """Column names with each blank header field named ``Unnamed: <position>``.

    Spark names a blank header field ``_c<position>``; tables written with an
    unnamed row-index column are conventionally read back as ``Unnamed: 0``.
    Only the first line is read.
    """
    first = spark.read.text(path).limit(1).collect()
    if not first:
        return list(columns)
    fields = next(csv.reader([first[0].value]))
    return [
        f"Unnamed: {i}" if i < len(fields) and fields[i].strip() == "" and c == f"_c{i}" else c
        for i, c in enumerate(columns)
    ]


def read_csv(
    spark: SparkSession,
    path: str,
    tokens: tuple[str, ...] = NA_TOKENS,
    schema: StructType | None = None,
    line_breaks: bool | None = None,
) -> DataFrame:
    """Read CSV with a header; tokens become NULL; columns typed from the data.

    With ``schema`` the columns are cast to it instead of being inferred.
    Number text is parsed strictly (see :func:`harrow.functions.parse_number`).
    Line breaks may stand inside quoted fields.  By default a first pass looks
    for them, and large files are split over tasks with or without them.  With
    ``line_breaks=False`` there are none and that pass is saved; with ``True``
    each file is read by one task, as are files whose quotes don't pair up.
    """
    reader = spark.read.options(**_CSV_OPTIONS).option("inferSchema", "false")
    text = reader.option("multiLine", line_breaks is not False).csv(path)
    if line_breaks is None:
        lines = csv_lines(spark, path)
        layout = record_layout(lines)
        if layout.one_line_each:
            text = reader.option("multiLine", False).csv(path)
        elif layout.splittable:
            text = read_records(lines, layout.inside, text.columns, _CSV_OPTIONS)
    names = header_names(spark, path, text.columns)
    nulled = text.select([null_tokens(F.col(f"`{c}`"), tokens).alias(n) for c, n in zip(text.columns, names)])
    if schema is not None:
        return nulled.select([_typed(F.col(f"`{f.name}`"), f.dataType.simpleString()).alias(f.name) for f in schema])
    types = infer_column_types(nulled)
    return nulled.select([_typed(F.col(f"`{c}`"), types[c]).alias(c) for c in nulled.columns])


def _typed(c: Column, type_name: str) -> Column:
    if type_name == "string":
        return c
    number = parse_number(c)
    if type_name in ("bigint", "int", "smallint", "tinyint"):
        return F.when(_is_long_text(c), c.try_cast("long")).otherwise(number.cast("long")).cast(type_name)
    return number.cast(type_name)


def write_csv(
    df: DataFrame, path: str, index_column: str | None = None, mode: str = "overwrite", index: bool = False
) -> None:
    """Write CSV with a header, replacing earlier output by default.

    Text keeps its leading and trailing white space; NULL is an empty field and
    the empty string is written quoted.  ``index_column`` is written first, as
    a table's written row index.  With ``index`` and no ``index_column``, a new
    0-based row index with an empty header is written first, numbered in the
    table's current order from per-task offsets.
    """
    if index and index_column is None:
        from harrow.operators.ranking import with_row_index

        df = with_row_index(df, "_index")
        df = df.select(F.col("_index").alias(""), *[F.col(f"`{c}`") for c in df.columns if c != "_index"])
    elif index_column is not None:
        df = df.select(index_column, *[c for c in df.columns if c != index_column])
    (
        df.write.mode(mode)
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back CSV written by :func:`write_csv` with a known schema.

    Empty fields are NULL; quoted empty strings stay empty strings.  (With the
    reader's default null marker, the empty string, both would read as NULL;
    the NUL character never occurs in written text, so it marks NULL instead
    and only unquoted empty fields take it.)
    """
    return (
        spark.read.options(**_CSV_OPTIONS)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .schema(schema)
        .csv(path)
    )


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema if isinstance(f.dataType, StringType)]
