"""Reading labelled CSV exports.

Spark's CSV reader knows a single ``nullValue`` and refuses some legacy
charsets, while exports commonly spell missing values in several ways.  So
the file is read as strings, the missing-value tokens become NULL, and each
column is typed afterwards: a column whose every non-NULL value parses as a
number becomes DOUBLE (or BIGINT when all values are whole), the rest stay
STRING.  Typing takes one aggregate pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text values treated as missing when reading CSV exports.
MISSING_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                  "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType, label: str, sep: str = ",",
                   encoding: str = "UTF-8", multi_line: bool = False) -> DataFrame:
    """Read headed CSV files with the columns and types of ``schema``, matched by name.

    Fields that spell a missing value become NULL, quoted or not; all others
    keep their text exactly until they are cast.  Quotes inside quoted fields
    are doubled.  Raises ``ValueError`` when the header lacks a column of the
    schema, the ``label`` first of all.  ``multi_line`` allows line breaks in
    fields, at the price of one task per file.
    """
    raw = (spark.read.option("header", "true").option("sep", sep).option("encoding", encoding).option("escape", '"')
           .option("inferSchema", "false").option("multiLine", str(multi_line).lower()).option("maxCharsPerColumn", "-1")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    for c in [label, *schema.names]:
        if c not in raw.columns:
            raise ValueError(f"column {c!r} not found; columns are {', '.join(raw.columns)}")
    return raw.select(*[F.when(~F.col(f.name).isin(*MISSING_TOKENS), F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_labelled_csv(spark: SparkSession, path: str, label: str, sep: str = ",", encoding: str = "UTF-8",
                      header: bool = True, multi_line: bool = False) -> DataFrame:
    """Read a CSV file or folder, require the ``label`` column and type the columns.

    Raises ``ValueError`` when the label column is absent; a file without a
    header can only carry the label under its positional name (``_c<i>``).
    """
    raw = (spark.read.option("header", str(header).lower()).option("sep", sep).option("encoding", encoding)
           .option("inferSchema", "false").option("multiLine", str(multi_line).lower())
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    if label not in raw.columns:
        raise ValueError(f"label column {label!r} not found; columns are {', '.join(raw.columns)}")
    cleaned = raw.select(*[F.when(F.col(f"`{c}`").isin(*MISSING_TOKENS), F.lit(None).cast("string"))
                           .otherwise(F.col(f"`{c}`")).alias(c) for c in raw.columns])
    checks = []
    for i, c in enumerate(cleaned.columns):
        v = F.col(f"`{c}`")
        d = F.expr(f"try_cast(`{c}` AS DOUBLE)")
        checks += [F.count_if(v.isNotNull() & d.isNull()).alias(f"bad{i}"),
                   F.count_if(d.isNotNull() & (d != F.floor(d))).alias(f"frac{i}"),
                   F.count_if(d.isNotNull() & (F.abs(d) >= F.lit(2.0 ** 53))).alias(f"big{i}")]
    row = cleaned.agg(*checks).first()
    cols = []
    for i, c in enumerate(cleaned.columns):
        v = F.col(f"`{c}`")
        if row[f"bad{i}"] > 0:
            cols.append(v.alias(c))
        elif row[f"frac{i}"] == 0 and row[f"big{i}"] == 0:
            cols.append(F.expr(f"try_cast(`{c}` AS DOUBLE)").cast("long").alias(c))
        else:
            cols.append(F.expr(f"try_cast(`{c}` AS DOUBLE)").alias(c))
    return cleaned.select(*cols)
