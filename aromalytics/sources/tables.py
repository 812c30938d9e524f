"""Readers for the input tables and generic file/database sources."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import TABLES

# Null marker for reading CSV: a character that never occurs in text, so only
# unquoted empty fields (the writer's NULL) become NULL.
NULL_MARKER = "\u0000"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<data_dir>/<name>.parquet`` with its declared schema.

    Parquet keeps column pruning and predicate pushdown, so a job that needs two
    columns reads two columns.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV with a header; a declared schema when given, else inferred types.

    Quotes are escaped by doubling, values keep their outer spaces and quoted
    fields may span lines, the same dialect ``write_csv`` produces. An
    unquoted empty field reads as NULL and a quoted one (``""``) as the empty
    string, so both survive a round trip.
    """
    reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("nullValue", NULL_MARKER).option("emptyValue", ""))
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def uniform_name(header: str) -> str:
    """Column name of a file header: lower-cased, spaces as '_' ('Rating Value' -> 'rating_value')."""
    return header.lower().replace(" ", "_")


def read_source_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV delivery whose headers are the source's own spelling of the columns of ``schema``.

    Columns are found by header in any order, others are left out, and a missing or repeated one is an
    error, as is a value that does not fit its declared type. Text is kept as written; an
    empty field, quoted or not, and a NaN are NULL. A quoted field may span lines, so one file is one
    task: deliver large inputs as several files.
    """
    reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    headers = reader.csv(path).columns
    names = [uniform_name(h) for h in headers]
    wrong = [f.name for f in schema if names.count(f.name) != 1]
    if wrong:
        raise ValueError(f"{path} needs exactly one column for each of {wrong}; its headers are {headers}")
    types = {f.name: f.dataType for f in schema}
    delivered = T.StructType([T.StructField(h, types.get(n, T.StringType())) for h, n in zip(headers, names)])
    rows = reader.schema(delivered).option("enforceSchema", False).option("mode", "FAILFAST").csv(path).toDF(*names)
    empty = {T.StringType(): F.lit(""), T.DoubleType(): F.lit(float("nan"))}
    return rows.select(*[F.nullif(F.col(f.name), empty[f.dataType]).alias(f.name) if f.dataType in empty
                         else F.col(f.name) for f in schema])


IS_QUERY = re.compile(r"\s*(select|with)\s", re.IGNORECASE)


def jdbc_options(name: str, jdbc: dict) -> dict:
    """Options of Spark's JDBC source for the table or query ``name`` and the connection ``jdbc``.

    Spark splits only tables over several connections, so a query that is to be read in ranges
    (``partitionColumn``, ``lowerBound``, ``upperBound``, ``numPartitions``) is given as a derived table. The bounds
    only divide the rows; none is left out.
    """
    options = dict(jdbc)
    ranges = [key for key in ("partitionColumn", "lowerBound", "upperBound", "numPartitions") if key in options]
    if "partitionColumn" in ranges and len(ranges) < 4:
        raise ValueError(f"a read in ranges needs partitionColumn, lowerBound, upperBound and numPartitions, not only {ranges}")
    if not IS_QUERY.match(name):
        return options | {"dbtable": name}
    query = name.strip().rstrip(";")
    return options | ({"dbtable": f"({query}) ranged_query"} if "partitionColumn" in ranges else {"query": query})


def equal_to(args: dict) -> Column:
    """Condition that every column named in ``args`` has its value; None asks for NULL, a list for one of its values."""
    def one(column: str, value) -> Column:
        if value is None:
            return F.col(column).isNull()
        return F.col(column).isin(value) if isinstance(value, (list, tuple, set)) else F.col(column) == F.lit(value)
    return reduce(Column.__and__, [one(*item) for item in args.items()], F.lit(True))


def read_table(spark: SparkSession, name: str, jdbc: dict | None = None, args: dict | None = None) -> DataFrame:
    """Read a catalog table, a SQL query or a database table into a DataFrame.

    * ``name`` alone: a table or view of the session catalog.
    * ``name`` starting with the word SELECT or WITH: a query.
    * ``jdbc``: options for the JDBC source (``url``, ``user``, ...); see ``jdbc_options`` for reads over many connections.

    ``args`` are the parameters of the read. A query of the session binds them to its markers
    (``:category``). For tables, and for queries that a database runs, they are columns of the result
    and the values that these must equal: typed conditions, which Spark pushes into the scan or the database. Parameters are
    never pasted into SQL text, so a database query with a marker for one of them is an error.
    """
    if jdbc is None and IS_QUERY.match(name):
        return spark.sql(name, args=args or {})
    if jdbc is None:
        table = spark.table(name)
    else:
        marked = [key for key in args or {} if re.search(rf"(?<!:):{re.escape(key)}\b", name)]
        if marked:
            raise ValueError(f"a database query can't bind {marked}: leave out the condition and name its column in args")
        table = spark.read.format("jdbc").options(**jdbc_options(name, jdbc)).load()
    return table.where(equal_to(args)) if args else table
