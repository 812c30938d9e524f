"""Writers: catalog tables, CSV and JSON-lines extracts, report folders and key merges.

Nothing here deletes data. Every publish writes a new run folder,
``<target>/run-<UTC time>-<id>``, next to earlier runs, and readers take the
newest complete one (``latest_run``); a catalog table is re-pointed to its new
folder, and dropping an external table leaves its files in place. Replacing
is therefore atomic for readers, a failed run never damages the previous
output, and pruning old runs is left to retention policy.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ensure_checkpoint_dir, output_root

RUN_PREFIX = "run-"
# Written last into a report run folder: the report is complete.
REPORT_MARKER = "complete"


def new_run_folder(target: str) -> str:
    """A folder name under ``target`` that no earlier run used (time-ordered, then random)."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{target.rstrip('/')}/{RUN_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def latest_run(spark: SparkSession, target: str, marker: str = "*") -> str | None:
    """The newest run folder under ``target`` holding ``marker`` (default: any data file), or None.

    Spark moves data files into a run folder only when the write commits, so
    a folder with data files is complete. Listed with the ``binaryFile``
    source, content pruned, so only file names are read.
    """
    pattern = f"{target.rstrip('/')}/{RUN_PREFIX}*/{marker}"
    try:
        name = F.regexp_extract("path", f".*/({RUN_PREFIX}[^/]+)/", 1)
        newest = spark.read.format("binaryFile").load(pattern).agg(F.max(name)).first()[0]
    except AnalysisException:
        return None
    return f"{target.rstrip('/')}/{newest}" if newest else None


def _quote_part(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote(name: str) -> str:
    return ".".join(map(_quote_part, name.split(".")))


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    """Equal apart from which parts may be NULL."""
    return a.simpleString() == b.simpleString()


def table_location(spark: SparkSession, name: str) -> str:
    """Folder holding the run folders of catalog table ``namespace.table`` under the output root."""
    return f"{output_root(spark)}/tables/{name.replace('.', '/')}"


def load_table(df: DataFrame, name: str) -> DataFrame:
    """Create the namespace if missing and replace the table's contents with ``df``; return its columns from the table.

    The rows are written as Parquet to a new run folder, then the external table is pointed
    at that folder in one metadata change. Readers see the old or the new contents and
    never a missing table, also when the columns differ: new columns are added to the table
    first, where old rows show NULL, and columns that only the table has stay and become NULL. A column
    keeps its type; another one is an error, and the table stays as it was. Loading the same input
    twice leaves the same table.
    """
    spark = df.sparkSession
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name.rsplit('.', 1)[0])}")
    folder = new_run_folder(table_location(spark, name))
    if not spark.catalog.tableExists(name):
        df.write.mode("errorifexists").parquet(folder)
        spark.catalog.createTable(name, path=folder, source="parquet")
        return spark.table(name)
    stored = {f.name.lower(): f for f in spark.table(name).schema}
    given = {f.name.lower(): f for f in df.schema}
    changed = [f.name for key, f in given.items() if key in stored and not _same_type(f.dataType, stored[key].dataType)]
    if changed:
        raise ValueError(f"table {name} holds {changed} with other types; load the new rows into a table of another name")
    added = [f for key, f in given.items() if key not in stored]
    kept = [F.col(_quote_part(f.name)) if key in given else F.lit(None).cast(f.dataType).alias(f.name)
            for key, f in stored.items()]
    df.select(*kept, *[F.col(_quote_part(f.name)) for f in added]).write.mode("errorifexists").parquet(folder)
    if added:
        columns = ", ".join(f"{_quote_part(f.name)} {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {_quote(name)} ADD COLUMNS ({columns})")
    spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(name)
    return spark.table(name).select(*[_quote_part(c) for c in df.columns])


def stable_copy(df: DataFrame) -> DataFrame:
    """Write ``df`` once below the reliable checkpoint folder and return it as read from there.

    Used by iterative jobs and for aggregates that are joined: the copy lives on shared
    storage, so a lost executor recomputes at most one step, and plans stay short. Unlike a
    checkpoint it does not keep its partitioning, so that Spark can split a hot key when it is joined.
    """
    spark = df.sparkSession
    folder = new_run_folder(f"{ensure_checkpoint_dir(spark)}/copies")
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def merge_by_key(target: str, updates: DataFrame, key: str, columns: list[str] | None = None,
                 insert_unmatched: bool = False) -> DataFrame:
    """Merge ``updates`` into table ``target`` by ``key``: update matched rows, keep the rest.

    Updated columns take the update's non-NULL values; keys only in the
    updates are inserted when ``insert_unmatched``. ``updates`` must hold one
    row per key. The merged rows become the table's new run folder, so reruns
    with the same updates leave the table unchanged.
    """
    spark = updates.sparkSession
    current = spark.table(target)
    cols = columns or [c for c in updates.columns if c != key]
    for c in cols:
        if c not in current.columns:
            current = current.withColumn(c, F.lit(None).cast(updates.schema[c].dataType))
    u = updates.select(key, *[F.col(c).alias(f"_u_{c}") for c in cols])
    merged = current.join(u, key, "full_outer" if insert_unmatched else "left").select(
        key, *[F.coalesce(F.col(f"_u_{c}"), F.col(c)).alias(c) if c in cols else F.col(c)
               for c in current.columns if c != key])
    return load_table(merged.select(*current.columns), target)


def write_csv(df: DataFrame, target: str, rows_per_file: int = 1_000_000) -> str:
    """Write CSV with a header into a new run folder under ``target``; return that folder.

    Quotes are doubled and values are not trimmed; NULL is written as an empty
    field and the empty string as ``""``, so both survive ``read_csv``.
    Text may hold line breaks, so a reader takes each file in one task: ``rows_per_file`` bounds it.
    """
    folder = new_run_folder(target)
    (df.write.mode("errorifexists").option("header", True).option("escape", '"').option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", '""').option("nullValue", "").option("maxRecordsPerFile", rows_per_file).csv(folder))
    return folder


def write_json_lines(df: DataFrame, target: str, column: str | None = None) -> str:
    """Write JSON lines into a new run folder; with ``column``, that string column verbatim."""
    folder = new_run_folder(target)
    if column:
        df.select(column).write.mode("errorifexists").text(folder)
    else:
        df.write.mode("errorifexists").option("ignoreNullFields", False).json(folder)
    return folder


def write_parquet(df: DataFrame, target: str, partition_by: list[str] | None = None) -> str:
    """Write Parquet into a new run folder under ``target``; return that folder."""
    folder = new_run_folder(target)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return folder


def export_report(tables: dict[str, DataFrame], target: str, fmt: str = "parquet") -> dict[str, str]:
    """Write several named tables as one report: a new run folder with one sub-folder per table."""
    folder = new_run_folder(target)
    written = {}
    for name, df in tables.items():
        path = f"{folder}/{name}"
        if fmt == "csv":
            (df.write.mode("errorifexists").option("header", True).option("escape", '"')
             .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
             .option("emptyValue", '""').option("nullValue", "").csv(path))
        else:
            df.write.mode("errorifexists").format(fmt).save(path)
        written[name] = path
    if tables:
        spark = next(iter(tables.values())).sparkSession
        spark.createDataFrame([], "x int").write.mode("errorifexists").parquet(f"{folder}/{REPORT_MARKER}")
    return written
