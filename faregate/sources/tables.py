"""Reading Parquet tables, including monthly files whose schemas drift."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregate.functions.casts import parse_type

log = logging.getLogger(__name__)


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def target_schema(fields: DataFrame, schema_name: str) -> T.StructType:
    """Build a target schema from a fields table (schema_name, ordinal, field_name, field_type, nullable).

    Only the rows of one schema reach the driver: one per field (copies collapse).
    """
    rows = (
        fields.filter(F.col("schema_name") == schema_name)
        .select("ordinal", "field_name", "field_type", "nullable")
        .collect()
    )
    by_ordinal = {r["ordinal"]: r for r in rows}
    if not by_ordinal:
        raise ValueError(f"no fields for target schema {schema_name!r}")
    return T.StructType(
        [
            T.StructField(r["field_name"], parse_type(r["field_type"]), bool(r["nullable"]))
            for _, r in sorted(by_ordinal.items())
        ]
    )


def data_files(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """The data files at ``paths``, each a file or a folder, as Spark lists them (hidden files left out)."""
    return [unquote(f) for f in spark.read.format("binaryFile").load(list(paths)).inputFiles()]


def _open_footer(path: str):
    """Footer of one Parquet file, or ``None`` if it lies in a store that only Spark can reach."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyarrow import fs as pafs

    try:
        filesystem, local = None, path.removeprefix("file://") if path.startswith("file:///") else path.removeprefix("file:")
        if "://" in local:
            filesystem, local = pafs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/"))
        return pq.read_metadata(local, filesystem=filesystem)
    except (pa.ArrowException, OSError, ImportError):
        return None


def footer_schemas(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """One row per Parquet file with its footer schema as a DDL-like string.

    Footers are read by executor tasks, so listing the schemas of many monthly files
    does not serialise through the driver.  The schema is NULL where a task cannot read it.
    """
    import pandas as pd

    def read_footers(batches):
        for batch in batches:
            out = []
            for path in batch["path"]:
                meta = _open_footer(path)
                out.append(None if meta is None else ", ".join(f"{f.name}:{f.type}" for f in meta.schema.to_arrow_schema()))
            yield pd.DataFrame({"path": list(batch["path"]), "footer": out})

    listing = spark.createDataFrame([(p,) for p in paths], "path string")
    n = max(1, min(len(paths), spark.sparkContext.defaultParallelism))
    return listing.repartition(n).mapInPandas(read_footers, "path string, footer string")


#: Types that a scan can read as a wider one without loss.
_WIDER = {"tinyint": {"smallint", "int", "bigint", "double"}, "smallint": {"int", "bigint", "double"}, "int": {"bigint", "double"},
          "float": {"double"}, "date": {"timestamp_ntz"}}


def common_schema(one: T.StructType, other: T.StructType) -> T.StructType | None:
    """The schema that reads files of both schemas in one scan, or ``None`` if there is none.

    A column takes the wider of its two types. Names are compared as Spark compares them, without regard to case; a column
    that only one schema has is NULL in the other's files.
    """
    fields = {f.name.lower(): f for f in one}
    added = {f.name.lower(): f for f in other}
    if len(fields) < len(one) or len(added) < len(other):
        return None
    for name, field in added.items():
        known = fields.setdefault(name, field)
        types = known.dataType.simpleString(), field.dataType.simpleString()
        if types[1] in _WIDER.get(types[0], ()):
            fields[name] = T.StructField(known.name, field.dataType)
        elif types[0] != types[1] and types[0] not in _WIDER.get(types[1], ()):
            return None
    return T.StructType(list(fields.values()))


def read_by_footer_schema(
    spark: SparkSession,
    paths: Sequence[str],
    conform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read files whose schemas drift: scan together what fits together, conform each scan, stack by name.

    Reading all files at once fails when one column has different physical types in
    different files.  Files share a scan if a common wider type exists for every column (see
    :func:`common_schema`); only the others are read apart, so the plan grows with the number of
    irreconcilable schemas, not of files.  The column order of the result is that of the scan
    holding the first path.  ``paths`` may name files or folders.
    """
    if not paths:
        raise ValueError("no files to read")
    first = data_files(spark, paths[:1])
    files = first + sorted(set(data_files(spark, paths)).difference(first))
    footers = {r["path"]: r["footer"] for r in footer_schemas(spark, files).collect()}
    alike: dict[str, list[str]] = {}
    for file in files:
        alike.setdefault(footers[file] or spark.read.parquet(file).schema.simpleString(), []).append(file)
    scans: list[tuple[T.StructType, list[str]]] = []
    for group in alike.values():
        schema = spark.read.parquet(group[0]).schema
        for i, (known, members) in enumerate(scans):
            if common := common_schema(known, schema):
                scans[i] = common, members + group
                break
        else:
            scans.append((schema, group))
    log.info("reading %d files of %d schemas in %d scans", len(files), len(alike), len(scans))
    return stack_by_name([conform(spark.read.schema(schema).parquet(*members)) for schema, members in scans])


def stack_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Union frames by column name; a column absent from a frame is NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


FOOTER_NULLS_SCHEMA = "path string, column_name string, null_count bigint, row_count bigint, exact boolean"


def footer_null_counts(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """NULL and row counts of every top-level column, read from Parquet footers only.

    One row per file and column; ``exact`` is false when some row group carries no NULL
    count (or the column is nested), in which case the data must be scanned for it.  A file
    whose footer cannot be read by a task gives one row without a column name.
    Footers are read by executor tasks, one file at a time.
    """
    import pandas as pd

    def read(batches):
        for batch in batches:
            out = {"path": [], "column_name": [], "null_count": [], "row_count": [], "exact": []}
            for path in batch["path"]:
                if (meta := _open_footer(unquote(path))) is None:
                    for key, value in zip(out, (path, None, None, None, False), strict=True):
                        out[key].append(value)
                    continue
                names = meta.schema.to_arrow_schema().names
                leaves = {meta.schema.column(i).path: i for i in range(meta.num_columns)}
                for name in names:
                    nulls, exact = 0, name in leaves
                    for g in range(meta.num_row_groups):
                        if not exact:
                            break
                        stats = meta.row_group(g).column(leaves[name]).statistics
                        if stats is None or not stats.has_null_count:
                            exact = False
                        else:
                            nulls += stats.null_count
                    out["path"].append(path)
                    out["column_name"].append(name)
                    out["null_count"].append(nulls if exact else None)
                    out["row_count"].append(meta.num_rows)
                    out["exact"].append(exact)
            yield pd.DataFrame(out).astype({"null_count": "Int64", "row_count": "Int64"})

    listing = spark.createDataFrame([(p,) for p in paths], "path string")
    n = max(1, min(len(paths), spark.sparkContext.defaultParallelism))
    return listing.repartition(n).mapInPandas(read, FOOTER_NULLS_SCHEMA)
