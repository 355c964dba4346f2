"""Column names and types: lower-casing, casting and conforming to a target schema."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregate.functions.casts import convert, parse_type

log = logging.getLogger(__name__)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def col(name: str):
    """A column reference that is safe for names holding dots or spaces."""
    return F.col(_quote(name))


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case, changing nothing else.

    Raises ``ValueError`` when two names become equal, since the result would have
    ambiguous columns.  Lower-casing twice equals lower-casing once.
    """
    lowered = [c.lower() for c in df.columns]
    seen: dict[str, str] = {}
    for original, low in zip(df.columns, lowered):
        if low in seen:
            raise ValueError(f"columns {seen[low]!r} and {original!r} both become {low!r}")
        seen[low] = original
    if lowered == df.columns:
        return df
    return df.toDF(*lowered)


def cast_columns(df: DataFrame, types: Mapping[str, str | T.DataType]) -> DataFrame:
    """Cast the named columns in place; a value that does not fit becomes NULL.

    Names are matched exactly; an absent name raises ``ValueError``.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    for name in types:
        if name not in fields:
            raise ValueError(f"column {name!r} does not exist")
    targets = {n: parse_type(t) if isinstance(t, str) else t for n, t in types.items()}
    return df.select(
        *[
            convert(col(f), fields[f], targets[f]).alias(f) if f in targets else col(f)
            for f in df.columns
        ]
    )


def conform_plan(source: T.StructType, target: T.StructType) -> list[dict]:
    """How each target field and each source column stands: same, converted, missing or extra.

    Names compare after lower-casing both sides; the result is schema metadata only.
    """
    have = {f.name.lower(): f.dataType for f in source.fields}
    wanted = {f.name.lower(): f.dataType for f in target.fields}
    plan = []
    for name, dtype in wanted.items():
        if name not in have:
            plan.append({"column_name": name, "source_type": None, "target_type": dtype, "status": "missing"})
        elif have[name] == dtype:
            plan.append({"column_name": name, "source_type": have[name], "target_type": dtype, "status": "same"})
        else:
            plan.append({"column_name": name, "source_type": have[name], "target_type": dtype, "status": "converted"})
    for name, dtype in have.items():
        if name not in wanted:
            plan.append({"column_name": name, "source_type": dtype, "target_type": None, "status": "extra"})
    return plan


def conform_schema(df: DataFrame, schema: T.StructType, report: bool = True) -> DataFrame:
    """Conform a table to a target schema in one projection.

    Every name is lower-cased and the column order kept.  A column whose name equals a
    lower-cased target field and whose type differs is converted (see
    :mod:`faregate.functions.casts`); extra columns stay; missing fields are not added.
    Target nullability is not enforced.  Missing fields and conversions are logged.
    Conforming a conformed table changes nothing.
    """
    df = lowercase_columns(df)
    wanted = {f.name.lower(): f.dataType for f in schema.fields}
    if report:
        for item in conform_plan(df.schema, schema):
            if item["status"] == "missing":
                log.warning("column %r of the target schema does not exist in the table", item["column_name"])
            elif item["status"] == "converted":
                log.info(
                    "column %r has type %s, converted to %s",
                    item["column_name"],
                    item["source_type"].simpleString(),
                    item["target_type"].simpleString(),
                )
    out = []
    for field in df.schema.fields:
        target = wanted.get(field.name)
        if target is not None and target != field.dataType:
            out.append(convert(col(field.name), field.dataType, target).alias(field.name))
        else:
            out.append(col(field.name))
    return df.select(*out)


def conformance_report(df: DataFrame, schema: T.StructType, table_name: str) -> DataFrame:
    """Table of how each column of ``df`` stands against ``schema``.

    Columns: table_name, column_name (lower case), source_type, target_type, status.
    """
    rows = [
        (
            table_name,
            item["column_name"],
            item["source_type"].simpleString() if item["source_type"] is not None else None,
            item["target_type"].simpleString() if item["target_type"] is not None else None,
            item["status"],
        )
        for item in conform_plan(df.schema, schema)
    ]
    return df.sparkSession.createDataFrame(
        rows, "table_name string, column_name string, source_type string, target_type string, status string"
    )


def cast_losses(raw: DataFrame, schema: T.StructType, table_name: str) -> DataFrame:
    """Count, per converted column, the values that conforming turned into NULL.

    One aggregate over the raw table computes every column's loss in a single scan.
    Columns: table_name, column_name, n_lost, n_rows.
    """
    lowered = lowercase_columns(raw)
    converted = [item for item in conform_plan(lowered.schema, schema) if item["status"] == "converted"]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, item in enumerate(converted):
        name = item["column_name"]
        after = convert(col(name), item["source_type"], item["target_type"])
        aggs.append(F.count_if(col(name).isNotNull() & after.isNull()).alias(f"__lost{i}"))
    counts = lowered.agg(*aggs)
    if not converted:
        return counts.select(
            F.lit(table_name).alias("table_name"), F.lit(None).cast("string").alias("column_name"),
            F.lit(0).cast("bigint").alias("n_lost"), F.col("__rows").alias("n_rows"),
        ).limit(0)
    entries = ", ".join(f"'{item['column_name']}', __lost{i}" for i, item in enumerate(converted))
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(converted)}, {entries}) as (column_name, n_lost)"),
        F.col("__rows").alias("n_rows"),
    ).select("table_name", "column_name", F.col("n_lost").cast("bigint"), F.col("n_rows").cast("bigint"))
