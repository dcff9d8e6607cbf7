"""Admission of uploaded files: the checks made at the door, per file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.config import MAX_UPLOAD_BYTES, MAX_UPLOAD_ROWS, REQUIRED_COLUMNS
from gridpulse.functions.text import WHITESPACE


def header_names(header: Column) -> Column:
    """Header split on commas, each name trimmed and lower-cased."""
    return F.transform(F.split(header, ","), lambda x: F.lower(F.btrim(x, F.lit(WHITESPACE))))


def required_columns(kind: Column) -> Column:
    expr = None
    for name, cols in REQUIRED_COLUMNS.items():
        arr = F.array(*[F.lit(c) for c in cols])
        expr = F.when(kind == name, arr) if expr is None else expr.when(kind == name, arr)
    return expr


def row_counts(reading_rows: DataFrame, zone_rows: DataFrame, household_rows: DataFrame) -> DataFrame:
    """Data rows per upload in the row table of each kind: ``upload_id, kind, data_rows``."""

    def count(df, kind):
        return df.groupBy("upload_id").agg(F.count("*").alias("data_rows")).withColumn("kind", F.lit(kind))

    return count(reading_rows, "readings").unionByName(count(zone_rows, "zones")).unionByName(
        count(household_rows, "households")
    )


def batch_admission(
    files: DataFrame, reading_rows: DataFrame, zone_rows: DataFrame, household_rows: DataFrame
) -> DataFrame:
    """One row per uploaded file: ``upload_id, kind, data_rows, admitted, reason``.

    Checks in order: ``empty_file``, ``too_large``, ``missing_columns``,
    ``header_only``, ``too_many_rows``; the first failing one is the reason.
    """
    counts = row_counts(reading_rows, zone_rows, household_rows)
    df = files.join(counts, ["upload_id", "kind"], "left").withColumn(
        "data_rows", F.coalesce(F.col("data_rows"), F.lit(0)).cast("bigint")
    )
    missing = F.size(F.array_except(required_columns(F.col("kind")), header_names(F.col("header")))) > 0
    reason = (
        F.when((F.col("size_bytes") == 0) | F.col("header").isNull(), F.lit("empty_file"))
        .when(F.col("size_bytes") > MAX_UPLOAD_BYTES, F.lit("too_large"))
        .when(missing, F.lit("missing_columns"))
        .when(F.col("data_rows") == 0, F.lit("header_only"))
        .when(F.col("data_rows") > MAX_UPLOAD_ROWS, F.lit("too_many_rows"))
    )
    return df.select(
        "upload_id",
        "kind",
        "data_rows",
        reason.isNull().alias("admitted"),
        reason.alias("reason"),
    )


def admitted_uploads(admission: DataFrame, kind: str) -> DataFrame:
    """``upload_id`` of admitted files of one kind."""
    return admission.filter((F.col("kind") == kind) & F.col("admitted")).select("upload_id")


# ----------------------------------------------------------------------
# Expected-result SQL (DuckDB): ``adm`` holds one verdict row per uploaded file.

# Characters trimmed from text fields: space, tab, LF, CR, FF, VT.
WS_SQL = "(' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"

ADMISSION_CTES_SQL = """row_counts AS (
    SELECT upload_id, 'readings' AS kind, count(*) AS n FROM reading_uploads GROUP BY 1
    UNION ALL SELECT upload_id, 'zones', count(*) FROM zone_uploads GROUP BY 1
    UNION ALL SELECT upload_id, 'households', count(*) FROM household_uploads GROUP BY 1
),
headers AS (
    SELECT f.*, coalesce(c.n, 0) AS data_rows,
           list_transform(string_split(f.header, ','), lambda x: lower(trim(x, __WS__))) AS names,
           CASE f.kind WHEN 'readings' THEN ['household_id', 'zone_id', 'archetype', 'timestamp', 'load_kw']
                       WHEN 'zones' THEN ['zone_id', 'zone_name', 'capacity_kw']
                       WHEN 'households' THEN ['household_id', 'zone_id', 'name', 'email', 'archetype'] END AS req
    FROM upload_files f LEFT JOIN row_counts c ON c.upload_id = f.upload_id AND c.kind = f.kind
),
adm AS (
    SELECT upload_id, kind, data_rows, received_at,
           CASE WHEN size_bytes = 0 OR header IS NULL THEN 'empty_file'
                WHEN size_bytes > 26214400 THEN 'too_large'
                WHEN NOT list_has_all(names, req) THEN 'missing_columns'
                WHEN data_rows = 0 THEN 'header_only'
                WHEN data_rows > 500000 THEN 'too_many_rows' END AS reason
    FROM headers
)""".replace("__WS__", WS_SQL)

BATCH_ADMISSION_SQL = "WITH " + ADMISSION_CTES_SQL + """
SELECT upload_id, kind, data_rows, reason IS NULL AS admitted, reason FROM adm"""
