"""Archive listing operators: which objects hold which months, and which members to read.

The bucket listing and the member directory are metadata, a few rows per
archive. Member *content* is the bulk of the data; operators here never
touch it except where a byte count or header is the result, and the
in-window member selection pushes the window's archive keys into the member
scan so that archives outside the window are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bikeflow.functions.archive_keys import (
    archive_city,
    archive_month,
    is_csv_member,
    strict_archive_month,
    window_cutoff,
)
from bikeflow.schemas import TRIP_COLUMNS


def with_month_and_city(objects: DataFrame) -> DataFrame:
    """Every listed object with the month and city its key encodes (month null when undated)."""
    return objects.select("key", "last_modified", archive_month(F.col("key")).alias("month"), archive_city(F.col("key")).alias("city"))


def archive_manifest(objects: DataFrame) -> DataFrame:
    """Objects whose key encodes a month, with that month and the archive's city."""
    return with_month_and_city(objects).where(F.col("month").isNotNull())


def newest_first(objects: DataFrame) -> DataFrame:
    """Objects ordered by modification time, newest first, ties by key."""
    return objects.orderBy(F.desc("last_modified"), F.asc("key"))


def recent_archives(objects: DataFrame, k: int = 3, months: int = 12) -> DataFrame:
    """The k most recently modified objects, their months and the window they imply.

    Fails when one of the k keys holds no month.
    """
    top = newest_first(objects.select("key", "last_modified")).limit(k)
    # The window spans the k rows left by the top-k.
    every = Window.partitionBy()
    return (
        top.select(
            "key",
            "last_modified",
            strict_archive_month(F.col("key")).alias("month"),
            archive_city(F.col("key")).alias("city"),
        )
        .withColumn("newest_month", F.max("month").over(every))
        .withColumn("cutoff", window_cutoff(F.col("newest_month"), months))
    )


def rolling_archives(objects: DataFrame, months: int = 12) -> DataFrame:
    """Dated archives within ``months`` months of the newest month in any key.

    The cutoff is one global value, computed as a scalar subquery.
    """
    manifest = archive_manifest(objects)
    cutoff = manifest.agg(window_cutoff(F.max("month"), months)).scalar()
    return manifest.where(F.col("month") >= cutoff).withColumn("cutoff", cutoff)


def window_rows(objects: DataFrame, months: int = 12) -> list:
    """The in-window archives as (key, month, city) rows; one row per archive of the listing."""
    return rolling_archives(objects, months).select("key", "month", "city").collect()


def members_of_archives(spark: SparkSession, members: DataFrame, archive_rows: list) -> DataFrame:
    """CSV members of the given archives, with month (TIMESTAMP_NTZ) and city.

    The archive keys are pushed into the member scan as an IN filter, so
    Parquet row groups of other archives are skipped.
    """
    schema = T.StructType(
        [
            T.StructField("object_key", T.StringType()),
            T.StructField("month", T.DateType()),
            T.StructField("city", T.StringType()),
        ]
    )
    chosen = spark.createDataFrame([(r["key"], r["month"], r["city"]) for r in archive_rows], schema)
    selected = members.where(is_csv_member(F.col("member_name")) & F.col("object_key").isin([r["key"] for r in archive_rows]))
    return selected.join(chosen, "object_key").withColumn("month", F.col("month").cast("timestamp_ntz"))


def members_in_window(
    spark: SparkSession,
    objects: DataFrame,
    members: DataFrame,
    months: int = 12,
) -> DataFrame:
    """CSV members of in-window archives, with archive month (TIMESTAMP_NTZ) and city.

    The window's archive list comes from the bucket listing (a few archives
    per month and city), so it is collected and pushed into the member scan:
    archives outside the window are never read. The returned frame still
    carries ``content`` when ``members`` does, for the decoders downstream.
    """
    return members_of_archives(spark, members, window_rows(objects, months))


def archive_members(spark: SparkSession, objects: DataFrame, members: DataFrame, months: int = 12) -> DataFrame:
    """The member list of the history load, in archive order."""
    return members_in_window(spark, objects, members.select("object_key", "member_index", "member_name"), months).select(
        "object_key", "member_index", "member_name", "month", "city"
    )


def first_csv_members(objects: DataFrame, members: DataFrame) -> DataFrame:
    """For each '.zip' object, its first CSV member in archive order."""
    zips = objects.where(F.col("key").endswith(".zip")).select(F.col("key").alias("object_key"))
    first = (
        members.where(is_csv_member(F.col("member_name")))
        .join(zips, "object_key", "left_semi")
        .groupBy("object_key")
        .agg(F.min(F.struct("member_index", "member_name")).alias("m"))
    )
    return first.select("object_key", "m.member_index", "m.member_name")


def archive_inventory(objects: DataFrame, members: DataFrame, months: int = 12) -> DataFrame:
    """Every object with month, city, window membership, member count and CSV bytes."""
    csv = is_csv_member(F.col("member_name"))
    per_object = members.groupBy(F.col("object_key").alias("key")).agg(
        F.count(F.lit(1)).alias("n_members"),
        F.count_if(csv).alias("n_csv_members"),
        F.sum(F.when(csv, F.octet_length("content"))).cast("bigint").alias("csv_bytes"),
    )
    in_window = rolling_archives(objects, months).select("key", F.lit(True).alias("in_window"))
    return (
        with_month_and_city(objects)
        .join(in_window, "key", "left")
        .join(per_object, "key", "left")
        .select(
            "key",
            "month",
            "city",
            F.coalesce("in_window", F.lit(False)).alias("in_window"),
            F.coalesce("n_members", F.lit(0)).cast("bigint").alias("n_members"),
            F.coalesce("n_csv_members", F.lit(0)).cast("bigint").alias("n_csv_members"),
            F.coalesce("csv_bytes", F.lit(0)).cast("bigint").alias("csv_bytes"),
        )
    )


def member_schema_drift(members: DataFrame) -> DataFrame:
    """Header, byte-order mark and UTF-8 validity of every CSV member, computed in the JVM.

    The header is the bytes before the first LF, without a leading UTF-8
    byte-order mark and a trailing CR, decoded as UTF-8 when valid and as
    ISO-8859-1 otherwise, split on commas, each name stripped of one pair
    of enclosing double quotes.
    """
    bom = F.lit(bytes.fromhex("EFBBBF"))
    cr = F.lit(b"\r")
    layout = F.array(*[F.lit(c) for c in TRIP_COLUMNS])
    # Casting binary to string reinterprets the bytes without decoding, and
    # substring_index then cuts at the first LF byte.
    first_line = F.substring_index(F.col("content").cast("string"), "\n", 1).cast("binary")
    line = F.col("_line")

    def unquote(n):
        return F.when((F.length(n) >= 2) & n.startswith('"') & n.endswith('"'), n.substr(F.lit(2), F.length(n) - 2)).otherwise(n)

    return (
        members.where(is_csv_member(F.col("member_name")))
        .select(
            "object_key",
            "member_index",
            "member_name",
            (F.substring("content", 1, 3) == bom).alias("has_bom"),
            F.expr("is_valid_utf8(cast(content as string))").alias("is_utf8"),
            first_line.alias("_line"),
        )
        .withColumn("_line", F.when(F.col("has_bom"), F.expr("substring(_line, 4)")).otherwise(line))
        .withColumn(
            "_line",
            F.when(F.substring(line, -1, 1) == cr, F.expr("substring(_line, 1, octet_length(_line) - 1)")).otherwise(line),
        )
        .withColumn(
            "_names",
            F.transform(
                F.split(
                    F.when(F.expr("is_valid_utf8(cast(_line as string))"), F.decode(line, "UTF-8")).otherwise(
                        F.decode(line, "ISO-8859-1")
                    ),
                    ",",
                    -1,
                ),
                unquote,
            ),
        )
        .select(
            "object_key",
            "member_index",
            "member_name",
            "has_bom",
            "is_utf8",
            (F.col("_names") == layout).alias("header_in_order"),
            F.filter(layout, lambda c: ~F.array_contains(F.col("_names"), c)).alias("missing_columns"),
            F.filter("_names", lambda c: ~F.array_contains(layout, c)).alias("extra_columns"),
        )
    )


# DuckDB text of the object listing with the month and city of every key.
LISTING_CTE_SQL = r"""listing AS (
    SELECT key, last_modified,
           CASE WHEN length(tok) = 6 AND try_cast(substr(tok, 1, 4) AS INTEGER) >= 1
                     AND try_cast(substr(tok, 5, 2) AS INTEGER) BETWEEN 1 AND 12
                THEN make_date(try_cast(substr(tok, 1, 4) AS INTEGER), try_cast(substr(tok, 5, 2) AS INTEGER), 1)
           END AS month,
           CASE WHEN starts_with(key, 'JC') THEN 'Jersey City' ELSE 'NYC' END AS city
    FROM (SELECT *, regexp_extract(key, '(\d{6})', 1) AS tok FROM bucket_objects) AS t
),
manifest AS (SELECT * FROM listing WHERE month IS NOT NULL),
rolling AS (
    SELECT m.*, c.cutoff
    FROM manifest m, (SELECT CAST(max(month) - INTERVAL 11 MONTH AS DATE) AS cutoff FROM manifest) c
    WHERE m.month >= c.cutoff
)"""

_CSV_MEMBER_SQL = "suffix(member_name, '.csv') AND NOT starts_with(member_name, '__MACOSX')"

ARCHIVE_MANIFEST_SQL = "WITH " + LISTING_CTE_SQL + "\nSELECT key, last_modified, month, city FROM manifest"
ROLLING_ARCHIVES_SQL = "WITH " + LISTING_CTE_SQL + "\nSELECT key, last_modified, month, city, cutoff FROM rolling"
RECENT_ARCHIVES_SQL = (
    "WITH " + LISTING_CTE_SQL + """,
top AS (SELECT * FROM listing ORDER BY last_modified DESC, key LIMIT 3)
SELECT key, last_modified, month, city, max(month) OVER () AS newest_month,
       CAST(max(month) OVER () - INTERVAL 11 MONTH AS DATE) AS cutoff
FROM top"""
)
ARCHIVE_MEMBERS_SQL = (
    "WITH " + LISTING_CTE_SQL + """
SELECT z.object_key, z.member_index, z.member_name, CAST(r.month AS TIMESTAMP) AS month, r.city
FROM zip_members z JOIN rolling r ON z.object_key = r.key
WHERE """ + _CSV_MEMBER_SQL
)
FIRST_CSV_MEMBERS_SQL = (
    """SELECT object_key, min(member_index) AS member_index, arg_min(member_name, member_index) AS member_name
FROM zip_members
WHERE """ + _CSV_MEMBER_SQL + """
  AND object_key IN (SELECT key FROM bucket_objects WHERE suffix(key, '.zip'))
GROUP BY object_key"""
)
ARCHIVE_INVENTORY_SQL = (
    "WITH " + LISTING_CTE_SQL + """,
per_object AS (
    SELECT object_key, count(*) AS n_members,
           count(*) FILTER (WHERE """ + _CSV_MEMBER_SQL + """) AS n_csv_members,
           sum(octet_length(content)) FILTER (WHERE """ + _CSV_MEMBER_SQL + """) AS csv_bytes
    FROM zip_members GROUP BY object_key
)
SELECT l.key, l.month, l.city, r.key IS NOT NULL AS in_window,
       CAST(coalesce(p.n_members, 0) AS BIGINT) AS n_members,
       CAST(coalesce(p.n_csv_members, 0) AS BIGINT) AS n_csv_members,
       CAST(coalesce(p.csv_bytes, 0) AS BIGINT) AS csv_bytes
FROM listing l LEFT JOIN rolling r ON l.key = r.key LEFT JOIN per_object p ON p.object_key = l.key"""
)
