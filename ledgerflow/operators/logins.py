"""Portal login analytics: the activity log and its reports.

Locations come from address ranges.  A range join would be a nested loop,
so ranges are cut at fixed-size blocks of the address space (``/16`` by
default): each login joins only the ranges overlapping its block, an
equi-join, and a range test finishes the match.  Ranges do not overlap, so
at most one matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.paging import number_rows, top_k

BLOCK_BITS = 16
ACTIVITY_COLUMNS = ["username", "email", "type", "login_time", "ip_address", "location"]


def client_address(forwarded_for: Column, remote_address: Column) -> Column:
    """First forwarded address (trimmed) if the list is non-empty, else the socket address, else 'unknown'."""
    first = F.trim(F.split(forwarded_for, ",").getItem(0))
    return (F.when(forwarded_for.isNotNull() & (forwarded_for != ""), first)
            .when(remote_address.isNotNull() & (remote_address != ""), remote_address)
            .otherwise(F.lit("unknown")))


def ipv4_number(address: Column) -> Column:
    """A dotted IPv4 address (an ``::ffff:`` prefix dropped) as a long; null if not IPv4."""
    bare = F.regexp_replace(address, r"^::ffff:", "")
    octets = F.split(bare, r"\.")
    valid = bare.rlike(r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$")
    parts = [octets.getItem(i).cast("bigint") for i in range(4)]
    in_range = F.greatest(*parts) <= 255
    number = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(valid & in_range, number)


def enrich_logins(logins: DataFrame, geo_ranges: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Each login with its client address and 'City, Country' location."""
    lg = logins.withColumn(
        "ip_address", client_address(F.col("forwarded_for"), F.col("remote_address")))
    lg = lg.withColumn("_ip", ipv4_number(F.col("ip_address"))).withColumn(
        "_block", F.shiftright(F.col("_ip"), block_bits))
    ranges = (geo_ranges.withColumn("_block", F.explode(F.sequence(F.shiftright("ip_start", block_bits),
                                                                    F.shiftright("ip_end", block_bits))))
              .select("_block", "ip_start", "ip_end", "city", "country"))
    joined = lg.join(ranges, (lg["_block"] == ranges["_block"]) & (lg["_ip"] >= ranges["ip_start"])
                     & (lg["_ip"] <= ranges["ip_end"]), "left")
    location = F.when(F.col("ip_start").isNull(), F.lit("Unknown")).otherwise(
        F.concat(F.coalesce("city", F.lit("Unknown City")), F.lit(", "), F.coalesce("country", F.lit("Unknown Country"))))
    return joined.select("username", "email", "type", "login_time", "ip_address", location.alias("location"))


def search_logins(activity: DataFrame, username: str | None = None, ip: str | None = None,
                  login_type: str | None = None, start=None, end=None, page_size: int = 50) -> DataFrame:
    t = activity
    if username:
        t = t.filter(F.col("username").ilike(f"%{username}%"))
    if ip:
        t = t.filter(F.col("ip_address").ilike(f"%{ip}%"))
    if login_type:
        t = t.filter(F.col("type") == login_type)
    if start:
        t = t.filter(F.col("login_time") >= F.lit(start).cast("timestamp"))
    if end:
        t = t.filter(F.col("login_time") <= F.lit(end).cast("timestamp"))
    order = [F.col("login_time").desc(), F.col("username").asc(), F.col("ip_address").asc(),
             F.col("email").asc(), F.col("type").asc(), F.col("location").asc()]
    return number_rows(t, order, total="total", page_size=page_size).select(
        *ACTIVITY_COLUMNS, "row_no", "total", "pages")


def login_summary(activity: DataFrame, as_of) -> DataFrame:
    return activity.agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count_if(F.col("type") == "switch").cast("bigint").alias("switch_logins"),
        F.count_if(F.col("type") == "dfsp").cast("bigint").alias("dfsp_logins"),
        F.count_distinct(F.lower("username")).cast("bigint").alias("users"),
        F.count_distinct("ip_address").cast("bigint").alias("addresses"),
        F.count_if(F.to_date("login_time") == F.lit(as_of).cast("date")).cast("bigint").alias("today"))


def daily_counts(activity: DataFrame, switch: str = "switch_logins", dfsp: str = "dfsp_logins") -> DataFrame:
    return activity.groupBy(F.to_date("login_time").alias("login_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count_if(F.col("type") == "switch").cast("bigint").alias(switch),
        F.count_if(F.col("type") == "dfsp").cast("bigint").alias(dfsp))


def daily_logins(activity: DataFrame, as_of) -> DataFrame:
    since = F.lit(as_of).cast("timestamp") - F.expr("INTERVAL 7 DAYS")
    return daily_counts(activity.filter(F.col("login_time") >= since)).orderBy(F.col("login_date").desc())


def top_users(activity: DataFrame, k: int = 10) -> DataFrame:
    g = activity.groupBy("username", "email", "type", "location").agg(
        F.count(F.lit(1)).cast("bigint").alias("logins"), F.max("login_time").alias("last_login"))
    order = [F.col("logins").desc(), F.col("last_login").desc(), F.col("username").asc_nulls_first(),
             F.col("email").asc_nulls_first(), F.col("type").asc_nulls_first(), F.col("location").asc_nulls_first()]
    return top_k(g, order, k).select("rank", "username", "email", "type", "location", "logins", "last_login")


def approx_login_reach(activity: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per login day: exact rows, approximate distinct users (case ignored) and addresses."""
    return activity.groupBy(F.to_date("login_time").alias("login_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.approx_count_distinct(F.lower("username"), rsd).cast("bigint").alias("users"),
        F.approx_count_distinct("ip_address", rsd).cast("bigint").alias("addresses"))


# Reference SQL (DuckDB, raw tables as views) stating what the login reports return.
ENRICH_LOGINS_SQL = """
WITH l AS (
  SELECT username, email, type, login_time,
         CASE WHEN forwarded_for IS NOT NULL AND forwarded_for <> ''
                THEN trim(split_part(forwarded_for, ',', 1))
              WHEN remote_address IS NOT NULL AND remote_address <> '' THEN remote_address
              ELSE 'unknown' END AS ip_address
  FROM logins
), n AS (
  SELECT *, CASE WHEN regexp_matches(regexp_replace(ip_address, '^::ffff:', ''),
                                     '^[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}$')
                 THEN regexp_replace(ip_address, '^::ffff:', '') END AS bare
  FROM l
), v AS (
  SELECT *, CASE WHEN bare IS NOT NULL
                  AND greatest(split_part(bare, '.', 1)::BIGINT, split_part(bare, '.', 2)::BIGINT,
                               split_part(bare, '.', 3)::BIGINT, split_part(bare, '.', 4)::BIGINT) <= 255
                 THEN split_part(bare, '.', 1)::BIGINT * 16777216 + split_part(bare, '.', 2)::BIGINT * 65536
                      + split_part(bare, '.', 3)::BIGINT * 256 + split_part(bare, '.', 4)::BIGINT END AS ip
  FROM n
)
SELECT username, email, type, login_time, ip_address,
       CASE WHEN g.ip_start IS NULL THEN 'Unknown'
            ELSE coalesce(g.city, 'Unknown City') || ', ' || coalesce(g.country, 'Unknown Country') END AS location
FROM v LEFT JOIN geo_ranges g ON v.ip BETWEEN g.ip_start AND g.ip_end
"""

DAILY_LOGINS_SQL = """
SELECT CAST(login_time AS DATE) AS login_date, count(*) AS total,
       count(*) FILTER (WHERE type = 'switch') AS switch_logins,
       count(*) FILTER (WHERE type = 'dfsp') AS dfsp_logins
FROM logins
WHERE login_time >= TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 7 DAY
GROUP BY 1 ORDER BY 1 DESC
"""
