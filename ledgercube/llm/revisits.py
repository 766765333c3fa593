"""Resolve "not modified" revisits of web archives to full responses.

A revisit record says that a page had not changed; its body stands in an
earlier response.  Each revisit takes the latest earlier full response of the
same canonical URL.  If the validators agree, the response's body and headers
hold for the revisit too, with those headers updated that such an answer may
update.

"Earlier" means a smaller (warc_date, record_id).  Records without URL or date
have no earlier response.  Everything is plain DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercube.session import new_work_dir

#: Headers that describe the message itself, which a 304 answer may not change.
FIXED_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
)
RESOLVED, DIFFERS, MISSING = "resolved", "validators differ", "no earlier response"

_URL = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?(?i:www[0-9]*\.)?([^/:?#]*)(?::([0-9]*))?([^?#]*)(\?[^#]*)?"


def canonical_url(url: Column) -> Column:
    """Host in lower case without ``www``, path, and sorted query parameters;
    scheme, user, default ports, fragment and a final slash do not count."""
    host, port, path, query = (F.regexp_extract(F.trim(url), _URL, i) for i in range(1, 5))
    params = F.array_join(F.array_sort(F.split(F.substr(query, F.lit(2)), "&")), "&")
    return F.concat(
        F.lower(host), F.when(port.isin("", "80", "443"), "").otherwise(F.concat(F.lit(":"), port)),
        F.regexp_replace(path, "/+$", ""), F.when(F.length(query) > 1, F.concat(F.lit("?"), params)).otherwise(""),
    )


def headers(block: str) -> Column:
    """The fields of an HTTP header block, names in lower case, in their order."""
    return F.expr(f"""transform(
        filter(split(coalesce({block}, ''), '\\r?\\n'), x -> x rlike '^[^\\\\s:]+:'),
        x -> struct(lower(split(x, ':', 2)[0]) as name, trim(split(x, ':', 2)[1]) as value))""")


def _field(name: str) -> Column:
    return F.expr(f"try_element_at(filter(headers, x -> x.name = '{name}'), 1).value")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: record_id, target_uri, warc_date, outcome,
    response_id, headers and payload; the last three are null unless resolved.

    ``records`` has record_id, warc_type, target_uri, warc_date, http_headers
    (the status line and fields as delivered) and payload.  Responses with
    status 200 are full.  A revisit that stands twice has two equal rows; a
    response that stands twice counts once.
    """
    spark = records.sparkSession
    status = F.regexp_extract(F.coalesce("http_headers", F.lit("")), r"^HTTP/\S+\s+([0-9]{3})", 1)
    parsed = records.select(
        "record_id", "target_uri", "warc_date", "payload", canonical_url(F.col("target_uri")).alias("url"),
        headers("http_headers").alias("headers"), (F.col("warc_type") == "revisit").alias("revisit"),
        ((F.col("warc_type") == "response") & (status == "200")).alias("full"),
    ).where("revisit or full")
    keys = parsed.where("url is not null and warc_date is not null").select(
        "url", "warc_date", "record_id", "revisit",
        F.when(F.col("full"), F.struct(
            F.col("record_id").alias("response_id"),
            F.regexp_replace(_field("etag"), "^W/", "").alias("etag"), _field("last-modified").alias("modified"),
        )).alias("response"),
    )
    # Ranges of (url, date, record) are even however often one URL was visited.
    # The last response of a range is carried to the ranges after it.
    folder = new_work_dir(spark, "revisits")
    ranges = keys.repartitionByRange("url", "warc_date", "record_id").withColumn("part", F.spark_partition_id())
    ranges.write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")
    before = Window.partitionBy("part", "url").orderBy("warc_date", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    parts_before = Window.partitionBy("url").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        keys.groupBy("url", "part")
        .agg(F.max_by("response", F.when(F.col("response").isNotNull(), F.struct("warc_date", "record_id"))).alias("last"))
        .select("url", "part", F.last("last", ignorenulls=True).over(parts_before).alias("carried"))
        .where("carried is not null")
    )
    matched = (
        keys.withColumn("own", F.last("response", ignorenulls=True).over(before)).where("revisit")
        .join(carried, ["url", "part"], "left")
        .select("record_id", "url", "warc_date", F.coalesce("own", "carried").alias("found"))
        .dropDuplicates(["record_id", "url", "warc_date"])
    )
    revisits = parsed.where("revisit").select("record_id", "target_uri", "url", "warc_date", "headers").join(
        matched, ["record_id", "url", "warc_date"], "left")
    etag, modified = F.regexp_replace(_field("etag"), "^W/", ""), _field("last-modified")
    agree = F.coalesce(etag == F.col("found.etag"), modified == F.col("found.modified"), F.lit(True))
    judged = revisits.withColumn(
        "outcome", F.when(F.col("found").isNull(), MISSING).when(agree, RESOLVED).otherwise(DIFFERS)
    ).withColumn("response_id", F.when(F.col("outcome") == RESOLVED, F.col("found.response_id"))).drop("found")
    bodies = parsed.where("full").select(
        F.col("record_id").alias("response_id"), F.col("headers").alias("full_headers"), "payload"
    ).dropDuplicates(["response_id"])
    fixed = ", ".join(f"'{name}'" for name in FIXED_HEADERS)
    merged = F.expr(f"""concat(
        filter(full_headers, x -> x.name in ({fixed}) or not exists(headers, y -> y.name = x.name)),
        filter(headers, x -> x.name not in ({fixed})))""")
    return judged.join(bodies, "response_id", "left").select(
        "record_id", "target_uri", "warc_date", "outcome", "response_id",
        F.when(F.col("response_id").isNotNull(), merged).alias("headers"), "payload",
    )
