"""Crawl planning and crawl monitoring over the domain list and captures.

Dates and hours are computed from epoch microseconds, so results are in UTC
whatever the session time zone is.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stacklens.functions.keys import domain_key, is_success, outcome
from stacklens.operators.extract import once_per_capture, repeated_ids
from stacklens.storage import shared_dir

_US_PER_DAY = 86_400_000_000
_US_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_US_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_US_PER_HOUR)) * F.lit(_US_PER_HOUR))


# --- domain list ------------------------------------------------------------------

MAX_DOMAIN_CHARS = 253


def invalid_reason(domain: Column) -> Column:
    """Why no HTTPS request can be built from a raw domain; null when it can."""
    stripped = F.regexp_replace(domain, r"^\s+|\s+\z", "")
    return (
        F.when(domain.isNull(), F.lit("null"))
        .when(domain == "", F.lit("empty"))
        .when(domain != stripped, F.lit("whitespace"))
        .when(domain.rlike(r"[ \t/:@]"), F.lit("bad_char"))
        .when(~domain.contains("."), F.lit("no_dot"))
        .when(F.length(domain) > MAX_DOMAIN_CHARS, F.lit("too_long"))
    )


def validate_domains(domain_list: DataFrame) -> DataFrame:
    reason = invalid_reason(F.col("root_domain"))
    return domain_list.select("entry_id", "root_domain", reason.isNull().alias("valid"), reason.alias("reason"))


def valid_domains(domain_list: DataFrame) -> DataFrame:
    return domain_list.where(invalid_reason(F.col("root_domain")).isNull())


def build_requests(domain_list: DataFrame) -> DataFrame:
    """One HTTPS URL per list row, or an ``invalid_domain`` error row.

    The domain is used as delivered: no trimming, lower-casing, http or www
    fallback.  A bad row becomes an error row and never stops the job.
    """
    valid = invalid_reason(F.col("root_domain")).isNull()
    return domain_list.select(
        "entry_id",
        F.col("root_domain").alias("domain"),
        F.when(valid, F.concat(F.lit("https://"), F.col("root_domain"))).alias("url"),
        F.when(~valid, F.lit("invalid_domain")).alias("error"),
    )


def distinct_crawl_targets(domain_list: DataFrame) -> DataFrame:
    """One crawl target per valid host key, however many lists name it."""
    return (
        valid_domains(domain_list)
        .withColumn("domain", domain_key(F.col("root_domain")))
        .groupBy("domain")
        .agg(
            F.count(F.lit(1)).alias("n_entries"),
            F.min_by("entry_id", F.struct("added_at", "entry_id")).alias("first_entry_id"),
            F.array_sort(F.collect_set("list_name")).alias("lists"),
            F.min("list_rank").alias("best_rank"),
        )
    )


def resume_crawl(domain_list: DataFrame, captures: DataFrame) -> DataFrame:
    """List rows with no fetch attempt yet, matched by entry id only."""
    attempted = captures.select("entry_id").where(F.col("entry_id").isNotNull())
    return domain_list.select("entry_id", "root_domain").join(attempted, "entry_id", "left_anti")


# --- fetch batches ------------------------------------------------------------------


def plan_fetch_batches(domain_list: DataFrame, batch_size: int = 1000, per_host: int = 2) -> DataFrame:
    """Assign each valid list row to a fetch batch.

    Rows are sorted by (host, entry_id) with a range partitioning, numbered
    with a global index (partition offsets from per-partition counts, the
    zip-with-index technique) and dealt round-robin over B batches, where
    B = max(ceil(n / batch_size), ceil(m / per_host)) and m is the largest
    host.  A host's rows hold consecutive indexes, so it lands at most
    ``per_host`` times in any batch, and every batch holds at most
    ``batch_size`` rows.  No task ever sees more than its range partition,
    so a hot host is split across tasks like any other key range.
    """
    rows = valid_domains(domain_list).select("entry_id", domain_key(F.col("root_domain")).alias("host"))
    stats = rows.groupBy("host").count().agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.coalesce(F.max("count"), F.lit(0)).alias("m")
    ).first()
    n, m = int(stats["n"]), int(stats["m"])
    n_batches = max(math.ceil(n / batch_size), math.ceil(m / per_host), 1)

    spark = domain_list.sparkSession
    shared_dir(spark)
    # The range count follows spark.sql.shuffle.partitions, sized for the data.
    ordered = rows.repartitionByRange("host", "entry_id").sortWithinPartitions("host", "entry_id")

    def number_partition(batches):
        # Defined inline so executors receive it by value.
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        offset = 0
        for pdf in batches:
            n = len(pdf)
            yield pd.DataFrame({"entry_id": pdf["entry_id"].to_numpy(), "pid": pid, "local": range(offset, offset + n)})
            offset += n

    numbered = ordered.select("entry_id").mapInPandas(
        number_partition, "entry_id long, pid int, local long"
    ).checkpoint()
    counts = sorted((r["pid"], r["count"]) for r in numbered.groupBy("pid").count().collect())
    offsets, running = [], 0
    for pid, cnt in counts:
        offsets.append((pid, running))
        running += cnt
    offset_df = spark.createDataFrame(offsets, "pid int, offset long")
    return numbered.join(F.broadcast(offset_df), "pid").select(
        "entry_id", ((F.col("offset") + F.col("local")) % F.lit(n_batches)).cast("bigint").alias("batch")
    )


# --- captures monitoring ----------------------------------------------------------


def fetch_outcomes(captures: DataFrame) -> DataFrame:
    return (
        captures.select(
            utc_date(F.col("fetched_at")).alias("fetch_date"),
            outcome(F.col("status"), F.col("error")).alias("outcome"),
            "capture_id",
            domain_key(F.col("domain")).alias("dkey"),
        )
        .groupBy("fetch_date", "outcome")
        .agg(
            F.countDistinct("capture_id").alias("n_captures"),
            F.countDistinct("dkey").alias("n_domains"),
        )
    )


def _once_per_capture(captures: DataFrame, *cols: str) -> DataFrame:
    """Exact copies collapsed on the narrow projection they are needed in.

    Copies are identical, so whole-row de-duplication is exact and runs as a
    hash aggregate with map-side combining."""
    return captures.select("capture_id", *cols).dropDuplicates()


def host_fetch_health(captures: DataFrame) -> DataFrame:
    rows = _once_per_capture(captures, "domain", "status", "error", "fetched_at").where(
        F.col("domain").isNotNull()
    )
    ok = is_success(F.col("status"), F.col("error"))
    return (
        rows.withColumn("domain", domain_key(F.col("domain")))
        .groupBy("domain")
        .agg(
            F.count(F.lit(1)).alias("n_attempts"),
            F.count(F.when(ok, 1)).alias("n_success"),
            F.count(F.when(F.col("error").isNull() & F.col("status").isNotNull() & ~ok, 1)).alias(
                "n_http_error"
            ),
            F.count(F.when(F.col("error") == "timeout", 1)).alias("n_timeout"),
            F.count(F.when(F.col("error").isNotNull() & (F.col("error") != "timeout"), 1)).alias(
                "n_other_error"
            ),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )


RETRYABLE_ERRORS = ("timeout", "connection_refused", "tls_error")
RETRYABLE_STATUSES = (429, 500, 502, 503, 504)


def crawl_retry_candidates(captures: DataFrame) -> DataFrame:
    rows = _once_per_capture(captures, "domain", "status", "error", "fetched_at").where(
        F.col("domain").isNotNull()
    )
    ok = is_success(F.col("status"), F.col("error"))
    latest = F.max_by(
        F.struct("capture_id", "fetched_at", "status", "error"), F.struct("fetched_at", "capture_id")
    )
    per_domain = (
        rows.withColumn("domain", domain_key(F.col("domain")))
        .groupBy("domain")
        .agg(
            latest.alias("last"),
            F.count(F.lit(1)).alias("n_attempts"),
            F.count(F.when(ok, 1)).alias("n_success"),
        )
    )
    last = F.col("last")
    retry = F.coalesce(last["error"].isin(*RETRYABLE_ERRORS), F.lit(False)) | last["status"].isin(*RETRYABLE_STATUSES)
    return per_domain.where(retry).select(
        "domain",
        last["capture_id"].alias("last_capture_id"),
        last["fetched_at"].alias("last_fetched_at"),
        outcome(last["status"], last["error"]).alias("last_outcome"),
        "n_attempts",
        "n_success",
    )


def late_arrivals(captures: DataFrame) -> DataFrame:
    rows = _once_per_capture(captures, "fetched_at", "ingested_at")
    lag_us = F.unix_micros("ingested_at") - F.unix_micros("fetched_at")
    return (
        rows.select(utc_date(F.col("fetched_at")).alias("fetch_date"), lag_us.alias("lag_us"))
        .groupBy("fetch_date")
        .agg(
            F.count(F.lit(1)).alias("n_captures"),
            F.count(F.when(F.col("lag_us") >= F.lit(24 * _US_PER_HOUR), 1)).alias("n_late"),
            (F.max("lag_us") / F.lit(float(_US_PER_HOUR))).alias("max_lag_hours"),
        )
    )


# --- capture validation ------------------------------------------------------------


def _row_issues() -> Column:
    """Failed checks of one stored row (needs status, error, both times and
    the ``no_headers`` / ``no_body`` flags)."""
    status, error = F.col("status"), F.col("error")
    return F.array_compact(
        F.array(
            F.when(status.isNull() & error.isNull(), F.lit("no_outcome")),
            F.when(status.isNotNull() & error.isNotNull(), F.lit("conflicting_outcome")),
            F.when(~status.between(100, 599), F.lit("bad_status")),
            F.when(F.col("ingested_at") < F.col("fetched_at"), F.lit("time_order")),
            F.when(status.isNotNull() & (F.col("no_headers") | F.col("no_body")), F.lit("missing_payload")),
        )
    )


def quarantine_reasons(captures: DataFrame) -> DataFrame:
    """(capture_id, reason, n_rows) for every capture that breaks the contract.

    Only narrow columns and two null flags are shuffled, never bodies.  Every
    occurrence of a capture id after the first is a ``duplicate_copy``.
    """
    narrow = captures.select(
        "capture_id", "status", "error", "fetched_at", "ingested_at",
        F.col("headers").isNull().alias("no_headers"), F.col("body").isNull().alias("no_body"),
    )
    per_capture = narrow.select("capture_id", _row_issues().alias("issues")).groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.first("issues").alias("issues"),
    )
    reason_type = "array<struct<reason:string,n_rows:bigint>>"
    checks = per_capture.select(
        "capture_id",
        F.explode(
            F.concat(
                F.transform("issues", lambda i: F.struct(i.alias("reason"), F.lit(1).cast("bigint").alias("n_rows"))),
                F.when(
                    F.col("occurrences") > 1,
                    F.array(F.struct(F.lit("duplicate_copy").alias("reason"),
                                     (F.col("occurrences") - 1).cast("bigint").alias("n_rows"))),
                ).otherwise(F.array().cast(reason_type)),
            )
        ).alias("c"),
    )
    return checks.select("capture_id", "c.reason", "c.n_rows")


def quarantined_rows(captures: DataFrame) -> DataFrame:
    """Stored rows that fail a check, and every copy after the first, with the array of their reasons.

    Rows whose id occurs once are filtered where they are; only rows with a
    repeated id are numbered, which needs them together.
    """
    repeated = repeated_ids(captures)
    order = Window.partitionBy("capture_id").orderBy(F.lit(1))
    copies = captures.join(repeated, "capture_id", "left_semi").withColumn("copy", F.row_number().over(order))
    once = captures.join(repeated, "capture_id", "left_anti").withColumn("copy", F.lit(1))
    flagged = (
        once.unionByName(copies)
        .withColumns({"no_headers": F.col("headers").isNull(), "no_body": F.col("body").isNull()})
        .withColumn("reasons", F.array_compact(F.concat(_row_issues(), F.array(F.when(F.col("copy") > 1, "duplicate_copy")))))
    )
    return flagged.where(F.size("reasons") > 0).select(*captures.columns, "reasons")


def clean_captures(captures: DataFrame) -> DataFrame:
    """One row per capture id whose row passes every check (copies collapsed)."""
    flagged = captures.withColumns(
        {"no_headers": F.col("headers").isNull(), "no_body": F.col("body").isNull()}
    )
    return once_per_capture(flagged.where(F.size(_row_issues()) == 0).drop("no_headers", "no_body"))
