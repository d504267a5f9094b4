"""Data quality and reconciliation reports for job board feeds. IDs and sources are always matched exactly."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireloom.functions.salaries import to_stored_band
from hireloom.functions.text import fingerprint, is_blank
from hireloom.operators.cleaning import (
    clean_dates,
    clean_salaries,
    normalize_location,
    parse_fields,
)
from hireloom.operators.dedup import dedup_keep_first
from hireloom.schemas import FEED_COLUMNS
from hireloom.sources.tables import broadcast_if_small, read_table
from hireloom.warehouse import Warehouse


def _drop_null_posting_ids(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("posting_id").isNotNull())


def source_scorecard(raw: DataFrame) -> DataFrame:
    """Return each source's volume, count of postings it delivered first, parsed row counts and mean posting age."""
    age_days = F.datediff(F.col("scraped_at").cast("date"), "posted_date_parsed")
    source_metrics = (
        clean_salaries(clean_dates(raw))
        .groupBy("source")
        .agg(
            F.count("*").alias("rows_in_raw"),
            F.count_distinct("posting_id").alias("distinct_postings"),
            F.count("salary_max_lpa").alias("rows_with_salary"),
            F.count("posted_date_parsed").alias("rows_with_date"),
            F.avg(age_days).alias("avg_age_days"),
        )
    )
    first_sources = (
        _drop_null_posting_ids(raw)
        .groupBy("posting_id")
        .agg(F.min_by("source", "ingest_seq").alias("winner"))
    )
    first_seen_counts = first_sources.groupBy("winner").agg(F.count("*").alias("wins"))
    return source_metrics.join(
        first_seen_counts, F.col("source").eqNullSafe(F.col("winner")), "left"
    ).select(
        "source",
        "rows_in_raw",
        "distinct_postings",
        F.coalesce("wins", F.lit(0)).alias("first_sightings"),
        "rows_with_salary",
        "rows_with_date",
        "avg_age_days",
    )


def source_overlap(raw: DataFrame) -> DataFrame:
    """Return each source pair's shared posting count, how many ``source_a`` delivered first, and Jaccard similarity.

    Each posting is reduced to a list of its sources in first-seen order (``route``). Postings with identical lists
    are pre-aggregated, so each distinct list is exploded into the source-by-source matrix only once.
    """
    valid_records = raw.dropna(subset=["posting_id", "source"])
    first_seen = valid_records.groupBy("posting_id", "source").agg(
        F.min("ingest_seq").alias("first_seq")
    )
    source_list = F.sort_array(F.collect_list(F.struct("first_seq", "source")))[
        "source"
    ]
    source_list_counts = (
        first_seen.groupBy("posting_id")
        .agg(source_list.alias("route"))
        .groupBy("route")
        .agg(F.count("*").alias("postings"))
    )
    matrix = (
        source_list_counts.select(
            "*", F.posexplode("route").alias("turn_a", "source_a")
        )
        .select("*", F.posexplode("route").alias("turn_b", "source_b"))
        .groupBy("source_a", "source_b")
        .agg(
            F.sum("postings").alias("shared_postings"),
            F.sum(
                F.when(F.col("turn_a") < F.col("turn_b"), F.col("postings")).otherwise(
                    0
                )
            ).alias("a_first"),
        )
    )
    intersection_size = F.col("shared_postings")
    source_total = F.max(
        F.when(F.col("source_a") == F.col("source_b"), intersection_size)
    )
    union_size = (
        source_total.over(Window.partitionBy("source_a"))
        + source_total.over(Window.partitionBy("source_b"))
        - intersection_size
    )
    return matrix.withColumn("overlap", intersection_size / union_size).filter(
        F.col("source_a") < F.col("source_b")
    )


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """For each field, count the duplicated postings with conflicting values and those with a recoverable value.

    A value is recoverable if it is blank in the first record but populated in a later duplicate.
    """
    fields = [name for name in FEED_COLUMNS if name != "posting_id"]
    fingerprints = _drop_null_posting_ids(raw).select(
        "posting_id",
        "ingest_seq",
        *(
            F.when(~is_blank(name), fingerprint(F.col(name))).alias(name)
            for name in fields
        ),
    )
    field_checks = {
        name: F.struct(
            (F.min(name) != F.max(name)).alias("conflicting"),
            (
                F.min(F.when(F.col(name).isNotNull(), F.col("ingest_seq")))
                > F.min("ingest_seq")
            ).alias("recoverable"),
        )
        for name in fields
    }
    posting_flags = fingerprints.groupBy("posting_id").agg(
        F.count("*").alias("copies"),
        *(check.alias(name) for name, check in field_checks.items()),
    )
    field_summaries = [
        F.struct(
            F.lit(name).alias("field"),
            F.count("*").alias("repeated_postings"),
            *(
                F.count_if(F.col(name)[flag]).alias(flag)
                for flag in ("conflicting", "recoverable")
            ),
        )
        for name in fields
    ]
    return (
        posting_flags.filter(F.col("copies") > 1)
        .agg(F.array(*field_summaries).alias("lines"))
        .select(F.inline("lines"))
    )


def unmapped_locations(raw: DataFrame, spellings: DataFrame) -> DataFrame:
    """Return location spellings missing from the lookup table, with their counts and a suggested city.

    The suggestion comes from the longest known spelling contained in the unmapped one. Substring matching runs as an
    equi-join: each unmapped spelling is exploded into substrings of every length found in the lookup table.
    """
    lookup = broadcast_if_small(spellings)
    unmapped = (
        raw.filter(~is_blank("location"))
        .select(normalize_location().alias("spelling"), "posting_id")
        .join(lookup, "spelling", "left_anti")
        .groupBy("spelling")
        .agg(
            F.count("*").alias("sightings"),
            F.count_distinct("posting_id").alias("postings"),
        )
    )
    last_start = F.greatest(F.length("spelling") - F.col("length") + 1, F.lit(1))
    substrings = (
        unmapped.withColumn(
            "lengths", spellings.agg(F.collect_set(F.length("spelling"))).scalar()
        )
        .withColumn("length", F.explode_outer("lengths"))
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .select(
            *unmapped.columns, F.substr("spelling", "start", "length").alias("piece")
        )
    )
    match_sort_key = F.when(
        F.col("location_clean").isNotNull(), F.struct(-F.length("piece"), "piece")
    )
    return (
        substrings.join(lookup.withColumnRenamed("spelling", "piece"), "piece", "left")
        .groupBy(*unmapped.columns)
        .agg(F.min_by("location_clean", match_sort_key).alias("suggested_location"))
    )


def reconcile_feed_with_store(
    raw: DataFrame, warehouse: Warehouse, spellings: DataFrame
) -> DataFrame:
    """Compare each posting's first feed record with the warehouse and return its status and changed fields.

    The status is ``new``, ``not_seen``, ``same`` or ``changed``. Loads never update existing postings, so ``changed``
    rows show the updates that a load would ignore.
    """
    fields = (
        "title",
        "company",
        "location_clean",
        "posted_date",
        "salary",
        "description",
    )

    def fingerprint_description(df: DataFrame) -> DataFrame:
        return df.withColumn("description", fingerprint(F.col("description")))

    def pack_fields(struct_name: str, df: DataFrame) -> DataFrame:
        with_salary = df.withColumn(
            "salary", F.struct("salary_min_lpa", "salary_max_lpa")
        )
        return with_salary.select("posting_id", F.struct(*fields).alias(struct_name))

    deduplicated = dedup_keep_first(
        fingerprint_description(_drop_null_posting_ids(raw)).select(
            "ingest_seq", *FEED_COLUMNS
        ),
        ["posting_id"],
    )
    incoming = parse_fields(deduplicated, spellings).withColumns(
        {**to_stored_band(), "posted_date": F.col("posted_date_parsed")}
    )
    company_names = warehouse.companies.withColumnRenamed("company_name", "company")
    stored = fingerprint_description(warehouse.postings).join(
        company_names, "company_id", "left"
    )

    field_diffs = (
        F.when(~F.col("fed")[name].eqNullSafe(F.col("stored")[name]), name)
        for name in fields
    )
    changed_fields = F.when(
        F.col("fed").isNotNull() & F.col("stored").isNotNull(),
        F.concat_ws("|", *field_diffs),
    )
    status = (
        F.when(F.col("stored").isNull(), "new")
        .when(F.col("fed").isNull(), "not_seen")
        .when(changed_fields == "", "same")
        .otherwise("changed")
    )
    joined = pack_fields("fed", incoming).join(
        pack_fields("stored", stored), "posting_id", "full"
    )
    return joined.select(
        "posting_id", status.alias("status"), changed_fields.alias("changed_fields")
    )


def run_source_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed and build a scorecard for every source."""
    return source_scorecard(read_table(spark, data_dir, "raw_postings"))


def run_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed and compute the pairwise overlap between sources."""
    return source_overlap(read_table(spark, data_dir, "raw_postings"))


def run_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed and report per-field data loss from keep-first deduplication."""
    return duplicate_conflicts(read_table(spark, data_dir, "raw_postings"))


def run_unmapped_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed and return the location spellings missing from the lookup table."""
    spellings = read_table(spark, data_dir, "location_spellings")
    return unmapped_locations(read_table(spark, data_dir, "raw_postings"), spellings)


def run_reconcile_feed_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed and reconcile it with the stored postings."""
    raw, spellings = (
        read_table(spark, data_dir, name)
        for name in ("raw_postings", "location_spellings")
    )
    return reconcile_feed_with_store(raw, Warehouse.read(spark, data_dir), spellings)
