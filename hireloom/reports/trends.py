"""Monthly demand reports. Months are represented by their first day, and postings without a date are excluded.

Window functions run over monthly aggregates, whose size depends on the date range and catalog, not on posting volume.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireloom.dictionaries import STARTER_SKILLS
from hireloom.functions.dates import truncate_to_month
from hireloom.functions.numbers import rounded_ratio
from hireloom.operators.skill_sets import with_skill_name
from hireloom.reports.kpis import join_posting_dimensions, aggregate_cube
from hireloom.warehouse import Warehouse


def get_dated_postings(warehouse: Warehouse) -> DataFrame:
    """Return the postings with a non-null ``posted_date``, adding a ``month`` column."""
    return warehouse.postings.filter(F.col("posted_date").isNotNull()).withColumn(
        "month", truncate_to_month("posted_date")
    )


def _count_monthly_postings(warehouse: Warehouse) -> DataFrame:
    return (
        get_dated_postings(warehouse)
        .groupBy("month")
        .agg(F.count("*").alias("postings_count"))
    )


def _count_monthly_links(warehouse: Warehouse) -> DataFrame:
    links = (
        get_dated_postings(warehouse)
        .select("posting_id", "month")
        .join(warehouse.posting_skills, "posting_id")
    )
    return links.groupBy("skill_id", "month").agg(F.count("*").alias("postings_count"))


def monthly_demand(warehouse: Warehouse) -> DataFrame:
    """Return the posting count for each non-empty month, in chronological order."""
    return _count_monthly_postings(warehouse).orderBy("month")


def monthly_growth(warehouse: Warehouse, by: Sequence[str] = ()) -> DataFrame:
    """Return month-over-month growth as a fraction, treating empty months as 0 postings.

    With ``by``, all groups share the same date range, but each includes only the months where it has postings in the
    current or previous month.
    """
    if by:
        return _compute_growth_per_group(
            _count_monthly_postings_by_group(warehouse, by), by, warehouse
        )
    month_window = Window.orderBy("month")
    # Fill gaps by expanding each non-empty month to cover the empty months that follow it.
    span_end = F.coalesce(F.add_months(F.lead("month").over(month_window), -1), "month")
    spans = _count_monthly_postings(warehouse).withColumn(
        "gap", F.months_between(span_end, "month").cast("int")
    )
    monthly_counts = spans.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), "gap"))
    ).select(
        F.add_months("month", "ahead").alias("month"),
        F.when(F.col("ahead") == 0, F.col("postings_count"))
        .otherwise(0)
        .alias("postings_count"),
    )
    return _with_growth(
        monthly_counts.withColumn(
            "prev_count", F.lag("postings_count").over(month_window)
        )
    )


def monthly_growth_by_filter(
    warehouse: Warehouse, filters: Sequence[str] = ("location_clean", "source")
) -> DataFrame:
    """Return monthly growth for each dashboard filter combination: by default location, job board or both."""
    totals = aggregate_cube(
        _count_monthly_postings_by_group(warehouse, filters), filters, ["month"]
    )
    return _compute_growth_per_group(
        totals.filter(F.col("filters") != "all"), ["filters", *filters], warehouse
    )


def _count_monthly_postings_by_group(
    warehouse: Warehouse, by: Sequence[str]
) -> DataFrame:
    dated_postings = join_posting_dimensions(warehouse, by).filter(
        F.col("posted_date").isNotNull()
    )
    return dated_postings.groupBy(*by, "month").agg(F.count("*").alias("postings"))


def _compute_growth_per_group(
    counts: DataFrame, by: Sequence[str], warehouse: Warehouse
) -> DataFrame:
    """Compute growth per group by emitting each count for its own month and as the next month's ``prev_count``."""
    first_month, last_month = (
        get_dated_postings(warehouse).agg(agg_fn("month")).scalar()
        for agg_fn in (F.min, F.max)
    )
    exploded = counts.withColumn("ahead", F.explode(F.lit([0, 1]))).withColumn(
        "month", F.add_months("month", "ahead")
    )
    current, previous = (
        F.sum(F.when(F.col("ahead") == offset, F.col("postings")).otherwise(0))
        for offset in (0, 1)
    )
    monthly_counts = exploded.groupBy(*by, "month").agg(
        current.alias("postings_count"), previous.alias("prev_count")
    )
    in_range = monthly_counts.filter(F.col("month") <= last_month)
    return _with_growth(
        in_range.withColumn(
            "prev_count", F.when(F.col("month") > first_month, F.col("prev_count"))
        )
    )


def _with_growth(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "growth",
        F.try_divide(F.col("postings_count") - F.col("prev_count"), "prev_count"),
    )


def monthly_demand_as_of(warehouse: Warehouse) -> DataFrame:
    """Return each month's cumulative posting count and completeness as of every load that added to it."""
    loaded_postings = get_dated_postings(warehouse).filter(
        F.col("loaded_at").isNotNull()
    )
    month_window = Window.partitionBy("month")
    return (
        loaded_postings.groupBy("month", "loaded_at")
        .agg(F.count("*").alias("added"))
        .withColumn(
            "postings_count", F.sum("added").over(month_window.orderBy("loaded_at"))
        )
        .withColumn(
            "completeness", F.col("postings_count") / F.sum("added").over(month_window)
        )
    )


def skill_monthly_trend(warehouse: Warehouse) -> DataFrame:
    """Return each skill's posting count, share, rank and growth for every month that has postings."""
    monthly_totals = _count_monthly_postings(warehouse).agg(
        F.collect_list(F.struct("month", F.col("postings_count").alias("total")))
    )
    skill_months = warehouse.skills.withColumn(
        "months", monthly_totals.scalar()
    ).select("skill_id", "skill_name", F.inline("months"))
    count = F.col("postings_count")
    skill_window = Window.partitionBy("skill_id").orderBy("month")
    prev_count = F.when(
        F.lag("month").over(skill_window) == F.add_months("month", -1),
        F.lag(count).over(skill_window),
    )
    return (
        skill_months.join(
            _count_monthly_links(warehouse), ["skill_id", "month"], "left"
        )
        .fillna({"postings_count": 0})
        .select(
            "skill_name",
            "month",
            count,
            (count / F.col("total")).alias("share"),
            F.rank()
            .over(Window.partitionBy("month").orderBy(count.desc()))
            .cast("long")
            .alias("demand_rank"),
            F.try_divide(count - prev_count, prev_count).alias("growth"),
        )
    )


def gap_skill_alerts(
    warehouse: Warehouse, held: Collection[str] = STARTER_SKILLS, top: int = 10
) -> DataFrame:
    """Return an alert each time a skill not in ``held`` enters the first ``top`` positions of the monthly ranking.

    Each month is compared with the latest earlier month that has skill links, so the first month produces no alerts.
    """
    counts = with_skill_name(_count_monthly_links(warehouse), warehouse.skills)
    position = F.row_number().over(
        Window.partitionBy("month").orderBy(F.desc("postings_count"), "skill_name")
    )
    ranked = counts.withColumns(
        {
            "position": position.cast("long"),
            "turn": F.dense_rank().over(Window.orderBy("month")),
        }
    )
    prev_month_window = (
        Window.partitionBy("skill_id").orderBy("turn").rangeBetween(-1, -1)
    )
    was_outside_top = F.col("prev_position").isNull() | (F.col("prev_position") > top)
    return (
        ranked.withColumn("prev_position", F.max("position").over(prev_month_window))
        .filter(
            (F.col("turn") > 1)
            & (F.col("position") <= top)
            & was_outside_top
            & ~F.col("skill_name").isin(*held)
        )
        .select(
            "month",
            "skill_name",
            "position",
            F.col("postings_count").alias("demand_count"),
            "prev_position",
        )
    )


def forecast_skill_demand(
    warehouse: Warehouse, history: int = 24, ahead: int = 3
) -> DataFrame:
    """Forecast ``ahead`` months of demand per skill by least-squares linear regression on the last ``history`` months.

    The time axis is centered and measured in half months, which keeps every sum an integer: the slope and forecast
    are exact until they are rounded to four decimals. Empty months contribute zero to both sums.
    """
    if history < 2:
        raise ValueError("A trend needs at least two months of history.")
    last_month = get_dated_postings(warehouse).agg(F.max("month")).scalar()
    regression_sums = (
        _count_monthly_links(warehouse)
        .withColumn("age", F.months_between(last_month, "month").cast("long"))
        .filter(F.col("age") < history)
        .groupBy("skill_id")
        .agg(
            F.sum("postings_count").alias("total"),
            F.sum((history - 1 - 2 * F.col("age")) * F.col("postings_count")).alias(
                "moment"
            ),
        )
    )
    sum_of_squares = F.lit(history * (history**2 - 1) // 3).cast("long")
    step = F.col("step")
    forecast_numerator = (
        F.col("total") * sum_of_squares
        + F.col("moment") * (history - 1 + 2 * step) * history
    )
    return (
        warehouse.skills.join(regression_sums, "skill_id", "left")
        .fillna({"total": 0, "moment": 0})
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(ahead))))
        .select(
            "skill_name",
            F.add_months(last_month, step).alias("month"),
            rounded_ratio(2 * F.col("moment"), sum_of_squares, 4).alias(
                "monthly_slope"
            ),
            rounded_ratio(
                F.greatest(forecast_numerator, F.lit(0)), sum_of_squares * history, 4
            ).alias("forecast"),
        )
        .filter(F.col("month").isNotNull())
    )


def run_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and return the posting count per month."""
    return monthly_demand(Warehouse.read(spark, data_dir))


def run_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and return month-over-month growth."""
    return monthly_growth(Warehouse.read(spark, data_dir))


def run_monthly_growth_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and return monthly growth by location, by source and by both."""
    return monthly_growth_by_filter(Warehouse.read(spark, data_dir))


def run_monthly_demand_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and report how late-arriving data restated the monthly counts."""
    return monthly_demand_as_of(Warehouse.read(spark, data_dir))


def run_skill_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and return the monthly trend for each skill."""
    return skill_monthly_trend(Warehouse.read(spark, data_dir))


def run_gap_skill_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and report when skills outside the starter profile entered the monthly top ten."""
    return gap_skill_alerts(Warehouse.read(spark, data_dir))


def run_forecast_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and forecast three months of demand per skill from the last two years."""
    return forecast_skill_demand(Warehouse.read(spark, data_dir))
