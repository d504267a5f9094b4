"""Log-linear models of maximum salary, used to estimate per-skill effects and impute missing salaries."""

import math
from datetime import date

import numpy as np
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.text import words
from hireloom.models.skill_matrix import (
    diagonal_value,
    skill_matrix,
    solve_conjugate_gradient,
)
from hireloom.operators.skew import lookup_join
from hireloom.operators.skill_sets import collect_posting_skill_sets
from hireloom.sources.scratch import Scratch, materialize
from hireloom.sources.tables import create_local_table
from hireloom.warehouse import Warehouse

# Models train on postings before this date; later postings are held out for evaluation.
TRAINING_CUTOFF = date(2024, 7, 1)

# Hash buckets per distinct feature, which keeps collisions rare until the total reaches the cap.
SLOTS_PER_FEATURE = 16
MAX_FEATURE_SLOTS = 2**20

EXAMPLES_PER_TASK = 500_000
FITTING_ROUNDS = 2

# Each company effect is shrunk toward zero as if the company had this many extra postings with zero residual.
COMPANY_PRIOR_POSTINGS = 3

# The salary trend is not extrapolated beyond this many years from the mean training date.
TREND_YEARS = 5


def skill_pay_effects(warehouse: Warehouse, penalty: float = 1.0) -> DataFrame:
    """Estimate each skill's salary multiplier, controlling for other skills, and the base salary with no skills.

    This is a ridge regression of log salary on the linked skills, with an unpenalized intercept. Its normal equations
    come from the co-occurrence totals, so the postings are read once and the solver iterates on those totals.
    """
    postings_with_salary = warehouse.postings.filter(F.col("salary_max_lpa") > 0)
    agg_exprs = (
        F.count("*").alias("postings"),
        F.sum(F.log("salary_max_lpa")).alias("log_pay"),
    )
    skill_sets = (
        collect_posting_skill_sets(warehouse.posting_skills)
        .join(postings_with_salary, "posting_id")
        .groupBy("skill_ids")
        .agg(*agg_exprs)
    )
    totals, base_salary = postings_with_salary.agg(*agg_exprs).first(), None
    with skill_matrix(skill_sets, warehouse.skills, "log_pay") as matrix:
        counts, log_pay = matrix.row_sums(
            diagonal_value("postings"), diagonal_value("log_pay")
        )
        effects = np.zeros(len(counts))
        if totals.postings:
            # Mean-centring eliminates the intercept from the equations.
            mean_log_pay = totals.log_pay / totals.postings
            feature_means = counts / totals.postings
            [effects] = solve_conjugate_gradient(
                lambda x: matrix.times(x) - (x @ feature_means) * counts + penalty * x,
                counts * (1 - feature_means) + penalty,
                np.array([log_pay - counts * mean_log_pay]),
            )
            base_salary = float(np.exp(mean_log_pay - feature_means @ effects))
    rows = [
        (name, int(counts[i]), float(np.exp(effects[i])), base_salary)
        for i, name in enumerate(matrix.names)
    ]
    return create_local_table(
        warehouse.spark,
        rows,
        "skill_name string, postings_with_salary long, pay_factor double, base_lpa double",
    )


def estimate_missing_salaries(
    warehouse: Warehouse, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on postings with a salary before ``cutoff`` and estimate the maximum salary of all other postings.

    Held-out postings keep their actual salary next to the estimate for evaluation. Estimates are clamped to the range
    of the training salaries, and are null if there is no training data. All training postings and features are used;
    reweighting with a robust loss prevents misparsed salaries from distorting the fit.
    """
    salary = F.col("salary_max_lpa")
    salary_double = F.col("salary_max_lpa").cast("double")
    featurized = warehouse.postings.join(
        collect_posting_skill_sets(warehouse.posting_skills), "posting_id", "left"
    ).select(
        "posting_id",
        "company_id",
        salary,
        F.datediff("posted_date", F.lit(cutoff)).alias("day"),
        _extract_features().alias("traits"),
        F.coalesce(
            salary.isNotNull() & (F.col("posted_date") < cutoff), F.lit(False)
        ).alias("training"),
    )
    with Scratch(warehouse.spark) as scratch:
        postings = scratch.keep(featurized)
        training_set, scoring_set = postings.filter("training"), postings.filter(
            "not training"
        )
        min_salary, max_salary, mean_day, num_examples = training_set.agg(
            F.min(salary_double), F.max(salary_double), F.avg("day"), F.count("*")
        ).first()
        estimate = F.lit(min_salary).cast("double")
        if min_salary != max_salary:
            scoring_set = _with_log_estimate(
                scoring_set, training_set, num_examples, mean_day, scratch
            )
            estimate = _clamp(
                F.round(F.expm1("log_estimate"), 2), min_salary, max_salary
            )
        return materialize(
            scoring_set.select("posting_id", salary, estimate.alias("estimate_lpa"))
        )


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _extract_features() -> Column:
    """Return a posting's title words, location and skills, each prefixed with its feature type."""

    def add_prefix(prefix: str, values: Column) -> Column:
        return F.coalesce(
            F.transform(
                values,
                lambda value: F.concat_ws("=", F.lit(prefix), value.cast("string")),
            ),
            F.array(),
        )

    return F.concat(
        add_prefix("word", F.array_distinct(words("title"))),
        add_prefix("location", F.array("location_clean")),
        add_prefix("skill", F.col("skill_ids")),
    )


def _with_log_estimate(
    postings: DataFrame,
    training_set: DataFrame,
    num_examples: int,
    mean_day: float,
    scratch: Scratch,
) -> DataFrame:
    """Add the estimate of log(1 + salary): a regression on the features and date, plus a per-company effect.

    The number of companies grows with the data, so their effects are joined from a table rather than fitted as
    coefficients.
    """
    num_features = training_set.select(F.explode("traits")).distinct().count()
    num_buckets = min(SLOTS_PER_FEATURE * num_features, MAX_FEATURE_SLOTS)
    encoder = HashingTF(
        numFeatures=num_buckets, inputCol="traits", outputCol="has_traits"
    )
    assembler = VectorAssembler(inputCols=["has_traits", "years"], outputCol="features")
    trend = _clamp(
        F.coalesce((F.col("day") - mean_day) / 365, F.lit(0.0)),
        -TREND_YEARS,
        TREND_YEARS,
    )

    def with_features(df: DataFrame) -> DataFrame:
        return assembler.transform(encoder.transform(df.withColumn("years", trend)))

    # A deterministic row order keeps the fit's floating-point error independent of the table's storage layout.
    num_partitions = math.ceil(num_examples / EXAMPLES_PER_TASK)
    ordered = training_set.repartition(
        num_partitions, "posting_id"
    ).sortWithinPartitions("posting_id")
    labelled = with_features(ordered).withColumn(
        "label", F.log1p(F.greatest("salary_max_lpa", F.lit(0)))
    )
    ridge = LinearRegression(
        solver="l-bfgs",
        maxIter=20,
        regParam=0.5 / num_examples,
        standardization=False,
        weightCol="weight",
    )
    weighted = _with_cauchy_weights(
        labelled.withColumn("prediction", F.lit(_median(labelled, F.col("label"))))
    )
    for _ in range(FITTING_ROUNDS):
        model = ridge.fit(weighted.drop("prediction"))
        weighted = _with_cauchy_weights(model.transform(labelled))
    effect = (
        F.sum(F.col("weight") * F.col("residual"))
        / (F.sum("weight") + COMPANY_PRIOR_POSTINGS)
    ).alias("level")
    company_effects = scratch.keep(weighted.groupBy("company_id").agg(effect))
    predictions = lookup_join(
        model.transform(with_features(postings)),
        company_effects,
        ["company_id"],
        "posting_id",
        "left",
    )
    return predictions.withColumn(
        "log_estimate", F.col("prediction") + F.zeroifnull("level")
    )


def _with_cauchy_weights(predictions: DataFrame) -> DataFrame:
    """Add ``residual`` and its Cauchy loss ``weight``, which downweights errors beyond a few times the median."""
    residual = F.col("label") - F.col("prediction")
    scale = max(3.5 * _median(predictions, F.abs(residual)), 0.1)
    return predictions.withColumns(
        {"residual": residual, "weight": 1 / (1 + (residual / scale) ** 2)}
    )


def _median(df: DataFrame, value: Column) -> float:
    """Return the median, rounding first to bound the number of distinct values that an exact median must count."""
    return df.agg(F.median(F.round(value, 3))).first()[0]


def run_skill_pay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the salary effect of each stored skill."""
    return skill_pay_effects(Warehouse.read(spark, data_dir))


def run_estimate_missing_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salaries for stored postings that have no salary or were posted after the training period."""
    return estimate_missing_salaries(Warehouse.read(spark, data_dir))
