"""Repair cost prediction from job descriptions."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    array_sort,
    avg,
    col,
    concat,
    count,
    exp,
    explode,
    greatest,
    lit,
    log1p,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from spokehouse.functions.text import ascii_lower
from spokehouse.sources.scratch import snapshot_with_metric

# Feature hashing keeps every word. Each word hashes to two buckets, so words that collide in one stay distinguishable.
HASH_BUCKETS_PER_WORD = 16
# Caps the number of coefficients in the solver. A larger vocabulary only causes more hash collisions.
MAX_HASH_BUCKETS = 2**22
# Divided by the square root of the job count to give a penalty that suppresses coefficients fitted to noise.
REG_PARAM = 0.3
L1_RATIO = 0.9
MAX_ITER = 60


def predict_costs(maintenance: DataFrame, cutoff: date) -> DataFrame:
    """Predict the cost of each job on or after ``cutoff``, training on earlier jobs, whose mean cost is the baseline.

    Every word and number in a description is a feature, however rare. The model fits log cost, so effects are
    multiplicative, like those of a part and the work done on it. Jobs with the same words form one weighted example.
    """
    words = regexp_extract_all(
        ascii_lower("job_description"), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    jobs = maintenance.withColumn("words", array_sort(array_distinct(words)))
    log_cost = avg(log1p(greatest("job_cost", lit(0))).cast("decimal(12,9)")).cast(
        "double"
    )
    train_df, (job_count, baseline, max_log_cost) = snapshot_with_metric(
        jobs.where(col("date_start") < lit(cutoff))
        .groupBy("words")
        .agg(
            count("*").alias("weight"),
            F.sum("job_cost").alias("_cost"),
            log_cost.alias("label"),
        ),
        struct(
            F.sum("weight"),
            F.sum("_cost").cast("double") / F.sum("weight"),
            F.max("label"),
        ),
    )

    scoring_df = jobs.where(col("date_start") >= lit(cutoff))
    estimate = lit(0.0)
    if max_log_cost:
        [vocab_size] = (
            train_df.select(explode("words").alias("word"))
            .agg(approx_count_distinct("word"))
            .first()
        )
        num_buckets = min(HASH_BUCKETS_PER_WORD * (vocab_size + 1), MAX_HASH_BUCKETS)
        penalty = {
            "regParam": REG_PARAM / math.sqrt(job_count),
            "elasticNetParam": L1_RATIO,
        }
        model = LinearRegression(weightCol="weight", maxIter=MAX_ITER, **penalty).fit(
            _with_features(train_df, num_buckets)
        )
        scoring_df = model.transform(_with_features(scoring_df, num_buckets))
        excess = col("prediction") - max_log_cost
        # Extrapolate linearly above the largest training label, so the estimate stays finite for very long descriptions.
        estimate = (
            math.exp(max_log_cost) * when(excess > 0, 1 + excess).otherwise(exp(excess))
            - 1
        )
    predicted_cost = F.round(greatest(estimate, lit(0.0)), 2).alias("predicted_cost")
    return scoring_df.select(
        "maintenance_id",
        "job_cost",
        lit(baseline or 0.0).alias("baseline_cost"),
        predicted_cost,
    )


def _with_features(df: DataFrame, num_buckets: int) -> DataFrame:
    terms = concat("words", transform("words", lambda word: concat(lit("+"), word)))
    hashing_tf = HashingTF(
        numFeatures=num_buckets, binary=True, inputCol="_terms", outputCol="features"
    )
    return hashing_tf.transform(df.withColumn("_terms", terms))
