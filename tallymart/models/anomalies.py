"""Per-sender payment anomaly scores based on amount, time of day and receiver.

Each score component is a negative log-likelihood, so the components are additive. Payments are compared
with the sender's leave-one-out statistics, which prevents an outlier from skewing its own baseline.
Sparse histories are smoothed with global priors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    hour,
    isnull,
    lit,
    log,
    log1p,
    struct,
    when,
)

from tallymart.operators.payment_patterns import (
    PAYMENT_COLUMNS,
    select_non_null_payments,
)
from tallymart.operators.payments import RECEIVER, SENDER
from tallymart.runtime import COLUMN_BYTES, broadcast_if_small, materialize

DAY_PARTS = 8
# Weight of the global prior, as a pseudo-count of payments.
PRIOR_PAYMENTS = 3
# Variance floor that prevents infinite scores when all payments in a currency have the same amount.
MIN_LOG_VARIANCE = 0.05

_DAY_PART_COUNT_COLUMNS = [f"n_in_part_{part}" for part in range(DAY_PARTS)]
# A profile row has nine numeric values plus one count per time-of-day bucket.
_PROFILE_BYTES = COLUMN_BYTES * (9 + DAY_PARTS)


def score_payments(transactions: DataFrame) -> DataFrame:
    """Return each distinct, complete payment with its three component scores, their sum and the ``main_reason``."""
    payments = materialize(
        select_non_null_payments(transactions).distinct()
    ).withColumns(
        {
            "log_amount": log1p(F.abs(col("amount").cast("double"))),
            "day_part": floor(hour("transaction_dt") * DAY_PARTS / 24).cast("int"),
        }
    )
    # Most sender-receiver pairs occur once and can be omitted: a null after the left join identifies them.
    repeated_pairs = (
        payments.groupBy(SENDER, RECEIVER)
        .agg(count("*").alias("n_to_receiver"))
        .filter("n_to_receiver > 1")
    )
    payments = materialize(
        payments.join(broadcast_if_small(repeated_pairs), [SENDER, RECEIVER], "left")
    )

    sender_stats = materialize(_aggregate_sender_stats(payments))
    day_part_priors = sender_stats.agg(
        array(*(F.sum(name) / F.sum("n") for name in _DAY_PART_COUNT_COLUMNS))
    ).scalar()
    score_exprs = {
        "amount": _amount_anomaly_score(),
        "hour": _hour_anomaly_score(day_part_priors),
        "receiver": _receiver_anomaly_score(),
    }
    score_cols = {reason: col(f"{reason}_surprise") for reason in score_exprs}
    scored_reasons = (
        struct(score.alias("size"), lit(reason).alias("reason"))
        for reason, score in score_cols.items()
    )
    return (
        payments.join(
            broadcast_if_small(_build_sender_profiles(sender_stats), _PROFILE_BYTES),
            [SENDER, "currency_code"],
        )
        .select(
            *PAYMENT_COLUMNS,
            *(
                F.round(score, 4).alias(f"{reason}_surprise")
                for reason, score in score_exprs.items()
            ),
        )
        .withColumns(
            {
                "anomaly_score": F.round(sum(score_cols.values()), 4),
                "main_reason": greatest(*scored_reasons)["reason"],
            }
        )
    )


def _aggregate_sender_stats(payments: DataFrame) -> DataFrame:
    return payments.groupBy(SENDER, "currency_code").agg(
        count("*").alias("n"),
        F.sum("log_amount").alias("log_sum"),
        F.sum(col("log_amount") ** 2).alias("log_squares"),
        count("n_to_receiver").alias("n_repeats"),
        *(
            count_if(col("day_part") == part).alias(name)
            for part, name in enumerate(_DAY_PART_COUNT_COLUMNS)
        ),
    )


def _build_sender_profiles(sender_stats: DataFrame) -> DataFrame:
    """Build one profile per sender and currency with amount statistics, sender-level counts and currency priors."""
    mean = F.sum("log_sum") / F.sum("n")
    variance = greatest(
        F.sum("log_squares") / F.sum("n") - mean**2, lit(MIN_LOG_VARIANCE)
    )
    currency_priors = sender_stats.groupBy("currency_code").agg(
        mean.alias("usual_mean"), variance.alias("usual_variance")
    )
    sender_window = Window.partitionBy(SENDER)
    return sender_stats.select(
        SENDER,
        "currency_code",
        "n",
        "log_sum",
        "log_squares",
        F.sum("n").over(sender_window).alias("n_sent"),
        F.sum("n_repeats").over(sender_window).alias("n_repeats"),
        array(
            *(F.sum(name).over(sender_window) for name in _DAY_PART_COUNT_COLUMNS)
        ).alias("own_parts"),
    ).join(broadcast_if_small(currency_priors), "currency_code")


def _amount_anomaly_score() -> Column:
    """Return half the squared z-score of the log amount relative to the sender's baseline.

    Below-average amounts are low risk, so their scores are damped; otherwise zero-amount payments would
    dominate the review list.
    """
    log_amount = col("log_amount")
    prior_mean = col("usual_mean")
    effective_count = col("n") - 1 + PRIOR_PAYMENTS
    mean = (col("log_sum") - log_amount + PRIOR_PAYMENTS * prior_mean) / effective_count
    sum_of_squares = (
        col("log_squares")
        - log_amount**2
        + PRIOR_PAYMENTS * (col("usual_variance") + prior_mean**2)
    )
    score = (log_amount - mean) ** 2 / (
        2 * greatest(sum_of_squares / effective_count - mean**2, lit(MIN_LOG_VARIANCE))
    )
    return when(log_amount < mean, log1p(score)).otherwise(score)


def _hour_anomaly_score(day_part_priors: Column) -> Column:
    """Score how rare the time-of-day bucket is for the sender, relative to a uniform distribution."""
    smoothed_count = (
        get("own_parts", "day_part")
        - 1
        + PRIOR_PAYMENTS * get(day_part_priors, "day_part")
    )
    probability = smoothed_count / (col("n_sent") - 1 + PRIOR_PAYMENTS)
    return greatest(-log(probability * DAY_PARTS), lit(0.0))


def _receiver_anomaly_score() -> Column:
    """Return 0 for a repeat receiver, otherwise the negative log probability that the sender pays a one-off receiver."""
    one_off_probability = (col("n_sent") - col("n_repeats")) / (col("n_sent") + 1)
    return when(isnull("n_to_receiver"), -log(one_off_probability)).otherwise(0.0)
