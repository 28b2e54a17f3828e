"""Resample a corpus to target domain weights, allowing each document to belong partly to several domains.

A classifier assigns each document a posterior over the domains, and a least-squares fit assigns it a sampling
rate such that the expected tokens per domain meet the targets. Only built-in expressions run on executors.
Tokens are whitespace-delimited words.
"""

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    pmod,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallymart.llm.columns import temp_column_name, split_on_whitespace
from tallymart.runtime import COLUMN_BYTES, Workspace, broadcast_if_fits

# Interpolation weight of the pooled word distribution, so that no word has zero likelihood in any domain.
_POOLED_SHARE = 0.1
_STEPS_PER_TABLE = 8


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes over hashed words. ``weights`` has one row per feature, ``n_features`` at most."""

    domains: tuple[str, ...]
    weights: DataFrame
    n_features: int

    def memberships(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return one row per ``id`` with its ``n_tokens`` and its ``posteriors`` in ``domains`` order.

        Words are not independent, so log-likelihoods are divided by the square root of the token count;
        otherwise a document split evenly between two domains would be assigned entirely to one. Documents
        with no known words get a uniform posterior.
        """
        domain_indices = range(len(self.domains))
        weights = broadcast_if_fits(self.weights, self.n_features)
        words = docs.select(
            col(id_col).alias("id"),
            explode_outer(split_on_whitespace(col(text_col))).alias("word"),
        )
        scores = (
            words.select(
                "id", _feature_index(col("word"), self.n_features).alias("feature")
            )
            .join(weights, "feature", "left")
            .groupBy("id")
            .agg(
                count("feature").alias("n_tokens"),
                *(F.sum(f"w{k}").alias(f"w{k}") for k in domain_indices),
            )
        )
        logits = [
            coalesce(try_divide(f"w{k}", sqrt("n_tokens")), lit(0.0))
            for k in domain_indices
        ]
        scores = scores.select(
            "id", "n_tokens", array(*logits).cast("array<double>").alias("logits")
        )
        scores = scores.withColumn(
            "odds", transform("logits", lambda x: exp(x - array_max("logits")))
        )
        total = aggregate("odds", lit(0.0), lambda acc, odds: acc + odds)
        return scores.select(
            "id",
            "n_tokens",
            transform("odds", lambda odds: odds / total).alias("posteriors"),
        )


def train_domain_classifier(
    labeled_docs: DataFrame,
    domains: Sequence[str],
    domain_col: str = "domain",
    text_col: str = "text",
    n_features: int = 2**17,
) -> DomainClassifier:
    """Train a naive Bayes classifier for ``domains`` from the word counts in ``labeled_docs``.

    Rows with a null or unlisted domain, or with no words, are ignored. Domains with no training words are
    dropped from the classifier.
    """
    domain = col(domain_col).cast("string")
    domain_indices = range(len(domains))
    words = labeled_docs.filter(domain.isin(*domains)).select(
        domain.alias("domain"),
        explode(split_on_whitespace(col(text_col))).alias("word"),
    )
    counts = Workspace(labeled_docs.sparkSession).store(
        words.groupBy(_feature_index(col("word"), n_features).alias("feature")).agg(
            count("*").alias("n"),
            *(
                count_if(col("domain") == domains[k]).alias(f"n{k}")
                for k in domain_indices
            ),
        )
    )
    n_words, *totals = counts.agg(
        F.sum("n"), *(F.sum(f"n{k}") for k in domain_indices)
    ).first()
    nonempty_indices = [k for k in domain_indices if totals[k]]
    likelihoods = (
        (1 - _POOLED_SHARE) * col(f"n{k}") / totals[k]
        + _POOLED_SHARE * col("n") / n_words
        for k in nonempty_indices
    )
    weights = counts.select(
        "feature", *(log(value).alias(f"w{k}") for k, value in enumerate(likelihoods))
    )
    return DomainClassifier(
        tuple(domains[k] for k in nonempty_indices), weights, n_features
    )


def fit_rates(
    memberships: DataFrame,
    weights: Sequence[float],
    token_share: float | None = 1.0,
    max_rate: float = math.inf,
    tolerance: float = 1e-5,
    max_steps: int = 200,
) -> DataFrame:
    """Add a sampling ``rate`` between 0 and ``max_rate`` to rows with ``n_tokens`` and ``posteriors``.

    The token budget, ``token_share`` of all tokens, is split into per-domain targets by ``weights``. Projected
    gradient descent minimizes the squared error between expected and target tokens, normalized by domain size.
    Per token, this objective has a curvature of at most 1, so a step size of 1 never overshoots. Descent starts
    from uniform rates and stops when no total changes by more than ``tolerance`` times the budget. Infeasible
    targets are approached as closely as the bounds allow. If ``token_share`` is None, uses the largest share
    at which no domain's target exceeds its size, or 1 if all weights are zero.

    Each step runs one aggregation over the narrow table and collects one value per domain.
    """
    workspace = Workspace(memberships.sparkSession)
    share = 1.0 if token_share is None else token_share
    rates = checkpoint = workspace.store(
        memberships.withColumn("rate", lit(float(min(share, max_rate))))
    )
    if not any(weights):
        return checkpoint
    sizes = _expected_tokens(checkpoint, lit(1.0), len(weights))
    if token_share is None:
        share = _max_share_without_upsampling(sizes, weights)
        rates = checkpoint.withColumn("rate", lit(float(min(share, max_rate))))
    budget = share * sum(sizes)
    targets = [budget * weight / sum(weights) for weight in weights]
    totals = [min(share, max_rate) * size for size in sizes]
    for step in range(1, max_steps + 1):
        residuals = [
            (total - target) / max(size, 1.0)
            for total, target, size in zip(totals, targets, sizes)
        ]
        gradient = reduce(
            operator.add,
            (col("posteriors")[k] * residual for k, residual in enumerate(residuals)),
        )
        rates = rates.withColumn(
            "rate", least(greatest(col("rate") - gradient, lit(0.0)), lit(max_rate))
        )
        prev_totals, totals = totals, _expected_tokens(rates, col("rate"), len(weights))
        if (
            max(abs(new - old) for new, old in zip(totals, prev_totals))
            <= tolerance * budget
        ):
            break
        if step % _STEPS_PER_TABLE == 0:
            rates = checkpoint = workspace.supersede(checkpoint, rates)
    return workspace.supersede(checkpoint, rates)


def plan_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    token_share: float | None = 1.0,
    max_rate: float = math.inf,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, ``posteriors`` by domain, the fitted ``rate``, and ``n_copies`` sampled from that rate.

    The mixture targets ``token_share`` of the corpus's tokens, split across the classifier's domains in
    proportion to ``weights``; missing weights default to 0. ``n_copies`` is the rate stochastically rounded
    using a hash of the id and ``seed``, so it is deterministic across reruns and task retries. If ``token_share``
    is None, the mixture is as large as its scarcest domain allows without upsampling.

    Rows with the same id, including null, are treated as one document: their tokens are summed and they get the
    same rate and copy count. Null or empty text has no tokens and a uniform posterior. If no known domain has a
    weight, all rates are equal. Empty input produces empty output. The four columns are overwritten if present.
    """
    if min([token_share or 0.0, max_rate, *weights.values()]) < 0:
        raise ValueError("Weights, token_share and max_rate cannot be negative")
    domains = classifier.domains
    fit_col = temp_column_name()
    memberships = classifier.memberships(docs, id_col, text_col)
    rates = fit_rates(
        memberships,
        [weights.get(domain, 0.0) for domain in domains],
        token_share,
        max_rate,
    )
    rates = rates.select(struct("*").alias(fit_col))
    rates = broadcast_if_fits(rates, rates.count(), COLUMN_BYTES * (4 + len(domains)))

    fit = col(fit_col)
    uniform_sample = shiftrightunsigned(xxhash64(fit.id, lit(seed)), 11) / 2.0**53
    new_columns = {
        "n_tokens": fit.n_tokens,
        "posteriors": map_from_arrays(
            lit(list(domains)).cast("array<string>"), fit.posteriors
        ),
        "rate": fit.rate,
        "n_copies": floor(fit.rate + uniform_sample),
    }
    return (
        docs.join(rates, col(id_col).eqNullSafe(fit.id))
        .withColumns(new_columns)
        .drop(fit_col)
    )


def draw_mixture(plan: DataFrame) -> DataFrame:
    """Replicate each row of a mixture plan ``n_copies`` times, adding a zero-based ``copy_no``."""
    copy_no = explode(sequence(lit(0), col("n_copies") - 1))
    return plan.filter(col("n_copies") > 0).withColumn("copy_no", copy_no)


def _feature_index(word: Column, n_features: int) -> Column:
    return when(word.isNotNull(), pmod(xxhash64(word), lit(n_features)))


def _max_share_without_upsampling(
    sizes: Sequence[float], weights: Sequence[float]
) -> float:
    """Return the minimum ratio of token share to weight share across domains, capped at 1."""
    if not any(sizes):
        return 1.0
    return min(
        1.0,
        *(
            size / sum(sizes) * sum(weights) / weight
            for size, weight in zip(sizes, weights)
            if weight
        ),
    )


def _expected_tokens(df: DataFrame, rate: Column, n_domains: int) -> list[float]:
    totals = df.agg(
        *(
            F.sum(rate * col("n_tokens") * col("posteriors")[k])
            for k in range(n_domains)
        )
    ).first()
    return [total or 0.0 for total in totals]
