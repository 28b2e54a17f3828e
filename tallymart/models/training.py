"""Training data preparation for reproducible model fitting."""

from pyspark.sql import DataFrame

from tallymart.runtime import materialize

EXAMPLES_PER_TASK = 250_000


def repartition_deterministically(examples: DataFrame) -> DataFrame:
    """Materialize ``examples`` with partitioning and row order determined only by the row values.

    MLlib generates random numbers and aggregates per partition. Without this step, the fitted model
    would depend on the input file layout.
    """
    examples = materialize(examples)
    n_partitions = examples.count() // EXAMPLES_PER_TASK + 1
    return materialize(
        examples.repartition(n_partitions, *examples.columns).sortWithinPartitions(
            *examples.columns
        )
    )
