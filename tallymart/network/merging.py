"""Graph contraction: merge nodes and resolve the final label of each original node."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tallymart.runtime import broadcast_if_fits


@dataclass(frozen=True)
class MergeStep:
    """One contraction step. The materialized ``labels`` has one row per ``node`` with its new ``label``."""

    labels: DataFrame
    n_nodes: int

    def lookup(self, node_alias: str, label_alias: str) -> DataFrame:
        renamed = self.labels.select(
            col("node").alias(node_alias), col("label").alias(label_alias)
        )
        return broadcast_if_fits(renamed, self.n_nodes)

    def contract(self, edges: DataFrame) -> DataFrame:
        """Map the endpoints of ``edges`` to their merged nodes and drop self-loops."""
        return (
            edges.join(self.lookup("src", "new_src"), "src")
            .join(self.lookup("dst", "new_dst"), "dst")
            .select(
                col("new_src").alias("src"),
                col("new_dst").alias("dst"),
                *edges.drop("src", "dst").columns
            )
            .filter(col("src") != col("dst"))
        )


def resolve_final_labels(merges: list[MergeStep]) -> DataFrame:
    """Return each ``node`` of the first merge step with its final ``label``.

    Composing the steps in reverse limits each join to the size of its own step. A node missing from a later
    step already has its final label.
    """
    combined = merges[-1]
    for merge in reversed(merges[:-1]):
        labels = merge.labels.join(combined.lookup("label", "later"), "label", "left")
        combined = MergeStep(
            labels.select("node", coalesce("later", "label").alias("label")),
            merge.n_nodes,
        )
    return combined.labels.select("node", "label")
