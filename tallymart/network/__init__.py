"""Graph analysis of payments between accounts using iterative joins.

Each iteration is checkpointed to shared storage before the next starts, so only one iteration has to be
recomputed if an executor is lost.
"""
