"""Relational operators shared by the jobs."""

from sparkworks.operators.relational import (except_distinct, latest_per_key, mean_of, mean_parts,
                                             merged_mean_parts, top_k)

__all__ = ["except_distinct", "latest_per_key", "mean_of", "mean_parts", "merged_mean_parts", "top_k"]
