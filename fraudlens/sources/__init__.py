"""Readers: typed tables, raw CSV export files and landed stream deliveries."""

from fraudlens.sources.tables import (
    kmeans_models,
    linear_models,
    read_table,
    stored_predictions,
    transactions,
    tree_nodes,
)

__all__ = ["kmeans_models", "linear_models", "read_table", "stored_predictions",
           "transactions", "tree_nodes"]
