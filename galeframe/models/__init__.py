"""Per-key gradient-boosted regression trees, trained in parallel. Fitted models are stored as one row per tree."""
