"""Query plan utilities shared by the operators: checkpoints, skew-safe joins and the search loop."""
