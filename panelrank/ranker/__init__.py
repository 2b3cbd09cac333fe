"""Boosted-tree rankers: training with one query group per date, persistence, scoring and feature importance."""
