"""Reusable DataFrame -> DataFrame building blocks: quality rules, observation cleaning and
de-duplication, snapshot Type 2 history, manifest change detection and keyed upserts,
gold analytics and multiset parity."""
