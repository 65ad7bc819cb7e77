"""vintage: a PySpark lakehouse for periodically republished statistical data.

The library tracks a directory of republished tab-separated statistics files and a
population JSON API, lands immutable raw versions, cleans and checks them against
declarative quality rules, keeps every revision of every observation as Type 2
history, and computes gold time-series tables with SQL/DataFrame parity checks.

Subpackages:

* ``functions``  - column expressions (text cleaning, strict parsing, slugs, JSON).
* ``sources``    - readers and writers at the edges: tables, index pages, payloads,
                   tab-separated files, landing of raw versions, the table store.
* ``operators``  - reusable DataFrame -> DataFrame building blocks: quality rules,
                   deduplication, snapshot SCD2, manifest change detection, parity.
* ``plans``      - the jobs, each composed from operators: curation, history,
                   gold tables, ingestion, validation and monitoring.
* ``streaming``  - Structured Streaming versions of the history and monitoring jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
