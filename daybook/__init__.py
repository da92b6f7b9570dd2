"""daybook: Spark jobs for personal-activity data at fleet scale.

Device usage, health samples, web traffic, code contributions, listening
history, spending, football statistics and saved places, loaded from raw
exports and API payloads and rolled up per user with DataFrame plans.

Layout:
    functions/  Column expressions (time, numbers, JSON, tags, geo).
    sources/    Readers and writers (Parquet, CSV, JSON shards, JDBC, SQLite).
    operators/  Reusable DataFrame -> DataFrame steps (payload flattening,
                incremental loads, enrichment, windows, documents, features).
    plans/      Domain jobs that read named tables from a folder and chain
                operators with the domain's default parameters.
    streaming/  Structured Streaming forms of the polling loads.
"""

__all__ = ["session"]
