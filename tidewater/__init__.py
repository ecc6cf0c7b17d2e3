"""tidewater: a layered retail warehouse (raw, cleaned, star schema) built on Spark DataFrames.

The package turns messy CRM and ERP extracts into a sales star schema and runs the reports,
analytics and streaming ingest that sit on top of it. Sub-packages:

- ``functions``: Column builders (text folding, code lookups, date parsing, measure repair).
- ``operators``: reusable DataFrame-to-DataFrame steps (latest row per key, validity windows,
  distributed dense keys, size-checked joins, key checks, connected components, prefix sums).
- ``sources``: reading raw tables and extract files, and the versioned layer store.
- ``plans``: the warehouse jobs and every report built from them.
- ``streaming``: Structured Streaming ingest of landing files with durable progress.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
