"""Company research and deal-flow analytics on Spark.

Every operator takes DataFrames and returns DataFrames: scraped company listings
become typed company tables in US dollars, competitors are ranked within each
industry, report text is chunked and searched by vector similarity, and startup
submissions, investors and their links are validated and merged into tables.

Sub-packages:

- ``functions``: column expressions (money parsing, display strings, text clean-up).
- ``sources``: readers and writers (stored HTML pages, CSV staging, request log, objects).
- ``operators``: DataFrame-to-DataFrame transformations grouped by domain.
- ``plans``: end-to-end jobs that read a folder of tables and return a result.
- ``streaming``: the same jobs driven by Structured Streaming micro-batches.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
