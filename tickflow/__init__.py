"""tickflow: Spark jobs for streams and tables of crypto market observations.

The package ingests market-list API responses, publishes and archives them as keyed
topic messages, and analyses the archive with DataFrame operators: keyed totals,
ranking, Bloom-filter duplicate detection, Flajolet-Martin distinct counts, similarity
joins, fixed-size sampling, Laplace noise, distribution summaries, chart tables and a
random-forest regression explained by exact Shapley values.

Layout:

- ``functions``: column expressions (JSON field access, numeric coercion, hashing).
- ``sources``: readers and writers (tables, topics, JSON arrays, JSON lines, TSV).
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: the jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: the Structured Streaming jobs.
"""

__version__ = "0.1.0"
