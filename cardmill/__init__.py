"""cardmill: a PySpark engine for building and maintaining a trading-card catalogue.

The package turns raw catalogue inputs (a nested content feed, a log of card
edits, marketplace product and price pages, partial patches and dimension
presets) into a consistent, typed catalogue using DataFrame operations only.

Layout:
    functions/  column expressions (id parsing, name keys, money, time)
    sources/    readers and writers (feeds, marketplace pages, catalogue folders)
    operators/  DataFrame-to-DataFrame building blocks (validation, dimension
                resolution, links, merges, audits, market joins, reports)
    plans/      composed loads (bootstrap, card ingest, content ingest, resume, sync)
    streaming/  Structured Streaming versions of the loads
    jobs/       one function per named job: (spark, input_folder) -> DataFrame
"""

__version__ = "0.1.0"
