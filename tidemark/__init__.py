"""tidemark: marketing, retail and event analytics as Spark DataFrame jobs.

The package is organised by role:

- ``functions``: column expressions (names, labels, calendar keys, strict text parsing).
- ``sources``: declared-schema readers for tables, landing files, offer pages and broker records.
- ``operators``: DataFrame -> DataFrame transforms for each domain.
- ``sinks``: writers for snapshots, CSV exports, rolling report stores and catalog tables.
- ``plans``: whole jobs composed from operators (daily traffic report, offer refresh, sales marts,
  order warehouse, scheduled marketing run).
- ``streaming``: Structured Streaming jobs over clickstream and log topics.
- ``queries``: ready-made queries over a folder of Parquet tables, one function per query name.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
