"""tidemark: track how tables change over time, on Spark.

The library finds and loads periodic data releases, compares consecutive
snapshots to code every row as first, new, changed or unchanged with validity
dates, rolls up and enriches upload feeds, and appends to a queue table only
the rows it lacks, in batch or with Structured Streaming.

Subpackages:

- ``functions``: column expressions (flag normalisation, date rules, labels).
- ``operators``: DataFrame -> DataFrame steps (history coding, rollups, diffs).
- ``sources``: readers and writers (archives, HTML links, JDBC, tables).
- ``plans``: end-to-end jobs over a folder of input tables.
- ``streaming``: Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
