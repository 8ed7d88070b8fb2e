"""tessera: DataFrame operators and the reports and pipelines built from them.

The library is organised by role:

* ``sources``   readers for tables, CSV/JSON files and file listings
* ``sinks``     writers: CSV, JSON arrays, XML, versioned tables, key-value items
* ``functions`` column expressions (text cleaning, calendar ages, naming rules)
* ``operators`` reusable relational steps (top-k, best row per group, upsert,
  change capture and merge, validation with reject reasons)
* ``plans``     the named reports and jobs, one module per business domain
* ``streaming`` Structured Streaming jobs that share their logic with the batch plans

Every operator takes and returns DataFrames and leaves the physical plan to Catalyst.
"""

__all__ = ["session"]
