"""Product-market analytics on Spark.

The package turns raw catalogue, search-trend, social-sentiment and scraped-page
tables into market reports, lookups, cleaned tables and a success model.

* ``functions``  -- Column expressions shared by every job (keys, parsing, rules).
* ``sources``    -- declared schemas, readers and writers (tables, CSV, JSON, merge).
* ``operators``  -- DataFrame -> DataFrame transformations, one per report or step.
* ``plans``      -- runnable jobs: read the input tables, apply operators, write.
* ``streaming``  -- Structured Streaming variants of the ingest and refresh jobs.
"""

__version__ = "0.1.0"
