"""goldleaf: raw landed files to a validated star schema, as Spark jobs.

Packages:

- ``sources``: landing typing rules and rescue, incremental file-stream ingest, warehouse tables.
- ``functions``: column expressions and named SQL functions.
- ``operators``: dedupe, numbering and surrogate keys, ranking, upserts, slowly changing
  dimensions, expectations and profiles, sketches.
- ``streaming``: the streaming product dimension, change-feed readers, daily totals and
  curated orders kept current from bronze.
- ``plans``: the jobs and queries (silver, gold, reports, history, checks, estimates,
  corrections, the whole flow), each taking ``(spark, source_dir)``.
"""
