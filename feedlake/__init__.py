"""feedlake: batch and streaming ingestion and cleaning of social-media post ("pin") feeds on Spark.

The package is organised by role:

- ``feedlake.schema``      record contract, table schemas and placeholder texts
- ``feedlake.functions``   Column -> Column building blocks (cleaners, JSON codec, contract checks)
- ``feedlake.operators``   DataFrame -> DataFrame operators (numbering, latest-wins, sketches, graphs)
- ``feedlake.sources``     readers and writers (tables, topics, archives, JDBC)
- ``feedlake.plans``       the batch jobs, one function of (spark, data_dir) per job
- ``feedlake.streaming``   the Structured Streaming jobs
- ``feedlake.jobs``        every job by name; ``python -m feedlake JOB DATA_DIR`` runs one
"""

__version__ = "0.1.0"
