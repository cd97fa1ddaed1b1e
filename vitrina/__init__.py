"""vitrina: catalog and review analytics for an online hardware shop, on Spark.

The package turns stored shop pages and raw crawl snapshots into clean,
validated tables, keeps them current with idempotent batch and streaming
loads, and computes catalog profiles, review text statistics, sentiment,
product clusters, PCA maps, similar-product lists and templated answers to
product questions.  Every job is a DataFrame plan over whole tables.

Layout:

* ``sources``   - table readers, snapshot readers, versioned table store.
* ``functions`` - Column expressions shared by many jobs (text, numbers).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - ready-to-run jobs of ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming jobs with checkpoints.
"""

__version__ = "0.1.0"
