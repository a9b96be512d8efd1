"""ledgerflow: Spark-native ETL and analytics jobs.

The package lands timestamped source snapshots, joins them into an
hour-partitioned wide history, and derives balance-band data marts from it,
with safe reruns, backfill and streaming refresh.  It also holds the smaller
analytics jobs that sit beside the marts: music chart statistics, people and
HR reports, text tokenizing and a positional number-array reader.

Layout:

* ``functions``  - column expressions (instants, bands, tokens, formats)
* ``operators``  - DataFrame-in, DataFrame-out building blocks
* ``sources``    - readers, writers and the lake of written tables
* ``plans``      - end-to-end jobs taking ``(spark, base_dir, ...)``
* ``streaming``  - Structured Streaming jobs

``python -m ledgerflow <module>.<function> <base_dir>`` runs one job.
"""

__version__ = "0.1.0"
