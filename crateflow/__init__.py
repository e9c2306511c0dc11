"""crateflow: music-library analytics on Spark.

The library normalises landed web-API responses about playlists, tracks,
albums and artists into five keyed Parquet tables, keeps them current with
first-write-wins incremental loads, audits their declared constraints and
answers questions about them with DataFrame plans that Catalyst optimises.

Entry points:

* :mod:`crateflow.library` opens or creates a library root.
* :mod:`crateflow.plans` holds the analyses, the load and the audits.
* :mod:`crateflow.jobs` exposes every job as ``fn(spark, root)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
