"""estate: Spark jobs that turn a data platform's captured state into reports.

The package reads file-system listings, topology, host command output,
configuration, metrics, applications, metastore and grant catalogs, SQL
script corpora and web logs, and produces storage, capacity, access,
upgrade-readiness and warehouse reports. Every operator takes and returns
DataFrames so that Catalyst plans the whole job.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
