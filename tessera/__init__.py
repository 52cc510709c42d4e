"""tessera: click, rating and digit machine-learning workloads as Spark DataFrame jobs.

Subpackages:

- ``sources``   readers that turn raw tables and text lines into typed DataFrames
- ``functions`` Column expressions (hex decoding, keyed hashing, losses)
- ``operators`` DataFrame-to-DataFrame building blocks (features, splits, ordering,
  profiles, text formats, models, metrics, recommendation)
- ``plans``     end-to-end jobs over a folder of tables, one function per job
- ``streaming`` Structured Streaming versions of the incremental jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
