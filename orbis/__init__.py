"""orbis: purchase analytics and k-center clustering with outliers on Spark DataFrames.

Subpackages:

* ``sources``   -- typed readers for invoice logs, raw export text and point tables.
* ``functions`` -- column expressions (text parsing, point validity, distances).
* ``operators`` -- DataFrame-in / DataFrame-out building blocks.
* ``plans``     -- complete jobs that read a folder of tables and return results.
* ``streaming`` -- Structured Streaming and incremental batch jobs.
"""

__version__ = "0.1.0"
