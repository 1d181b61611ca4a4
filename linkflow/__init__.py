"""linkflow: link-graph ranking and exact integer-table analytics on Spark DataFrames.

Subpackages:

* ``sources``   - readers with declared schemas and repeatable data generators
* ``functions`` - column expressions (stable hashes, URL hosts)
* ``operators`` - DataFrame-to-DataFrame building blocks (graph, PageRank, sums, primes, checks)
* ``plans``     - end-to-end jobs that read tables from a data folder and write result tables
* ``streaming`` - Structured Streaming jobs over the same tables
"""

__version__ = "0.1.0"
