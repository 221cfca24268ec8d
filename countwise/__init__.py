"""countwise: counting and numerical work on Spark DataFrames and streams.

The package is organised by layer:

* ``functions``  -- Column-to-Column building blocks (token splitting, vector
  arithmetic, probability formulas, keyed random draws, objectives).
* ``operators``  -- DataFrame-to-DataFrame operators (word counts, ranking,
  count-record merging, matrices, statistics, histograms, fitting, sketches).
* ``sources``    -- readers and writers for text lines, count records, tables
  and line streams.
* ``streaming``  -- Structured Streaming jobs over line streams.
* ``plans``      -- ready-made queries over a folder of Parquet tables.
* ``jobs``       -- command-line jobs (ranked word count, count-record merge).
"""

__version__ = "0.1.0"
