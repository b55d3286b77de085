"""blockscore: score city blocks by their surroundings with Spark DataFrames.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column-expression helpers (``functions``), readers and writers (``sources``),
runnable jobs over a folder of input tables (``plans``) and continuously
updated versions of some jobs (``streaming``).
"""

__version__ = "0.1.0"
