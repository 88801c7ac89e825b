"""landfall: land archived datasets in a file or object store with Spark.

Given a manifest of URLs (or a folder of ZIP archives), landfall fetches and
unpacks the archives on executors, writes every file under a predictable key
with last-write-wins overwrite, and reports what the store holds as
DataFrames.  Every step is also an operator of its own, so the same building
blocks answer audit questions (what would a run write, which keys clash, why
did a download fail) without writing anything.
"""

__version__ = "0.1.0"
