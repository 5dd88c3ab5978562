"""hirelens: job-posting analytics on Spark.

Saved job-board pages and crawl tables go in; typed postings, normalised
pay, skill tags, de-duplicated stores and market reports come out. Every
step is a ``DataFrame -> DataFrame`` function so jobs chain with
``df.transform`` and Catalyst sees one plan.
"""

__version__ = "0.1.0"
