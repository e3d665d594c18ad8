"""lablake: curation and analytics for a hospital laboratory data lake, on Spark.

The package turns delivered ZIP archives and loose pipe-separated files into
date-stamped raw tables, curates them into valid and rejected sets with
declarative rules, joins them into a partitioned service mart, and reports on
the results. Every operator is a plain DataFrame or Column function, so the
same code runs on a laptop session and on a large cluster.

Layout:

* ``functions``  - Column expressions (text cleaning, number and date parsing).
* ``operators``  - DataFrame operators (quality split, skew-aware join, ranking,
  history merge, trimming, small learners).
* ``sources``    - readers for Parquet tables, ZIP archives and delimited text.
* ``sinks``      - writers for the lake layers.
* ``plans``      - composed jobs, one per report or lake stage.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
