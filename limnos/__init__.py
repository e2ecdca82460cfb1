"""limnos: water-chemistry monitoring analytics on Apache Spark.

Raw portal exports of nitrate and orthophosphate samples are cleaned into a
standardized results table and a site master; from those the library builds
monthly summaries with site-cluster bootstrap intervals, a summer-versus-winter
test, typed table loads with key checks, data-quality reports, reporting views
and repaired exports. Every step is a DataFrame transformation that runs on
Spark, from a laptop to a cluster.
"""

__version__ = "0.1.0"
