"""harrow: cleaning, profiling and yield modelling of agricultural tables on Spark.

Every operator takes and returns DataFrames, so steps compose with
``df.transform``.  The package is organised as:

* ``harrow.functions`` - column expressions (trimming, strict number parsing,
  missing-value tests, hashing, JSON documents);
* ``harrow.sources`` - readers and writers (raw text lines, CSV, document
  collections, tables, saved models);
* ``harrow.operators`` - DataFrame operators (raw-record normalisation,
  cleaning, profiling, quantiles and outliers, features, models);
* ``harrow.plans`` - the end-to-end jobs and the named queries built on them;
* ``harrow.streaming`` - continuous versions of the raw-line jobs.
"""

__version__ = "0.1.0"
