"""tableclean: cleaning and deduplication of hand-kept programme records on Spark.

The library turns raw exports of a training programme (a fellow roster, a weekly
centre log, weekly survey responses and employer engagements) into cleaned tables,
a deduplicated roster of people and a queryable audit of every change.  Every step
is a DataFrame transformation planned by Catalyst; nothing is collected to the
driver.

Sub-packages:

* ``functions``  column expressions: phone numbers, state names, dates.
* ``operators``  DataFrame -> DataFrame building blocks: deduplication, fills,
  joins, identity passes, connected components, audits.
* ``sources``    readers and writers: parquet tables, CSV, XLSX workbooks,
  column checks.
* ``plans``      the cleaning jobs, the end-to-end run and the reports built on them.
* ``streaming``  Structured Streaming versions of the survey jobs.
"""

__version__ = "0.1.0"
