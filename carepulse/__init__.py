"""carepulse: Spark jobs that turn care-provider feeds into searchable profiles.

The library reads the archived responses of two public XML feeds (treatment
listings per treatment code, and quality evaluations with 23 graded items),
lands them as tables, joins them into one profile per provider and answers
the searches a dashboard needs.  Every job is a composition of DataFrame
operations; callers pass in the ``SparkSession`` and the storage paths.

Modules:

* ``tables``      declared schemas and readers of the landed tables
* ``workspace``   where jobs put intermediate and staged data
* ``session``     opt-in settings for large clusters
* ``functions``   Column helpers: grade decoding, scores, text, XML parsing
* ``operators``   DataFrame -> DataFrame building blocks and reports
* ``sources``     CSV, staging, JDBC and feed-fetching connectors
* ``plans``       end-to-end jobs (daily refresh, backfills, merges)
* ``streaming``   Structured Streaming versions of the ingest jobs

``python -m carepulse`` runs the daily refresh, the archive ingest and the
profile job from the command line.
"""

__version__ = "0.1.0"
