"""featurelab: point-in-time feature tables for student outcome models, on Spark.

The package turns university records (enrolment profiles, term grades, prior
education, transcripts, demographics, financial aid) into a training table for
predicting first-term grade point average.  Everything is expressed with the
DataFrame API so Catalyst plans it and the work runs on the executors.

Layout:

* ``functions``  column expressions (labels, text-to-number, period parts, dates)
* ``operators``  reusable DataFrame operators (cohort rules, top-1 per key,
  prior-period means, as-of joins, indicator pivots, feature assembly,
  freshness audits)
* ``sources``    reading the source tables, schema checks and table sinks
* ``plans``      the jobs that compose operators into feature tables and reports
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
