"""trialkit: clean, load, audit and analyse clinical-trial registry data on Spark.

The package is organised as:

* ``functions``  - column expressions (null tokens, study keys, dates, statuses,
  condition splitting, header normalisation, exact percentages);
* ``sources``    - readers for stored tables and uploaded CSV text, snapshot
  publishing and CSV export;
* ``operators``  - reusable DataFrame operators (keep-first dedup, distributed
  row numbering, connected components, variant clustering);
* ``plans``      - the jobs: registry load, constraints, quality audit,
  analytics, profiles and approximate summaries;
* ``streaming``  - Structured Streaming versions of the load and its counters.
"""

__version__ = "0.1.0"
