"""jobtide: job-posting curation and market analytics on Apache Spark.

Landed board exports and raw payloads are conformed into one posting table,
deduplicated deterministically, enriched by data-driven rules, diffed against
the previous run and summarised into market, skill and text statistics. Every
step is a lazy DataFrame transformation, so Catalyst plans, prunes and
distributes the work.
"""

__version__ = "0.1.0"
