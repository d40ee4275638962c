"""sitepulse: transfer-monitoring KPIs for a fleet of sites, built on Spark DataFrames.

The library reads four extracts (daily funnel, batch log, validation-rule
results, change log), reduces the fine-grained sources to site-day grain,
compares each site-day with the site's own baseline, groups abnormal days
into incidents and rolls everything up into weekly scorecards, diagnostics
and a data-quality report.

Every operator is a pure function from DataFrames to a DataFrame, so Catalyst
sees the whole plan and can push filters, prune columns and pick join
strategies.  ``sitepulse.plans.jobs`` wraps each operator as a job that takes
``(spark, path)`` and reads the tables from ``path``.
"""

__version__ = "0.1.0"
