"""Credit-risk data mart on Spark.

Builds a bank's month-end exposure fact from warehouse extracts and uploaded
sheets, projects it through stress, reverse-stress and recovery scenarios,
and produces non-performing-loan, Basel III monitoring, reconciliation and
application-scorecard tables. Every job is a lazy DataFrame plan.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
