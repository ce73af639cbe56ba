"""livret: retail-banking analytics on Spark DataFrames.

Reporting over clients, accounts and advisors; point-in-time filters and
joins over versioned tables; monthly credit-risk features, default
roll-ups and rule-based segments; and the loading, schema checks and
exports around them.  Every job is a DataFrame transformation built from
Spark's own expressions, so Catalyst plans it and the cluster runs it.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
