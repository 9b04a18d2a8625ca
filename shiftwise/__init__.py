"""Spark jobs for agency-staffed timesheets: paid hours, weekly overtime,
labor cost at effective-dated wage rates and agency markups, worker
profiles and forecasts, and reviewable change plans for the wage tables.

Every operator takes and returns DataFrames and is built from Spark's own
expressions, so the same code runs on a laptop or a cluster.
"""

from shiftwise.rules import Rules, DEFAULT_RULES

__all__ = ["Rules", "DEFAULT_RULES"]
