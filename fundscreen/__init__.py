"""Whole-market fundamentals screening on Spark.

From landed vendor tables (quote profiles, screener pages, statement lines,
corporate actions and annual-earnings documents) the package builds one
scorecard row per company: valuation ratios, a dividend record, a ten-year EPS
history, an intrinsic value with margin of safety and entry price, a
precondition screen and ten value-investing rules with a point count.
"""

__version__ = "0.1.0"
