"""loanlens: consumer-loan analytics on Spark.

Reads the loan tables, profiles them (rankings, shares, histograms), derives
borrower measures such as interest owed and job tenure, and trains and
evaluates a class-weighted default-risk model with exact ROC, AUC and
threshold selection. Every job is a DataFrame plan; see README.md.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
