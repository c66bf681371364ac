"""tessera: tabular regression workflows as Spark DataFrame operations.

Sources land, validate, profile and clean raw hospital-quality and gene-expression
tables; assembly pivots and joins long measures into one row per entity; feature
steps encode, prune, fill, transform and split; MLlib fits the models; evaluation
gates and compares them; exploration, drift and scoring round the workflow off.
Every step is a function of DataFrames (plus small fitted statistics), so the
same code runs on a laptop session and on a cluster.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
