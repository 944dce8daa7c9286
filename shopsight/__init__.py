"""Customer analytics on retail invoice lines, written as Spark DataFrame operators.

The package turns raw invoice lines into a star schema, cohort retention tables,
recency/frequency/monetary (RFM) scores and personas, churn and spend models,
expected customer value and campaign lists.  Every operator is a function from
DataFrames to DataFrames; the jobs in :mod:`shopsight.plans` chain them, store
their results and read them back, and :mod:`shopsight.streaming` keeps the same
tables current from a feed of text records.
"""

__version__ = "0.1.0"
