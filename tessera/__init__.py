"""tessera: batch data work on Spark DataFrames.

Workloads: wide-column table loads (full, incremental, status driven), weekly relational
imports, JSON-lines ETL with quarantine, text analytics, rule-based card recommendation and
model training/evaluation on applicant data.  Everything is expressed with the DataFrame and SQL
APIs so Catalyst plans it and executors run it; the driver only sees small results (model
coefficients, load marks, metrics).
"""

__all__ = ["session"]
