"""repayflow: loan repayment and collections features on Spark.

Turns instalment ("due") histories and collection-contact logs into per-loan
feature tables for repayment-risk modelling.  Every job is a DataFrame
transformation: sequence features use window functions, as-of links use a
union and a running carry, rollups use partial aggregation, and training
windows are a single-scan range split.  Loans with very many rows (house or
test accounts) are split into time slices so no single task sorts them whole.
"""

__version__ = "0.1.0"
