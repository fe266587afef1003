"""valora: a Spark-native valuation data engine.

Ingests swap quotes, pension contract snapshots and published risk-free-rate
sheets, keeps them as keyed tables, fits Smith-Wilson discount curves for
every quoted date, reconciles fitted curves with published ones and projects
monthly expected benefits for whole portfolios.  Every job is a DataFrame
plan; Python runs only inside Arrow-batched tasks where numerical linear
algebra is needed (the curve fit).
"""

__version__ = "0.1.0"
