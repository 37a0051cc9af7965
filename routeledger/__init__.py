"""Plan-versus-actual reporting for transit operations, built on Spark DataFrames.

The package enriches exported trip records with effective-dated distances,
vehicle capacities, tariff rates and duty rosters; measures planned, delivered
and lost trips, kilometres and revenue; rolls completion up by route, fleet unit
and site; and attributes forecast and confirmed incident damage to the
responsible departments.
"""

__all__ = ["rules"]
