"""tarmac: Spark jobs for landed airline booking and flight search feeds.

The package reads raw ``^``-separated booking and search lines against fixed
layouts, keeps corrupt lines for quarantine, audits duplicates, ranks
airports, matches searches to booked routes and exports the results. Every
job is a lazy PySpark DataFrame plan built from Spark's own operators.
"""

__version__ = "0.1.0"
