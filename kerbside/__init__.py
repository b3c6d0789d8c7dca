"""Kerbside: a ride-booking data platform on PySpark.

A single event log feeds streaming alerts and a data lake with bronze, silver and gold layers,
which serves audits, reports and models.
"""

__version__ = "0.1.0"
