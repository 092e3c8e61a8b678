"""Feedwright: ingest, quality and modelling jobs for daily city-data feeds on Spark.

Landed JSON feed responses are decoded into typed DataFrames, checked against
declarative quality rules, merged into keyed raw tables with an audit trail,
and modelled into staging views and marts.  Everything is expressed with the
DataFrame API so that Catalyst plans the work and it scales with the cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
