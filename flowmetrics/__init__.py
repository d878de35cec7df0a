"""Delivery metrics for an issue tracker on Spark.

Start with :mod:`flowmetrics.plans.jobs` (one function per report taking a
Spark session and the folder of the tracker extract) or compose the operators
in :mod:`flowmetrics.operators` over DataFrames loaded with
:mod:`flowmetrics.sources.tables`. Business rules live in
:class:`flowmetrics.rules.Rules`.
"""

__version__ = "0.1.0"
