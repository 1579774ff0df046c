"""touchline: marketing attribution and campaign reporting on Spark.

Credits sales leads to each visitor's last paid (or organic) visit, builds the
daily campaign summary that joins attributed visitors to ad spend, and derives
traffic, funnel, payback and unit-economics reports from it. Every step is a
DataFrame transformation built from Spark SQL built-ins, so Catalyst plans the
whole job and the work runs on the executors.
"""

__version__ = "0.1.0"
