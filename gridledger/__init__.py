"""Electricity generation and emissions analytics on Apache Spark.

Raw yearly facility reports, a register of renewable power stations and state economic indicators
are cleaned, linked, geocoded and published as a state-year panel and a star-schema warehouse.
"""

__version__ = "0.1.0"
