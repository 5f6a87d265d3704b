"""marketlake: market-data analytics as composable Spark DataFrame operators.

Daily vendor bars become rolling indicators, warehouse marts, screens and
digests; an intraday bar feed becomes a live table through Structured
Streaming; user change logs become holdings, watchlists, notes and
preferences, which are valued and checked for alerts for every user in one
job; news payloads and chat messages are cleaned, tagged and ranked.

Every operator takes and returns DataFrames and runs for all symbols, dates
and users at once.  Only :mod:`marketlake.sources` and
:mod:`marketlake.streaming` read or write storage.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
