"""A Spark warehouse that turns hourly crawls of clans and players into history tables and marts."""

__version__ = "0.2.0"
