"""Export warehouse data as documents for downstream systems."""

from pyspark.sql import DataFrame

from rosterhouse.model import TABLES
from rosterhouse.plans.profiles import player_profiles
from rosterhouse.sources.lake import Lake


def export_profiles(lake: Lake, compression: str = "gzip") -> DataFrame:
    """Overwrite the ``player_profiles`` export with one JSON line per current player and return it.

    Every line repeats the same field names and item ids, so with ``compression`` set to ``none``
    the export is many times larger than the warehouse.
    """
    tables = {name: lake.warehouse.read_active(name) for name in TABLES}
    return lake.export("player_profiles", compression).replace(player_profiles(tables))
