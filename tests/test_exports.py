"""Exports are written as gzip-compressed JSON Lines for portability."""

import gzip
import json

from rosterhouse.jobs.exports import export_profiles
from rosterhouse.model import PLAYER
from rosterhouse.runtime import create_literal_df
from tests.builders import ts_at, local_path
from tests.compare import rows


def test_profiles_are_exported_as_compressed_json_lines(spark, lake):
    players = create_literal_df(spark, [("#P", "Pat", 3, None, None)], PLAYER.schema)
    lake.warehouse.merge("player", players, ts_at(0))
    assert rows(export_profiles(lake).select("tag", "name")) == [("#P", "Pat")]
    (folder,) = lake.export("player_profiles").versions.folders()
    lines = b"".join(
        gzip.decompress(f.read_bytes()) for f in local_path(folder).glob("part-*")
    )
    assert json.loads(lines)["name"] == "Pat"
