"""Tables that grow by deliveries: each adds rows to several tables, and they appear all at once.

The rows of a delivery go to folders of their own; nothing stored is written again.
Then one small file, ``_deliveries/<run id>.json``, lists the folders of all tables
so far.  Readers follow the newest such file, so they see a delivery whole or not
at all, and a delivery that stopped midway leaves no trace in the tables.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources import committed


def state(spark: SparkSession, folder: str) -> dict | None:
    """What the newest complete delivery left: the ``paths`` of each table, the names of all ``deliveries``, and ``notes``."""
    lists = [name for name in committed.list_children(spark, f"{folder}/_deliveries") if name.endswith(".json")]
    return json.loads(committed.read_text(spark, f"{folder}/_deliveries/{lists[-1]}")) if lists else None


def add(spark: SparkSession, folder: str, delivery: str, rows: dict[str, DataFrame], notes: dict) -> None:
    """Add the ``rows`` of each table to the tables of ``folder``, unless ``delivery`` is among them already.

    Deliveries must come one after another, not side by side.
    """
    before = state(spark, folder) or {"paths": {}, "deliveries": []}
    if delivery in before["deliveries"]:
        return
    paths = dict(before["paths"])
    for name, table in rows.items():
        paths[name] = [*paths.get(name, []), committed.write_version(table, f"{folder}/{name}")]
    committed.publish_text(spark, f"{folder}/_deliveries/{committed.new_run_id()}.json",
                           json.dumps({"paths": paths, "deliveries": [*before["deliveries"], delivery], "notes": notes}))
