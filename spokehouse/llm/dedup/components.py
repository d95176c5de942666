"""Group near-duplicate values into connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.graph import connected_components
from spokehouse.operators.hot_keys import HotKeys
from spokehouse.operators.joins import with_totals
from spokehouse.sources.scratch import snapshot


def component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` (``a``, ``b``) with a ``component_id``: its component's minimum ``first_id``."""
    roots = connected_components(edges)
    members = roots.union(roots.select("root", "root").distinct())
    members = snapshot(members.join(nodes.select("node", "first_id"), "node"))
    labelled = with_totals(
        members, "root", HotKeys(members, "node"), component_id=F.min("first_id")
    )
    return labelled.select("node", "component_id")
