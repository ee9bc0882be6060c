"""Label each connected component with its minimum node id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartstate.operators.graphs import connected_components
from chartstate.operators.skew import lookup_join
from chartstate.sources.files import Location
from chartstate.sources.workspace import materialize


def find_component_min_ids(edges: DataFrame, scratch: Location) -> DataFrame:
    """Map each ``node`` in ``source`` or ``target`` to the ``smallest`` id in its component."""
    components = materialize(connected_components(edges, scratch), scratch)
    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    return lookup_join(components, min_ids, ["component"]).select("node", "smallest")
