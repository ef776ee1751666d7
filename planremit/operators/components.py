"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of steps is logarithmic in path length, and the number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from planremit.operators.lineage import materialize
from planremit.operators.skew import salted_join


def _stored(pairs: DataFrame) -> DataFrame:
    """Materialize distinct edges from larger `node` to smaller `parent`, truncating lineage."""
    id_cols = pairs.columns
    links = pairs.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("parent")
    )
    return materialize(links.filter(col("node") != col("parent")).distinct(), "links")


def _smallest_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = _smallest_parents(links).withColumnRenamed("node", "parent")
    joined = salted_join(links, grandparents, ["parent"], "left")
    return _stored(
        joined.select("node", coalesce("smallest", "parent").alias("parent"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    joined = salted_join(links, _smallest_parents(links), ["node"])
    return _stored(joined.select(child.alias("node"), "smallest"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = links.select(posexplode(array("node", "parent")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("links"), F.min("end").alias("end")
    )
    return degrees.filter((col("end") == 0) & (col("links") > 1)).isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest id in its component.

    Root nodes themselves are omitted.
    """
    links = _stored(pairs)
    while not _is_star_forest(links):
        links = _small_star(_large_star(links))
    return links.withColumnRenamed("parent", "root")
