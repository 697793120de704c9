"""Many-to-many relationships, declared once and followed from either side through their link table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorehouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Side:
    """One kind of entity: its name, its column in the link table, and the table and column that hold its ids."""

    name: str
    link_column: str
    table: str
    id_column: str


@dataclass(frozen=True)
class ManyToMany:
    link_table: str
    left: Side
    right: Side

    def follow(self, wh: Warehouse, start: str) -> DataFrame:
        """``id`` of every entity on the side called ``start``, with ``linked_ids``: those on the other side, ascending,
        each once. Entities without links have an empty list."""
        sides = {self.left.name: (self.left, self.right), self.right.name: (self.right, self.left)}
        if start not in sides:
            raise ValueError(f"{start!r} is no side of {self.link_table}")
        here, there = sides[start]
        links = wh.read(self.link_table).select(F.col(here.link_column).alias("id"), F.col(there.link_column).alias("other")).distinct()
        lists = links.groupBy("id").agg(F.sort_array(F.collect_list("other")).alias("linked_ids"))
        entities = wh.read(here.table).select(F.col(here.id_column).alias("id")).where("id is not null").distinct()
        return entities.join(lists, "id", "left").select("id", F.coalesce("linked_ids", F.array().cast("array<bigint>")).alias("linked_ids"))


METRIC_CATEGORIES = ManyToMany("metriccategory_metric", Side("metric", "metrics", "metric_catalog", "metric_id"),
                               Side("category", "category", "metriccategory", "id"))
EVALUATION_ELEMENTS = ManyToMany("evaluation_element", Side("evaluation", "evaluations", "observation_rows", "eval_id"),
                                 Side("element", "elements", "element_rows", "element_id"))
