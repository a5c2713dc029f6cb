"""Co-locate visits (rows routed to an index node) with their nodes, by broadcasting either side or by shuffling."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from softrec.functions.arrow import runs
from softrec.operators.joins import HotKeys
from softrec.operators.search.nodes import Node
from softrec.runtime import task_count

_VISITS_PER_TASK = 200_000
_SALT_BUCKETS_PER_TASK = 16
_MIN_VISITS_PER_SALT_BUCKET = 4_000
_MAX_HOT_NODES = 100_000


@dataclass(frozen=True)
class VisitHandler:
    """An operation on visits: the node class, the function applied to each batch at a node, and the output schema."""

    kind: type[Node]
    work: Callable[[Node, pa.RecordBatch], Iterator[pa.RecordBatch]]
    schema: StructType

    def at_one_node(self, visits: DataFrame, payload: Broadcast) -> DataFrame:
        """Process visits against a single broadcast node, without shuffling them."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            node = self.kind.load(payload.value)
            for batch in filter(len, batches):
                yield from self.work(node, batch)

        return visits.mapInArrow(process_partition, self.schema)

    def where_nodes_lie(self, visits: DataFrame, nodes: DataFrame) -> DataFrame:
        """Process visits with a broadcast join to avoid shuffling the nodes. The visits must fit in a broadcast."""
        visits_by_node = visits.groupBy("node").agg(
            F.collect_list(F.struct(*visits.columns)).alias("visits")
        )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for payload, rows in zip(*batch.columns, strict=True):
                    yield from self.work(
                        self.kind.load(payload.as_py()),
                        pa.RecordBatch.from_struct_array(rows.values),
                    )

        return (
            nodes.join(F.broadcast(visits_by_node), "node")
            .select("payload", "visits")
            .mapInArrow(process_partition, self.schema)
        )

    def at_their_nodes(
        self,
        visits: DataFrame,
        n_visits: int,
        nodes: DataFrame,
        visit_keys: DataFrame | None = None,
        node_rows: int = 0,
    ) -> DataFrame:
        """Co-partition visits and nodes, sort each node before its visits, and process the visits batch by batch.

        Visits are skewed toward the best blocks, so hot nodes are replicated across as many salt buckets as needed.
        Nodes without visits are not shuffled. ``visit_keys`` is a DataFrame with the same ``node`` values as ``visits``
        that is cheaper to count. A visit is about the size of one of a node's ``node_rows`` items, so replicating a
        node for fewer visits than that does not pay off.
        """
        n_tasks = max(
            task_count(visits.sparkSession), math.ceil(n_visits / _VISITS_PER_TASK)
        )
        visits_per_bucket = max(
            n_visits / (_SALT_BUCKETS_PER_TASK * n_tasks),
            _MIN_VISITS_PER_SALT_BUCKET,
            node_rows,
        )
        n_buckets = (
            F.ceil(F.count("*") / visits_per_bucket).cast("int").alias("n_lanes")
        )
        bucket_counts = (
            (visits if visit_keys is None else visit_keys)
            .groupBy("node")
            .agg(n_buckets)
        )
        hot_nodes = (
            bucket_counts.filter(F.col("n_lanes") > 1)
            .orderBy(F.desc("n_lanes"), "node")
            .limit(_MAX_HOT_NODES)
        )
        hot_keys = HotKeys(hot_nodes.withColumnRenamed("node", "hot_key"))
        salted_nodes = hot_keys.copy(
            nodes.select("node", "payload").join(
                F.broadcast(bucket_counts), "node", "left_semi"
            ),
            "node",
        )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, rows in runs(batches, "node"):
                n_replicas = len(rows) - rows["payload"].null_count
                if n_replicas:
                    node = self.kind.load(rows["payload"][0].as_py())
                if n_replicas < len(rows):
                    yield from self.work(
                        node, rows[n_replicas:].drop_columns(["payload", "lane"])
                    )

        return (
            hot_keys.deal(visits, "node")
            .unionByName(salted_nodes, allowMissingColumns=True)
            .repartition(n_tasks, "node", "lane")
            .sortWithinPartitions("node", F.col("payload").isNull())
            .mapInArrow(process_partition, self.schema)
        )
