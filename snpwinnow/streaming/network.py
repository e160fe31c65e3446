"""Incremental updates of the network layers from a stream of edges."""

from pyspark.sql import DataFrame, SparkSession

from snpwinnow.operators.network.graph import (
    DISEASE_LAYER,
    GENE_LAYERS,
    filter_layers,
    canonicalize_edges,
)
from snpwinnow.scratch import store
from snpwinnow.session import run_concurrently
from snpwinnow.sources.batch_table import BatchTable, summed
from snpwinnow.streaming.base import StreamingJob


class DegreeStream(StreamingJob):
    """Maintains each layer's simple graph and node degrees. Duplicate edges are ignored, regardless of direction."""

    source = "network_edges"

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        self.edges = BatchTable(
            spark, f"{folder}/edges", "layer string, src string, dst string"
        )
        schema = "layer string, node string, degree bigint"
        self.degrees = BatchTable(
            spark, f"{folder}/degrees", schema, summed("layer", "node")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return canonicalize_edges(
            filter_layers(stream_df, [*GENE_LAYERS, DISEASE_LAYER])
        ).dropDuplicates()

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        new_edges_df = store(batch_df).read(self.spark)
        endpoints_df = new_edges_df.selectExpr(
            "layer",
            "explode(array(src, dst)) AS node",
            "if(src = dst, 0L, 1L) AS degree",
        )
        run_concurrently(
            self.spark,
            lambda: self.edges.commit(batch_id, new_edges_df.filter("src != dst")),
            lambda: self.degrees.commit(batch_id, self.degrees.merge(endpoints_df)),
        )

    def result(self) -> DataFrame:
        """Return ``layer, node, degree``. A node with only a self-loop has degree 0."""
        return self.degrees.read()
