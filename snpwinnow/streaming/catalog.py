"""Streaming annotation of catalog variants."""

from pyspark.sql import DataFrame, SparkSession

from snpwinnow.operators.annotation.regions import SITE_KEY, annotate_variants
from snpwinnow.scratch import store
from snpwinnow.sources.batch_table import BatchTable
from snpwinnow.streaming.base import StreamingJob


class AnnotationStream(StreamingJob):
    """Deduplicates variant sites and appends their annotations to a table partitioned by chromosome."""

    source = "snp_catalog"

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, transcripts: DataFrame
    ):
        super().__init__(spark, inbox, folder)
        schema = "variant_id string, chrom string, start_pos bigint, region string, gene string"
        self.annotations = BatchTable(
            spark, f"{folder}/annotations", schema, partition_by=["chrom"]
        )
        self._transcripts = transcripts

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*SITE_KEY).dropDuplicates()

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        sites_df = store(batch_df).read(self.spark)
        self.annotations.commit(
            batch_id, annotate_variants(sites_df, self._transcripts)
        )

    def result(self) -> DataFrame:
        """Return ``variant_id, chrom, start_pos, region, gene``."""
        return self.annotations.read()
