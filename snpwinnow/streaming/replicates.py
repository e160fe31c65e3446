"""Streaming evaluation of phenotype replicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by

from snpwinnow.operators.selection import evaluation, sheets
from snpwinnow.operators.selection.evaluation import RATE_COLUMNS, CausalVariants
from snpwinnow.operators.selection.fits import STUDY_FIT_KEY, study_fits
from snpwinnow.plans.selector_benchmark import Selector, select_by_relieff
from snpwinnow.scratch import materialize
from snpwinnow.sources.batch_table import BatchTable
from snpwinnow.sources.tables import SCHEMAS
from snpwinnow.streaming.base import StreamingJob

# Identifies the source lines of a replicate's metrics: the study's header line and the replicate's data line.
_SOURCE_LINE_KEY = [*STUDY_FIT_KEY, "header_no", "line_no"]


def _get_latest_metrics(rates: DataFrame) -> DataFrame:
    value_columns = rates.drop(*STUDY_FIT_KEY).columns
    return rates.groupBy(*STUDY_FIT_KEY).agg(
        *(max_by(name, "batch_id").alias(name) for name in value_columns)
    )


class ReplicateStream(StreamingJob):
    """Computes feature selection metrics for each replicate against static dosage matrices.

    A study's header is its lowest-numbered line seen so far, so a late line can replace the header or supersede
    another line for the same trait. Only the affected replicates are rescored, and a replicate whose line is no longer
    valid gets null rates. The first run clusters the matrices by study so that each batch reads only those it needs.
    """

    source = "phenotype_lines"

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        matrix_lines: DataFrame,
        causal_variants: CausalVariants,
        selector: Selector = select_by_relieff,
    ):
        super().__init__(spark, inbox, folder)
        schema = "study_id bigint, trait_id string, header_no bigint, line_no bigint, batch_id bigint, "
        schema += ", ".join(f"{rate} double" for rate in RATE_COLUMNS)
        self.rates = BatchTable(
            spark, f"{folder}/rates", schema, _get_latest_metrics, cluster_by="study_id"
        )
        self._lines = BatchTable(
            spark, f"{folder}/lines", SCHEMAS[self.source], cluster_by="study_id"
        )
        self._matrices = BatchTable(
            spark, f"{folder}/matrices", SCHEMAS["matrix_lines"], cluster_by="study_id"
        )
        if self._matrices.next_batch_id() == 0:
            self._matrices.commit(0, matrix_lines)
        self._causal = causal_variants
        self._selector = selector

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._lines.commit(batch_id, batch_df)
        study_ids_df = self._lines.batch(batch_id).select("study_id")
        lines_df = materialize(self._lines.read(batch_id + 1, keys=study_ids_df))
        current_df = (
            sheets.deduplicated_data_lines(lines_df, sheets.parse_headers(lines_df))
            .withColumnRenamed("label", "trait_id")
            .select(*_SOURCE_LINE_KEY)
        )
        previous_df = self.rates.read(batch_id, keys=study_ids_df).selectExpr(
            *STUDY_FIT_KEY, "struct(header_no, line_no) AS origin"
        )
        changed_df = current_df.join(previous_df, STUDY_FIT_KEY, "full").filter(
            "origin IS DISTINCT FROM struct(header_no, line_no)"
        )
        changed_df = materialize(changed_df.select(*_SOURCE_LINE_KEY))

        line_keys_df = changed_df.selectExpr(
            "study_id", "explode(array(header_no, line_no)) AS line_no"
        )
        matrices_df = self._matrices.read(keys=changed_df.select("study_id"))
        fits = study_fits(
            matrices_df, lines_df.join(line_keys_df, line_keys_df.columns, "left_semi")
        )
        metrics_df = evaluation.selection_metrics(self._selector(fits), self._causal)
        rates = changed_df.join(metrics_df, STUDY_FIT_KEY, "left").selectExpr(
            "*", f"{batch_id}L AS batch_id"
        )
        self.rates.commit(batch_id, rates)

    def result(self) -> DataFrame:
        """Return ``study_id, n_traits, tpr_add, tpr_epi, fpr``."""
        return evaluation.study_metrics(self.rates.read().filter("fpr IS NOT NULL"))
