"""The end-to-end keyword workflow as a single resumable job."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame

from snpwinnow.operators.annotation.regions import resolve_variant_ids
from snpwinnow.operators.genotypes.blocks import block_tags
from snpwinnow.operators.genotypes.dataset import Genotypes
from snpwinnow.operators.selection.sheets import matrix_cells
from snpwinnow.plans import variant_filter
from snpwinnow.plans.variant_filter import MatrixRules
from snpwinnow.session import run_concurrently
from snpwinnow.sources import annotation_files, genotype_files
from snpwinnow.sources.matrix_files import MATRIX_SUFFIX, read_studies, write_matrix
from snpwinnow.sources.storage import Storage, published
from snpwinnow.sources.tables import Tables

# Output file or folder of each stage, in execution order.
STAGE_OUTPUTS = {
    "genes": annotation_files.GENE_LIST_FILE,
    "blocks": "blocks",
    "annotations": "annotations",
    "matrix": f"dosages{MATRIX_SUFFIX}",
}


@dataclass(frozen=True)
class KeywordWorkflow:
    """Finds a keyword's genes, calls haplotype blocks, annotates their tag variants and writes a dosage matrix.

    Stages exchange data through files in ``folder``. Each output is renamed to its final path only once complete, and
    a completion marker is then written under ``_progress``. If ``tags_only`` is false, every measured variant is
    annotated, whether or not it is in a block.
    """

    keyword: str
    genotypes: Genotypes
    tables: Tables
    folder: str
    rules: MatrixRules = MatrixRules()
    tags_only: bool = True

    def run(self, resume: bool = False, stop_after: str | None = None) -> list[str]:
        """Run the stages through ``stop_after``, overwriting existing outputs, and return the names of those that ran.

        With ``resume``, leading stages that already completed with the same settings and genotypes are skipped. The
        input tables are identified by their folder and assumed to be unchanged.
        """
        stages = list(STAGE_OUTPUTS)
        end = stages.index(stop_after) + 1 if stop_after else len(stages)
        completed = self.completed_stages() if resume else []
        pending = stages[len(completed) : end]
        if pending:
            self._restart_record(completed)
        actions = [
            self._list_genes,
            self._call_blocks,
            self._annotate,
            self._write_matrix,
        ]
        for stage in pending:
            run_concurrently(
                self.tables.spark,
                actions[stages.index(stage)],
                lambda: self.genotypes.checksum,
            )
            self._storage.touch(f"{self._progress}/{self._marker(stage)}")
        return pending

    def run_to_alleles(self) -> None:
        """Run partway into the annotation stage, writing its id lists and allele files but no annotations.

        The stage is not marked complete, so resuming overwrites its partial output.
        """
        self.run(stop_after="blocks")
        variant_ids = self._ids()
        alleles = resolve_variant_ids(variant_ids, self.tables["snp_catalog"])
        with published(self.tables.spark, self.output("annotations")) as staging_dir:
            variant_filter.write_allele_files(
                variant_ids, alleles, staging_dir, self.rules.in_parts
            )

    def completed_stages(self) -> list[str]:
        """Return the leading stages whose completion marker and output both exist."""
        completed = []
        for stage in STAGE_OUTPUTS:
            if not all(
                map(
                    self._storage.exists,
                    [f"{self._progress}/{self._marker(stage)}", self.output(stage)],
                )
            ):
                break
            completed.append(stage)
        return completed

    def output(self, stage: str) -> str:
        """Return the path of a stage's output file or folder."""
        return f"{self.folder}/{STAGE_OUTPUTS[stage]}"

    def dosages(self) -> DataFrame:
        """Read the published matrix in long format: ``variant_id, sample_id, dosage``."""
        return matrix_cells(
            read_studies(self.tables.spark, {1: self.output("matrix")}, dense=False)
        ).drop("study_id")

    @property
    def _storage(self) -> Storage:
        return Storage(self.tables.spark, self.folder)

    @property
    def _progress(self) -> str:
        return f"{self.folder}/_progress"

    def _marker(self, stage: str) -> str:
        inputs = (
            self.keyword,
            self.tables.folder,
            self.genotypes.checksum,
            self.genotypes.shard_order,
        )
        settings = (*inputs, self.rules, self.tags_only)
        return (
            f"{stage}-{hashlib.sha256(repr(settings).encode()).hexdigest()[:16]}.done"
        )

    def _restart_record(self, completed: list[str]) -> None:
        """Reset the markers to ``completed``, so stale ones cannot make a stage that is being rerun look complete."""
        with published(self.tables.spark, self._progress) as staging_dir:
            self._storage.make_folder(staging_dir)
            for stage in completed:
                self._storage.touch(f"{staging_dir}/{self._marker(stage)}")

    def _list_genes(self) -> None:
        variant_filter.keyword_to_gene_list(
            self.tables, self.keyword, self.output("genes")
        )

    def _call_blocks(self) -> None:
        variant_filter.call_haplotype_blocks(
            self.genotypes, self.output("blocks"), in_parts=self.rules.in_parts
        )

    def _ids(self) -> DataFrame:
        if self.tags_only:
            return block_tags(
                genotype_files.read_blocks(self.tables.spark, self.output("blocks"))
            )
        return self.genotypes.variants

    def _annotate(self) -> None:
        variant_filter.annotate_ids(
            self._ids(), self.tables, self.output("annotations"), self.rules.in_parts
        )

    def _write_matrix(self) -> None:
        spark = self.tables.spark
        filter_inputs = run_concurrently(
            spark,
            lambda: annotation_files.read_alleles(spark, self.output("annotations")),
            lambda: annotation_files.read_annotations(
                spark, self.output("annotations")
            ),
            lambda: annotation_files.read_gene_list(spark, self.output("genes")),
        )
        matrix = variant_filter.filter_genotypes(
            self.genotypes, *filter_inputs, self.rules
        )
        write_matrix(matrix, self.output("matrix"), in_parts=self.rules.in_parts)
