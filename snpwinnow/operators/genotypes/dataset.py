"""A genotype dataset made up of sample lines and their variant maps."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from snpwinnow.operators.genotypes.lines import current_lines
from snpwinnow.operators.genotypes.maps import expected_token_counts, measured_variants


@dataclass(frozen=True)
class Genotypes:
    """A pair of DataFrames with the schemas of the ``ped_lines`` and ``map_lines`` tables.

    ``shard_order`` lists the shards from oldest to newest; if omitted, shards are sorted by name in byte order.
    """

    ped_lines: DataFrame
    map_lines: DataFrame
    shard_order: Sequence[str] | None = None

    @cached_property
    def expected(self) -> DataFrame:
        """The expected token count of a valid line, per shard."""
        return expected_token_counts(self.map_lines)

    @cached_property
    def lines(self) -> DataFrame:
        """The latest valid line for each sample in each shard."""
        return current_lines(self.ped_lines, self.expected)

    @cached_property
    def variants(self) -> DataFrame:
        """The first map entry for each non-null variant ID."""
        return measured_variants(self.map_lines)

    @cached_property
    def checksum(self) -> int:
        """A content checksum that is independent of row order. Computing it triggers a full scan."""
        ped_hashes = self.ped_lines.selectExpr(
            "xxhash64(shard, line_no, sample_id, alleles) AS hash"
        )
        map_hashes = self.map_lines.selectExpr(
            "xxhash64(shard, line_no, chrom, variant_id, pos)"
        )
        return int(
            ped_hashes.union(map_hashes)
            .selectExpr("sum(CAST(hash AS decimal(28, 0)))")
            .first()[0]
            or 0
        )
