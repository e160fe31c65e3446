"""Column expressions for genomic coordinates.

Variant positions are 1-based. Gene models are 0-based and half-open, so position p is inside when start < p <= end.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace

# Interval joins run as equi-joins on bins of 2**BIN_BITS bases, a few times the length of a typical gene.
BIN_BITS = 16


def position_bin(position: str) -> Column:
    """Return the ``bin`` that contains a position."""
    return expr(f"shiftright({position}, {BIN_BITS}) AS bin")


def explode_bins(start: str, end: str) -> Column:
    """Generate one row for each ``bin`` that overlaps the inclusive range ``start`` to ``end``."""
    return expr(
        f"explode(sequence(shiftright({start}, {BIN_BITS}), shiftright({end}, {BIN_BITS}))) AS bin"
    )


def strip_chr_prefix(chrom: str) -> Column:
    """Normalize a chromosome name to the .map file convention: ``chr1`` becomes ``1``."""
    return regexp_replace(chrom, "^chr", "")


def transcript_region(position: str) -> Column:
    """Classify a position relative to the transcript in the same row; null if there is no transcript.

    ``exonic`` is the coding part of an exon, and ``splicing`` is the two intronic bases next to an exon.
    """
    in_exon = (
        f"exists(exons, e -> e.exon_start < {position} AND {position} <= e.exon_end)"
    )
    near_exon = f"exists(exons, e -> e.exon_start - 2 < {position} AND {position} <= e.exon_end + 2)"
    return expr(f"""
        CASE WHEN tx_start IS NULL THEN NULL
             WHEN {position} <= tx_start THEN if(strand = '-', 'downstream', 'upstream')
             WHEN {position} > tx_end THEN if(strand = '-', 'upstream', 'downstream')
             WHEN {near_exon} IS NOT TRUE THEN if(cds_start < cds_end, 'intronic', 'ncRNA_intronic')
             WHEN {in_exon} IS NOT TRUE THEN if(cds_start < cds_end, 'splicing', 'ncRNA_splicing')
             WHEN cds_start >= cds_end THEN 'ncRNA_exonic'
             WHEN {position} <= cds_start THEN if(strand = '-', 'UTR3', 'UTR5')
             WHEN {position} > cds_end THEN if(strand = '-', 'UTR5', 'UTR3')
             ELSE 'exonic' END""")
