"""Assign standard consequence classes to coding variants, with amino acid changes for single-base substitutions.

This is the simplified classification used in annotation files. :mod:`snpwinnow.operators.annotation.consequences` also
translates longer alleles and those that cross an exon boundary.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from snpwinnow.functions.genome import BIN_BITS, explode_bins
from snpwinnow.operators.annotation.consequences import GENETIC_CODE
from snpwinnow.operators.annotation.regions import ALLELE_COLUMNS
from snpwinnow.partitioning import skew_join

_TRANSCRIPT_KEY = ["transcript_id", "chrom"]
_CHANGE_KEY = ["variant_id", *ALLELE_COLUMNS[:-1], "gene", "transcript_id"]

# Coding segments in genomic order. Each starts at or after the end of the previous one, so overlaps count only once.
_CODING_SEGMENTS_SQL = """aggregate(
    sort_array(filter(exons, e -> greatest(e.exon_start, cds_start) < least(e.exon_end, cds_end)
                                  AND e.exon_start < e.exon_end)),
    array(struct(cds_start AS start, cds_start AS stop)),
    (pieces, e) -> array_append(pieces, struct(
        greatest(e.exon_start, element_at(pieces, -1).stop) AS start,
        greatest(least(e.exon_end, cds_end), element_at(pieces, -1).stop) AS stop)))"""


def _coding_length_up_to(position: str) -> str:
    return f"aggregate(pieces, 0L, (total, p) -> total + greatest(least(p.stop, {position}) - p.start, 0))"


def _coding_transcripts(transcripts: DataFrame) -> DataFrame:
    """Return coding transcripts by ``tx_bin``, with their coding segments (``pieces``) and an ``ambiguous`` id flag."""
    distinct_transcripts = transcripts.distinct()
    ambiguity_flags = distinct_transcripts.groupBy(*_TRANSCRIPT_KEY).agg(
        expr("count(*) > 1 AS ambiguous")
    )
    gene_models = skew_join(
        distinct_transcripts.filter("cds_start < cds_end"),
        ambiguity_flags,
        _TRANSCRIPT_KEY,
    )
    binned = gene_models.selectExpr("*", f"{_CODING_SEGMENTS_SQL} AS pieces").select(
        "*", explode_bins("cds_start", "cds_end")
    )
    return binned.withColumnsRenamed({"chrom": "tx_chrom", "bin": "tx_bin"})


def _map_alleles_to_cds(alleles: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Map each allele to its CDS ``offset`` in every transcript whose coding bases it overlaps.

    ``settles`` holds the consequence if the gene model alone determines it, and is null otherwise.
    """
    distinct_alleles = (
        alleles.filter("alt_allele IS NOT NULL").select(*ALLELE_COLUMNS).distinct()
    )
    # Two intervals can share several bins; match only in the first one to avoid duplicate rows.
    join_condition = f"""chrom = tx_chrom AND bin = tx_bin AND start_pos <= cds_end AND cds_start < end_pos
                AND bin = shiftright(greatest(start_pos, cds_start), {BIN_BITS})"""
    model_consequence_sql = """CASE WHEN ambiguous THEN 'ambiguous'
                      WHEN n_coding <= end_pos - start_pos THEN 'border'
                      WHEN (n_alt - n_ref) % 3 != 0 THEN 'frameshift'
                      WHEN n_alt != 1 OR n_ref != 1 THEN 'inframe' END"""
    binned = distinct_alleles.select("*", explode_bins("start_pos", "end_pos"))
    return (
        skew_join(binned, _coding_transcripts(transcripts), expr(join_condition))
        .selectExpr(
            "*",
            f"{_coding_length_up_to('start_pos - 1')} AS before",
            f"{_coding_length_up_to('cds_end')} AS cds_length",
        )
        .selectExpr("*", f"{_coding_length_up_to('end_pos')} - before AS n_coding")
        .filter("n_coding > 0")
        .selectExpr(
            "*",
            *(
                f"if({name}_allele = '-', 0, length({name}_allele)) AS n_{name}"
                for name in ("ref", "alt")
            ),
        )
        .selectExpr(
            *_CHANGE_KEY,
            "cds_length",
            f"{model_consequence_sql} AS settles",
            "int(if(strand = '-', cds_length - before - 1, before)) AS offset",
            "if(strand = '-', translate(upper(alt_allele), 'ACGT', 'TGCA'), upper(alt_allele)) AS base",
        )
    )


def codon_changes(
    alleles: DataFrame, transcripts: DataFrame, sequences: DataFrame
) -> DataFrame:
    """Return one row per distinct allele, ``gene`` and ``transcript_id`` where the allele covers a coding position.

    ``sequences`` holds the coding sequence (``bases``, case-insensitive) of each ``transcript_id, chrom``, which takes
    precedence over ``ref_allele``. The ``consequence`` is the first of these that applies:

    * ``ambiguous``: different gene models share the transcript's id and chromosome;
    * ``border``: the allele also covers a non-coding position;
    * ``frameshift``, or otherwise ``inframe`` for anything but a single-base substitution;
    * ``unknown``: the sequence is missing or has the wrong length, or either codon is not three ACGT bases;
    * ``synonymous``, ``stopgain``, ``stoploss`` or ``missense``. Only these have a 1-based ``codon_no`` and the amino
      acids ``ref_aa`` and ``alt_aa``, with ``*`` for a stop codon.
    """
    codon_map_sql = (
        "map("
        + ", ".join(
            f"'{codon}', '{amino_acid}'" for codon, amino_acid in GENETIC_CODE.items()
        )
        + ")"
    )
    ref_codon_sql = "if(settles IS NULL AND n_bases = cds_length, upper(substring(bases, offset - offset % 3 + 1, 3)), NULL)"
    snv_consequence_sql = """CASE WHEN ref_aa || alt_aa IS NULL THEN 'unknown' WHEN ref_aa = alt_aa THEN 'synonymous'
                         WHEN alt_aa = '*' THEN 'stopgain' WHEN ref_aa = '*' THEN 'stoploss' ELSE 'missense' END"""
    cds_sequences = sequences.groupBy(*_TRANSCRIPT_KEY).agg(
        F.max("bases").alias("bases")
    )
    cds_sequences = cds_sequences.selectExpr("*", "length(bases) AS n_bases")
    return (
        skew_join(
            _map_alleles_to_cds(alleles, transcripts),
            cds_sequences,
            _TRANSCRIPT_KEY,
            "left",
        )
        .selectExpr(
            "*", f"{ref_codon_sql} AS codon", "int(offset div 3) + 1 AS codon_no"
        )
        .selectExpr(
            "*",
            f"try_element_at({codon_map_sql}, codon) AS ref_aa",
            f"try_element_at({codon_map_sql}, overlay(codon, base, offset % 3 + 1)) AS alt_aa",
        )
        .selectExpr(
            *_CHANGE_KEY,
            f"coalesce(settles, {snv_consequence_sql}) AS consequence",
            *(
                f"nvl2(ref_aa || alt_aa, {name}, NULL) AS {name}"
                for name in ("codon_no", "ref_aa", "alt_aa")
            ),
        )
        .distinct()
    )
