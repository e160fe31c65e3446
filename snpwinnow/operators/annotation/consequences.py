"""Predict the protein-level consequences of variants in coding exons.

Each allele is first normalized to an edit of the coding sequence: a number of removed bases and their replacement, on
the transcript's strand. The affected codons are then translated with and without the edit. If an unknown base makes
an amino acid ambiguous, the substitution is reported as ``undetermined`` rather than guessed.
"""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from snpwinnow.functions.genome import BIN_BITS, explode_bins
from snpwinnow.operators.annotation.regions import ALLELE_COLUMNS
from snpwinnow.partitioning import skew_join

# The standard genetic code, in codon order TTT, TTC, TTA, TTG, TCT and so on; * marks a stop codon.
BASES = "TCAG"
AMINO_ACIDS = "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG"
GENETIC_CODE = dict(zip(map("".join, product(BASES, repeat=3)), AMINO_ACIDS))

_CHANGE_KEY = [*ALLELE_COLUMNS, "gene", "transcript_id"]


def _translate_sql(bases: str) -> str:
    """Build SQL that translates codons to amino acids. A codon with ``N`` is ``X`` unless all its expansions agree."""
    codon_table = {}
    for codon in product(BASES + "N", repeat=3):
        amino_acids = {
            GENETIC_CODE["".join(expansion)]
            for expansion in product(
                *(BASES if base == "N" else base for base in codon)
            )
        }
        if len(amino_acids) == 1:
            codon_table["".join(codon)] = amino_acids.pop()
    map_entries = ", ".join(
        f"'{codon}', '{amino_acid}'" for codon, amino_acid in codon_table.items()
    )
    codons_sql = f"regexp_extract_all({bases}, '.{{1,3}}', 0)"
    return f"array_join(transform({codons_sql}, codon -> coalesce(try_element_at(map({map_entries}), codon), 'X')), '')"


def _with_genomic_edits(alleles: DataFrame) -> DataFrame:
    """Add each allele's genomic edit: the ``removed`` bases at ``low < p <= high`` are replaced by ``inserted``.

    An insertion is placed after its position. Leading anchor bases of an indel are trimmed from the edit.
    """
    return (
        alleles.filter("alt_allele IS NOT NULL")
        .select(*ALLELE_COLUMNS)
        .distinct()
        .selectExpr(
            "*",
            "upper(replace(ref_allele, '-')) AS ref",
            "upper(replace(alt_allele, '-')) AS alt",
            "if(ref != alt AND (startswith(ref, alt) OR startswith(alt, ref)), least(len(ref), len(alt)), 0) AS anchor",
            "substring(ref, anchor + 1) AS removed",
            "substring(alt, anchor + 1) AS inserted",
            "if(ref = '', start_pos, start_pos - 1 + anchor) AS low",
            "low + length(removed) AS high",
        )
        .drop("ref", "alt", "anchor")
    )


def _coding_edits(alleles: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Return the CDS edit per allele and transcript: ``inserted`` replaces ``n_removed`` bases at 0-based ``offset``.

    ``inserted`` is null if it cannot be determined, e.g. for a length-changing replacement across an exon boundary.
    """
    coding_segments_sql = """filter(transform(exons, e -> struct(greatest(e.exon_start, cds_start) AS start,
                                                    least(e.exon_end, cds_end) AS stop)), p -> p.start < p.stop)"""
    gene_models = (
        transcripts.filter("cds_start < cds_end")
        .distinct()
        .withColumnRenamed("chrom", "tx_chrom")
    )
    gene_models = gene_models.selectExpr(
        "*",
        f"sort_array(array_distinct({coding_segments_sql})) AS pieces",
        "strand = '-' AS reverse",
    )
    gene_models = gene_models.select(
        "*", explode_bins("cds_start", "cds_end")
    ).withColumnRenamed("bin", "tx_bin")
    # Two intervals can share several bins; match only in the first one to avoid duplicate rows.
    join_condition = f"""chrom = tx_chrom AND bin = tx_bin AND low <= cds_end AND cds_start <= high
                AND bin = shiftright(greatest(low, cds_start), {BIN_BITS})"""

    def coding_length_up_to(position: str) -> str:
        return f"aggregate(pieces, 0L, (total, p) -> total + greatest(least(p.stop, {position}) - p.start, 0))"

    def extract_coding_bases(bases: str) -> str:
        start_sql = "greatest(p.start, low)"
        substring_sql = f"substring({bases}, int({start_sql} - low) + 1, int(greatest(least(p.stop, high) - {start_sql}, 0)))"
        return f"array_join(transform(pieces, p -> {substring_sql}), '')"

    def orient_to_strand(bases: str) -> str:
        return f"if(reverse, reverse(translate({bases}, 'ACGT', 'TGCA')), {bases})"

    inserted_sql = f"""CASE WHEN inserted RLIKE '[^ACGTN]' THEN NULL
                        WHEN n_removed = high - low OR inserted = '' THEN inserted
                        WHEN length(inserted) = high - low THEN {extract_coding_bases("inserted")} END"""
    splice_site_sql = """exists(exons, e -> (e.exon_end < tx_end AND low < e.exon_end + 2 AND e.exon_end < high)
                                     OR (e.exon_start > tx_start AND low < e.exon_start AND e.exon_start - 2 < high))"""
    return (
        skew_join(
            _with_genomic_edits(alleles).select("*", explode_bins("low", "high")),
            gene_models,
            expr(join_condition),
        )
        .filter(
            "exists(pieces, p -> if(low = high, low BETWEEN p.start AND p.stop, low < p.stop AND p.start < high))"
        )
        .selectExpr(
            "*",
            f"{coding_length_up_to('low')} AS before",
            f"{coding_length_up_to('cds_end')} AS cds_length",
        )
        .selectExpr("*", f"int({coding_length_up_to('high')} - before) AS n_removed")
        .withColumns(
            {
                "inserted": expr(inserted_sql),
                "removed": expr(extract_coding_bases("removed")),
            }
        )
        .selectExpr(
            *_CHANGE_KEY,
            "cds_length",
            "int(if(reverse, cds_length - before - n_removed, before)) AS offset",
            "n_removed",
            f"{orient_to_strand('removed')} AS removed",
            f"{orient_to_strand('inserted')} AS inserted",
            f"{splice_site_sql} AS splice_site",
        )
    )


_CONSEQUENCE_SQL = """
    CASE WHEN inserted IS NULL THEN 'undetermined'
         WHEN n_removed = 0 AND offset IN (0, cds_length) THEN 'flanking_insertion'
         WHEN offset < 3 AND startswith(ref_codons, 'ATG') AND new_start NOT RLIKE '^[AN][TN][GN]' THEN 'start_lost'
         WHEN growth % 3 != 0 THEN if(growth > 0, 'frameshift_insertion', 'frameshift_deletion')
         WHEN ref_protein NOT RLIKE '[*X]' AND contains(alt_protein, '*') THEN 'stop_gained'
         WHEN alt_protein NOT RLIKE '[*X]' AND contains(ref_protein, '*') THEN 'stop_lost'
         WHEN growth != 0 THEN if(growth > 0, 'inframe_insertion', 'inframe_deletion')
         WHEN contains(ref_protein || alt_protein, 'X') THEN 'undetermined'
         WHEN instr(alt_protein, '*') < instr(ref_protein, '*') THEN 'stop_gained'
         WHEN ref_protein = alt_protein THEN 'synonymous'
         ELSE 'missense' END"""


def coding_consequences(
    alleles: DataFrame, transcripts: DataFrame, sequences: DataFrame
) -> DataFrame:
    """Classify each allele in every transcript whose coding bases it changes or is adjacent to.

    ``sequences`` holds the coding sequence (``bases``) of each ``transcript_id, chrom``. A sequence that is missing, or
    whose length disagrees with the gene model, is treated as entirely unknown. In addition to the allele, ``gene`` and
    ``transcript_id``, each row has:

    * ``cds_position`` and ``codon_no``: the 1-based start of the change;
    * ``ref_codons`` and ``alt_codons`` (``N`` for an unknown base) and their translations (``X`` if unknown);
    * ``consequence``, based on coding bases only, and ``splice_site``, true if the allele also overlaps a splice site;
    * ``ref_agrees``: whether the sequence matches ``ref_allele``, or null if those bases are unknown. The
      consequence is always computed from the supplied sequence;
    * ``whole_frame``: false if the CDS length is not a multiple of three, which makes the gene model unreliable.
    """

    def slice_sequence(start: str, length: str) -> str:
        substring_sql = f"if(length(bases) = cds_length, string(substring(bases, {start} + 1, {length})), '')"
        return f"rpad(regexp_replace(upper({substring_sql}), '[^ACGT]', 'N'), {length}, 'N')"

    join_keys = ["transcript_id", "chrom"]
    cds_sequences = sequences.groupBy(*join_keys).agg(
        F.max("bases").cast("binary").alias("bases")
    )
    return (
        skew_join(_coding_edits(alleles, transcripts), cds_sequences, join_keys, "left")
        .selectExpr(
            "* EXCEPT (bases)",
            f"{slice_sequence('offset - offset % 3', 'offset % 3')} AS lead",
            f"{slice_sequence('offset', 'n_removed')} AS found",
            f"{slice_sequence('offset + n_removed', '3')} AS following",
        )
        .distinct()
        .selectExpr(
            "*",
            "length(inserted) - n_removed AS growth",
            "left(following, pmod(-offset - n_removed, 3)) AS tail",
            "lead || found || tail AS ref_codons",
            "lead || inserted || tail AS alt_codons",
            "lead || inserted || following AS new_start",
        )
        .selectExpr(
            "*",
            f"{_translate_sql('ref_codons')} AS ref_protein",
            f"{_translate_sql('alt_codons')} AS alt_protein",
        )
        .selectExpr(
            *_CHANGE_KEY,
            "offset + 1L AS cds_position",
            "offset div 3 + 1 AS codon_no",
            "ref_codons",
            "alt_codons",
            "ref_protein",
            "alt_protein",
            f"{_CONSEQUENCE_SQL} AS consequence",
            "splice_site",
            "if(contains(found, 'N'), NULL, found = removed) AS ref_agrees",
            "cds_length % 3 = 0 AS whole_frame",
        )
    )
