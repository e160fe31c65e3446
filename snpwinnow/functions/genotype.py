"""Column expressions for genotype text: two space-separated allele tokens per variant, ``0`` for a missing allele."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import expr

Coding = Literal["ordered", "additive"]

_DOSAGE_SQL = {
    "ordered": "CASE WHEN a1 = allele THEN 2 WHEN a2 = allele THEN 1 WHEN a1 IS NOT NULL THEN 0 END",
    "additive": "CASE WHEN a1 != '0' AND a2 != '0' THEN int(a1 = allele) + int(a2 = allele) END",
}

# Anchored at the end of the previous match: skip complete calls, then match one call with a missing allele.
_MISSING_CALL_PATTERN = r"\G(?:(?!0 )[^ ]++ (?!0 )[^ ]++ )*+[^ ]++ [^ ]++ "

# Same anchoring: skip missing and homozygous calls, then match one heterozygous call.
_HETEROZYGOUS_CALL_PATTERN = r"\G(?:0 [^ ]++ |([^ ]++) (?:0|\1) )*+[^ ]++ [^ ]++ "


def single_spaced(column: str) -> Column:
    """Trim and collapse repeated spaces; null becomes an empty string. Lines without repeated spaces skip the regex."""
    collapsed = (
        f"if(contains({column}, '  '), regexp_replace({column}, ' +', ' '), {column})"
    )
    return expr(f"coalesce(trim({collapsed}), '')")


def has_single_byte_tokens(column: str) -> str:
    """Return a SQL predicate for whether single-spaced text is multiple one-byte tokens, as nearly all genotypes are."""
    max_spaces = f"int(octet_length({column}) div 2)"
    return f"octet_length(substring_index({column}, ' ', {max_spaces})) = octet_length({column}) - 2"


def token_count(column: str) -> Column:
    """Count the tokens in single-spaced text without splitting it."""
    n_spaces = f"""if({has_single_byte_tokens(column)}, octet_length({column}) div 2,
                      octet_length({column}) - octet_length(replace({column}, ' ')))"""
    # Keep the result non-nullable, or a join on it would infer an IS NOT NULL filter that counts the tokens again.
    return expr(f"coalesce(if({column} = '', NULL, {n_spaces} + 1), 0)")


def missing_call_count(column: str) -> Column:
    """Count the calls (token pairs) in single-spaced text that have a missing allele (``0``)."""
    return expr(f"bigint(regexp_count({column} || ' ', r'{_MISSING_CALL_PATTERN}'))")


def heterozygous_call_count(column: str) -> Column:
    """Count the calls (token pairs) in single-spaced text that have two different, non-missing alleles."""
    return expr(
        f"bigint(regexp_count({column} || ' ', r'{_HETEROZYGOUS_CALL_PATTERN}'))"
    )


def dosage(coding: Coding) -> Column:
    """Return the dosage of ``allele`` in the call ``a1, a2``; null if the call itself is null.

    ``ordered`` gives 2 if the first allele matches, else 1 if the second does, else 0, so a
    missing call is coded as 0. ``additive`` counts the copies, and is null if either allele is missing.
    """
    if coding not in _DOSAGE_SQL:
        raise ValueError(f"coding must be one of {sorted(_DOSAGE_SQL)}, not {coding!r}")
    return expr(_DOSAGE_SQL[coding])
