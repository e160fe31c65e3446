"""Turning sample lines into calls, and into per-variant summaries of calls.

A line can span a whole chromosome, so it is first cut into *pages* of a bounded number of variants. Pages, not
calls, are what gets shuffled: calls are expanded only in the stage that returns them or sums them up.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snpwinnow.functions.genotype import Coding, dosage, has_single_byte_tokens
from snpwinnow.kernels.pages import find_carriers
from snpwinnow.operators.genotypes.lines import SAMPLE_KEY, current_lines
from snpwinnow.operators.numbering import number_rows
from snpwinnow.partitioning import broadcast_if_small, repartition_for_compute

VARIANT_KEY = ["shard", "ordinal"]
PAGE_KEY = ["shard", "first_ordinal"]
TILE_KEY = [*PAGE_KEY, "stripe"]

VARIANTS_PER_PAGE = 1024

# The same page of up to this many samples goes to one task; a larger cohort is spread over several.
SAMPLES_PER_STRIPE = 2048

# The call at a ``place`` of a split page.
_CALL_EXPRS = ("parts[2 * place * gap] AS a1", "parts[(2 * place + 1) * gap] AS a2")


def split_into_pages(lines: DataFrame) -> DataFrame:
    """Replace ``tokens`` by ``first_ordinal, page``, a row per page."""
    pages = f"""if(octet_length(tokens) < {4 * VARIANTS_PER_PAGE},
                   array(tokens),
                   regexp_extract_all(tokens, '[^ ]++(?: [^ ]++){{1,{2 * VARIANTS_PER_PAGE - 1}}}+', 0))"""
    return lines.selectExpr("*", f"posexplode({pages}) AS (page_no, page)").selectExpr(
        "* EXCEPT (tokens, page_no)", f"page_no * {VARIANTS_PER_PAGE}L AS first_ordinal"
    )


def with_page_offsets(variants: DataFrame) -> DataFrame:
    """Replace ``ordinal`` by the ``first_ordinal`` of the variant's page and its ``place`` on that page."""
    place = f"ordinal % {VARIANTS_PER_PAGE}"
    return variants.selectExpr(
        "* EXCEPT (ordinal)",
        f"ordinal - {place} AS first_ordinal",
        f"int({place}) AS place",
    )


def _with_stripe(rows: DataFrame, number: str) -> DataFrame:
    return rows.selectExpr("*", f"{number} div {SAMPLES_PER_STRIPE} AS stripe")


def _tokenize_pages(pages: DataFrame) -> DataFrame:
    """Add ``parts``, in which the tokens of the ``page`` lie ``gap`` apart."""
    # Splitting into characters is several times faster than splitting at spaces, and leaves tokens two apart.
    split_page = f"""if({has_single_byte_tokens("page")}, struct(split(page, '') AS parts, 2 AS gap),
                        struct(split(page, ' ') AS parts, 1 AS gap))"""
    # A generator of one row makes generated code split the page once, rather than once per variant.
    return pages.selectExpr("*", f"inline(array({split_page}))")


def decode_calls(
    ped_lines: DataFrame, expected: DataFrame, variants: DataFrame
) -> DataFrame:
    """``shard, sample_id, line_no, a1, a2``: the call of every current line at each of its shard's ``variants``.

    ``variants`` has ``shard, ordinal``, and its other columns are passed on. The join is salted: each stripe of a
    shard's lines gets its own copy of the variants.
    """
    carried = [name for name in variants.columns if name not in VARIANT_KEY]
    stripes = _with_stripe(ped_lines, "line_no").select("shard", "stripe").distinct()
    wanted = (
        with_page_offsets(variants)
        .groupBy(*PAGE_KEY)
        .agg(expr(f"collect_list(struct(place, {', '.join(carried)})) AS wanted"))
        .join(stripes, "shard")
    )
    pages = _with_stripe(
        split_into_pages(current_lines(ped_lines, expected)), "line_no"
    )
    return (
        repartition_for_compute(pages, *TILE_KEY)
        .join(repartition_for_compute(wanted, *TILE_KEY).hint("shuffle_hash"), TILE_KEY)
        .transform(_tokenize_pages)
        .selectExpr("*", "inline(wanted)")
        .selectExpr("*", *_CALL_EXPRS)
        .select(*carried, *SAMPLE_KEY, "line_no", "a1", "a2")
    )


def encode_dosages(
    ped_lines: DataFrame, expected: DataFrame, counted: DataFrame, coding: Coding
) -> DataFrame:
    """``variant_id, sample_id, dosage, line_no`` for the calls at the ``counted`` variants."""
    calls = decode_calls(
        ped_lines, expected, counted.select(*VARIANT_KEY, "variant_id", "allele")
    )
    return calls.select(
        "variant_id", "sample_id", dosage(coding).alias("dosage"), "line_no"
    )


def _partition_by_stripe(pages: DataFrame, number: str) -> DataFrame:
    """Lay pages out so that the same page of a stripe of lines, by their ``number``, is read in a row."""
    return repartition_for_compute(
        _with_stripe(pages, number), *TILE_KEY
    ).sortWithinPartitions(*PAGE_KEY, number)


def genotype_counts(lines: DataFrame, weight: str = "1") -> DataFrame:
    """``shard, ordinal, a1, a2, n``: the summed ``weight`` of the lines that have each call.

    These are partial sums, so a call can have several rows. They are partitioned by variant, and any chain of
    aggregations per variant adds them up without another shuffle.
    """
    pages = split_into_pages(
        lines.selectExpr("shard", "line_no", "tokens", f"bigint({weight}) AS weight")
    )
    places = "explode(sequence(0, int((size(parts) - 1) div (2 * gap)))) AS place"
    counts = (
        _tokenize_pages(_partition_by_stripe(pages, "line_no"))
        .selectExpr("*", places)
        .selectExpr(*TILE_KEY, "place", "weight", *_CALL_EXPRS)
        .groupBy(*TILE_KEY, "place", "a1", "a2")
        .agg(expr("sum(weight) AS n"))
    )
    return repartition_for_compute(
        counts.selectExpr("shard", "first_ordinal + place AS ordinal", "a1", "a2", "n"),
        *VARIANT_KEY,
    )


def allele_carriers(
    lines: DataFrame, samples: DataFrame, part_size: int
) -> tuple[DataFrame, int]:
    """``shard, ordinal, cohort_part, allele, copies, carriers`` over complete calls, and the number of parts.

    ``samples`` has every ``sample_id``; they are cut into parts of ``part_size``. ``carriers`` is the set of a part's
    samples with at least one copy, as a sparse bit set: 64-bit word numbers and words in turn. Such sets are united by
    concatenation.
    """
    bits, n_samples = number_rows(samples.select("sample_id").distinct(), [], "bit_no")
    numbered = lines.join(broadcast_if_small(bits, n_samples), "sample_id")
    pages = split_into_pages(
        numbered.selectExpr(
            "shard", "bit_no", f"bit_no div {part_size} AS cohort_part", "tokens"
        )
    )
    schema = "shard string, ordinal bigint, cohort_part bigint, allele string, copies bigint, carriers binary"
    found = _partition_by_stripe(pages, "bit_no").mapInArrow(find_carriers, schema)
    n_parts = -(-n_samples // part_size)
    dealt = (
        repartition_for_compute(found, *VARIANT_KEY, "cohort_part")
        if n_parts > 1
        else repartition_for_compute(found, *VARIANT_KEY)
    )
    united = expr("sum(copies) AS copies"), expr("listagg(carriers) AS carriers")
    return dealt.groupBy(*VARIANT_KEY, "cohort_part", "allele").agg(*united), n_parts
