"""Design matrices for the selectors.

A *fit* models one trait over the samples that have a value for it, either within one study or pooled across studies.
Fits are grouped into *batches* of up to a few hundred traits that share one *design*: a single copy of the genotypes.
A design is stored as *blocks*, rows that each hold a bounded range of a study's sample columns at one byte per cell:

* ``variants`` and ``means``: the variant ids, and the value used to impute each variant's missing dosages;
* ``codes``: one digit per cell, in variant-major order;
* ``sample_ids``: the sample id of each column;
* ``traits``: the trait ids, identical in all blocks of a design;
* ``y`` and ``n_valued``: per trait, the value of each column (null if excluded) and the number of non-null values.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, lit

from snpwinnow.kernels.design import MISSING_CODE, Row, SharedBlock
from snpwinnow.operators.blockwise import flat_map_blocks
from snpwinnow.operators.numbering import number_rows, repeat_rows
from snpwinnow.operators.selection import sheets
from snpwinnow.partitioning import (
    broadcast_if_small,
    skew_join,
    repartition_for_compute,
    task_count,
)
from snpwinnow.scratch import materialize, materialize_with_metrics

STUDY_FIT_KEY = ["study_id", "trait_id"]
POOLED_FIT_KEY = ["trait_id"]
BLOCK_KEY = ["study_id", "batch", "block"]

SAMPLES_PER_BLOCK = 2048
CELLS_PER_BLOCK = 1 << 22
TRAITS_PER_BATCH = 256

# Every block repeats the ids and means of all variants, so fewer samples would add blocks but barely shrink them.
MIN_SAMPLES_PER_BLOCK = 32

# Output of processing one row of a design: (trait index, result columns) pairs for some of its traits.
TraitResults = Iterable[tuple[int, dict]]


def block_height_sql(n_variants: str) -> str:
    """Return SQL for the number of samples per block."""
    max_samples = f"{CELLS_PER_BLOCK} div greatest({n_variants}, 1)"
    return f"int(least({SAMPLES_PER_BLOCK}, greatest({MIN_SAMPLES_PER_BLOCK}, {max_samples})))"


class Fits(NamedTuple):
    """The blocks of multiple fits, identified by the ``keys`` columns. ``alone`` flags single-block designs.

    There are ``n_alone`` blocks with that flag and ``n_split`` blocks in multi-block designs. ``max_variants`` is the
    largest variant count among the latter.
    """

    blocks: DataFrame
    keys: list[str]
    n_alone: int
    n_split: int
    max_variants: int = 0

    @property
    def design_key(self) -> list[str]:
        return ["batch" if key == "trait_id" else key for key in self.keys]

    def stored(self) -> "Fits":
        """Return these fits with the blocks materialized for reuse across multiple passes."""
        metric_exprs = {
            "n_split": "count_if(NOT alone)",
            "max_variants": "coalesce(max(if(alone, 0, size(means))), 0)",
        }
        blocks, metrics = materialize_with_metrics(self.blocks, **metric_exprs)
        return self._replace(blocks=blocks, **metrics)

    def solve(
        self,
        solve_single_block: Callable[[DataFrame], DataFrame],
        solve_multi_block: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply the respective solver to the single-block and multi-block designs, and union the results."""
        if self.n_split and not self.n_alone:
            return solve_multi_block(self.blocks)
        results = solve_single_block(self.blocks.filter("alone"))
        return (
            results.unionByName(solve_multi_block(self.blocks.filter("NOT alone")))
            if self.n_split
            else results
        )

    def map_traits(
        self, df: DataFrame, func: Callable[[Row], TraitResults], schema: str
    ) -> DataFrame:
        """Apply ``func`` to rows with a ``traits`` column and return each fit's ``keys`` with its result columns."""

        def apply_with_trait_ids(row: Row) -> Iterator[dict]:
            for trait_idx, columns in func(row):
                yield {
                    "trait_id": pa.repeat(
                        row["traits"][trait_idx], len(next(iter(columns.values())))
                    ),
                    **columns,
                }

        return flat_map_blocks(
            df, self.keys[:-1], apply_with_trait_ids, f"trait_id string, {schema}"
        )

    def with_names(self, df: DataFrame) -> DataFrame:
        """Join the ``variants`` and ``traits`` of each multi-block design to ``df`` on the design key."""
        agg_exprs = (first(name).alias(name) for name in ("variants", "traits"))
        return df.join(
            self.blocks.filter("NOT alone").groupBy(*self.design_key).agg(*agg_exprs),
            self.design_key,
            "left",
        )

    def with_sizes(self, results: DataFrame) -> DataFrame:
        """Join each fit's ``n_samples`` to ``results`` on the fit keys."""
        counts = self.blocks.selectExpr(
            "study_id", "inline(arrays_zip(traits, n_valued)) AS (trait_id, n)"
        )
        return results.join(
            counts.groupBy(*self.keys).agg(F.sum("n").alias("n_samples")),
            self.keys,
            "left",
        )


def distribute_across_lanes(
    df: DataFrame, n_rows: int, n_traits: str = "size(traits)"
) -> DataFrame:
    """Repartition rows with expensive per-trait work across all tasks, replicating them only if there are too few.

    Each replica is one ``lane`` of ``n_lanes``. Replication is bounded by the task count, so the shuffle size stays
    bounded regardless of the number of traits.
    """
    max_lanes = -(-task_count(df.sparkSession) // max(n_rows, 1))
    with_lane_count = df.selectExpr("*", f"least({n_traits}, {max_lanes}) AS n_lanes")
    return repartition_for_compute(
        with_lane_count.selectExpr("*", "explode(sequence(0, n_lanes - 1)) AS lane")
    )


def _summarize_headers(lines: DataFrame, name: str, count_col: str) -> DataFrame:
    """Return each sheet's approximate distinct label count and a struct ``name`` of ``header_no, n_fields, ids``."""
    fields = r"split(header.line_text, '\t')"
    struct_fields = f"header.line_no AS header_no, size({fields}) AS n_fields, slice({fields}, 2, size({fields})) AS ids"
    first_line = expr("min(struct(line_no, line_text)) AS header")
    summary = lines.groupBy("study_id").agg(
        first_line,
        expr(f"approx_count_distinct({sheets.LABEL_SQL}, 0.2) AS {count_col}"),
    )
    return summary.selectExpr(
        "study_id", count_col, f"struct({struct_fields}) AS {name}"
    )


def _join_headers(
    matrix_lines: DataFrame, phenotype_lines: DataFrame, pairs: DataFrame | None
) -> DataFrame:
    """Return ``study_id, sheet_id, n_variants, n_traits, matrix, phenotype`` per matrix and phenotype sheet.

    A matrix with no phenotype sheet still gets a row. ``leads`` is true for one row per matrix, and ``tag`` is the
    prefix for the sheet's trait ids.
    """
    phenotypes = _summarize_headers(
        phenotype_lines, "phenotype", "n_traits"
    ).withColumn("sheet_id", col("study_id"))
    if pairs is None:
        phenotypes = phenotypes.selectExpr("*", "sheet_id AS leader", "'' AS tag")
    else:
        paired = phenotypes.drop("study_id").join(
            pairs.select("sheet_id", "study_id"), "sheet_id"
        )
        totals = paired.groupBy("study_id").agg(
            F.sum("n_traits").alias("n_traits"), F.min("sheet_id").alias("leader")
        )
        phenotypes = skew_join(paired.drop("n_traits"), totals, "study_id").selectExpr(
            "*", r"sheet_id || '\t' AS tag"
        )
    matrices = _summarize_headers(matrix_lines, "matrix", "n_variants").filter(
        "matrix.n_fields > 1"
    )
    return matrices.join(phenotypes, "study_id", "left").selectExpr(
        "* EXCEPT (leader)", "sheet_id <=> leader AS leads"
    )


def _build_sample_layouts(
    matrix_lines: DataFrame, phenotype_lines: DataFrame, pairs: DataFrame | None = None
) -> DataFrame:
    """Extend :func:`_join_headers` with a mapping from matrix columns to phenotype fields, computed once per sheet.

    ``y_fields`` holds the phenotype field index of each column, or null if the sample is unmatched or duplicates an
    earlier column. ``repeats`` lists the duplicate columns.
    """
    # Sort both headers together by sample id, giving phenotype fields negative indices. A matrix column then directly
    # follows its sample's first phenotype field, unless it is a duplicate and follows another matrix column.
    merged = """sort_array(concat(transform(matrix.ids, (id, i) -> struct(id, i AS number)),
                                  transform(nvl(phenotype.ids, array()), (id, i) -> struct(id, -i - 1 AS number))))"""
    previous_idx = "if(get(merged, i - 1).id = c.id, merged[i - 1].number, NULL)"
    columns = f"filter(transform(merged, (c, i) -> struct(c.number, {previous_idx} AS after)), c -> c.number >= 0)"
    return (
        _join_headers(matrix_lines, phenotype_lines, pairs)
        .selectExpr("*", f"{merged} AS merged")
        .selectExpr("*", f"sort_array({columns}) AS columns")
        .selectExpr(
            "* EXCEPT (merged, columns)",
            "transform(columns.after, after -> if(after < 0, -after, NULL)) AS y_fields",
            "filter(columns, c -> c.after >= 0).number AS repeats",
        )
    )


def _encode_matrix_lines(matrix_lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Encode the deduplicated matrix lines as digit strings, with the count and sum of their non-missing dosages.

    Returns ``study_id, variant_id, line_no, height, codes, n_known, total``.
    """
    duplicate_codes = "array_join(transform(repeats, column -> string(substring(binary(codes), column + 1, 1))), '')"

    def count_code_sql(code: int) -> str:
        n_total, n_duplicates = (
            f"octet_length({c}) - octet_length(replace({c}, '{code}'))"
            for c in ("codes", "repeated")
        )
        return f"({n_total} - ({n_duplicates}))"

    lines = sheets.data_lines(
        matrix_lines,
        layouts.filter("leads").select("study_id", "matrix.*", "repeats", "height"),
    )
    return (
        sheets.deduplicate_by_label(lines.drop("header_no", "n_fields", "ids"))
        .selectExpr("*", f"{sheets.dosage_digits_sql(MISSING_CODE)} AS codes")
        .selectExpr("*", f"{duplicate_codes} AS repeated")
        .selectExpr(
            "study_id",
            "label AS variant_id",
            "line_no",
            "height",
            "codes",
            f"octet_length(codes) - size(repeats) - {count_code_sql(MISSING_CODE)} AS n_known",
            f"{count_code_sql(1)} + 2L * {count_code_sql(2)} AS total",
        )
    )


def _trait_lines(phenotype_lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return ``study_id, sheet_id, n_traits, trait_id, line_text`` for the valid, deduplicated phenotype lines."""
    shapes = layouts.selectExpr(
        "sheet_id AS study_id",
        "study_id AS matrix_id",
        "phenotype.*",
        "n_traits",
        "tag",
    )
    deduped = sheets.deduplicate_by_label(
        sheets.data_lines(phenotype_lines, shapes.drop("ids")).drop(
            "header_no", "n_fields"
        )
    )
    select_exprs = [
        "matrix_id AS study_id",
        "study_id AS sheet_id",
        "n_traits",
        "tag || label AS trait_id",
    ]
    return deduped.selectExpr(*select_exprs, "line_text")


def _trait_batch_sql(n_traits: str) -> str:
    return f"int(pmod(hash(trait_id), greatest(ceil({n_traits} / {TRAITS_PER_BATCH}), 1))) AS batch"


def _collect_trait_values(trait_lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Aggregate trait lines with a ``batch`` column into ``alone, sample_ids, traits, y`` per block."""
    sample_mapping = layouts.selectExpr(
        "sheet_id", "height", "matrix.ids AS sample_ids", "y_fields"
    )
    cells = "transform(slice(y_fields, block * height + 1, height), field_no -> fields[field_no])"
    return (
        repartition_for_compute(trait_lines, "study_id", "batch")
        .join(sample_mapping, "sheet_id", "left")
        .selectExpr("*", sheets.SPLIT_FIELDS_SQL)
        .selectExpr(
            "*", "explode(sequence(0, int((size(y_fields) - 1) div height))) AS block"
        )
        .selectExpr(
            *BLOCK_KEY,
            "trait_id",
            "size(y_fields) <= height AS alone",
            "slice(sample_ids, block * height + 1, height) AS sample_ids",
            f"explode(array(transform({cells}, cell -> {sheets.parse_number_sql('cell')}))) AS y",
        )
        .groupBy(*BLOCK_KEY, "alone")
        .agg(
            expr("first(sample_ids) AS sample_ids"),
            expr("sort_array(collect_list(struct(trait_id, y))) AS own"),
        )
        .selectExpr("* EXCEPT (own)", "own.trait_id AS traits", "own.y")
    )


def _build_blocks(lines: DataFrame, trait_values: DataFrame) -> DataFrame:
    """Split encoded lines into blocks and join them with the output of :func:`_collect_trait_values`.

    ``lines`` has the columns ``study_id, variant_id, line_no, height, mean, codes``.
    """
    genotype_blocks = (
        lines.selectExpr(
            "*",
            "explode(sequence(0, int((octet_length(codes) - 1) div height))) AS block",
        )
        .selectExpr(
            "*", "string(substring(binary(codes), block * height + 1, height)) AS piece"
        )
        .groupBy("study_id", "block")
        .agg(
            expr(
                "sort_array(collect_list(struct(line_no, variant_id, mean, piece))) AS lines"
            )
        )
        .selectExpr(
            "study_id",
            "block",
            "lines.variant_id AS variants",
            "lines.mean AS means",
            "array_join(lines.piece, '') AS codes",
        )
    )
    with_counts = trait_values.selectExpr(
        "*", "explode(array(transform(y, own -> size(array_compact(own))))) AS n_valued"
    )
    return with_counts.filter("array_max(n_valued) > 0").join(
        genotype_blocks.hint("merge"), ["study_id", "block"]
    )


def study_fits(
    matrix_lines: DataFrame, phenotype_lines: DataFrame, pairs: DataFrame | None = None
) -> Fits:
    """Build one fit per study and trait, matching samples by id.

    Missing dosages are imputed with the variant's mean within the study.

    ``pairs`` lets multiple phenotype sheets share one matrix. Phenotype lines then carry their own ids, and ``pairs``
    maps each such ``sheet_id`` to the ``study_id`` of its matrix. Trait ids become the sheet id, a tab and the label.
    """
    layouts, metrics = materialize_with_metrics(
        _build_sample_layouts(matrix_lines, phenotype_lines, pairs).selectExpr(
            "*", f"{block_height_sql('n_variants')} AS height"
        ),
        n_alone="count_if(leads AND size(y_fields) <= height)",
        n_split="count_if(size(y_fields) > height)",
    )
    lines = _encode_matrix_lines(matrix_lines, layouts).selectExpr(
        "*", "coalesce(try_divide(total, n_known), 0) AS mean"
    )
    trait_values = _collect_trait_values(
        _trait_lines(phenotype_lines, layouts).selectExpr(
            "*", _trait_batch_sql("n_traits")
        ),
        layouts,
    )
    fits = Fits(_build_blocks(lines, trait_values), STUDY_FIT_KEY, **metrics)
    return fits.stored() if fits.n_split else fits


def _collect_pooled_trait_values(
    phenotype_lines: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Run :func:`_collect_trait_values` and align each batch's traits across studies, with nulls for absent traits."""
    lines, metrics = materialize_with_metrics(
        _trait_lines(phenotype_lines, layouts), n="approx_count_distinct(trait_id)"
    )
    lines = lines.selectExpr("*", _trait_batch_sql(str(metrics["n"])))
    batches = lines.groupBy("batch").agg(
        expr("sort_array(collect_set(trait_id)) AS wanted")
    )
    # There are few batches, so shuffling by batch would concentrate the values of all studies in a few tasks.
    batches = broadcast_if_small(materialize(batches), metrics["n"])
    values_or_nulls = "coalesce(get(y, int(array_position(traits, id)) - 1), array_repeat(double(NULL), size(sample_ids)))"
    aligned_cols = {
        "traits": col("wanted"),
        "y": expr(f"transform(wanted, id -> {values_or_nulls})"),
    }
    return (
        skew_join(_collect_trait_values(lines, layouts), batches, "batch", "left")
        .withColumns(aligned_cols)
        .drop("wanted")
    )


def pooled_fits(matrix_lines: DataFrame, phenotype_lines: DataFrame) -> Fits:
    """Build one fit per trait, pooled across all studies.

    Dosages that are missing, or whose variant is absent from a study, are imputed with the variant's overall mean.
    """
    layouts = materialize(_build_sample_layouts(matrix_lines, phenotype_lines))
    encoded = materialize(
        _encode_matrix_lines(matrix_lines, layouts.withColumn("height", lit(0)))
    )
    means = encoded.groupBy("variant_id").agg(
        expr("coalesce(try_divide(sum(total), sum(n_known)), 0) AS mean")
    )
    variant_panel, n_variants = number_rows(means, ["variant_id"], "line_no")
    height_expr = f"{block_height_sql(str(n_variants))} AS height"
    studies = encoded.groupBy("study_id").agg(
        expr("max(octet_length(codes)) AS width"), expr(height_expr)
    )
    lines = (
        repeat_rows(studies, str(n_variants), "line_no")
        .join(variant_panel, "line_no", "left")
        .join(
            encoded.select("study_id", "variant_id", "codes").hint("shuffle_hash"),
            ["study_id", "variant_id"],
            "left",
        )
        .withColumn("codes", expr(f"coalesce(codes, repeat('{MISSING_CODE}', width))"))
    )
    trait_values = _collect_pooled_trait_values(
        phenotype_lines, layouts.selectExpr("*", height_expr)
    )
    return Fits(
        _build_blocks(lines, trait_values).withColumn("alone", lit(False)),
        POOLED_FIT_KEY,
        0,
        0,
    ).stored()


def sample_vectors(fits: Fits) -> DataFrame:
    """Return ``study_id, trait_id, sample_id, y, features`` with one row per fit and sample."""

    def explode_samples(row: Row) -> TraitResults:
        shared_block = SharedBlock.of(row)
        for trait_idx in shared_block.traits(row):
            block = shared_block.of_trait(trait_idx)
            offsets = np.arange(len(block.y) + 1) * len(block.means)
            features = pa.ListArray.from_arrays(offsets, block.features().ravel())
            yield trait_idx, {
                "sample_id": block.sample_ids,
                "y": block.y,
                "features": features,
            }

    schema = "sample_id string, y double, features array<double>"
    return fits._replace(keys=STUDY_FIT_KEY).map_traits(
        repartition_for_compute(fits.blocks.drop("variants"), *BLOCK_KEY),
        explode_samples,
        schema,
    )
