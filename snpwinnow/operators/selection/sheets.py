"""Parse dosage matrices and phenotype files from rows of ``study_id, line_no, line_text``.

Both are tab-separated *sheets*: a header with an arbitrary label and the sample ids, then data lines with a label and
one cell per sample. Lines whose field count differs from the header's are dropped. For duplicate labels and duplicate
sample ids, the first occurrence is kept.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from snpwinnow.operators.numbering import number_lines
from snpwinnow.partitioning import skew_join
from snpwinnow.scratch import materialize

LABEL_SQL = r"substring_index(line_text, '\t', 1)"

# A single-row generator makes Spark split the line once instead of once per field access.
SPLIT_FIELDS_SQL = r"explode(array(split(line_text, '\t'))) AS fields"

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def field_count_sql(line: str) -> str:
    """Return SQL that counts the tab-separated fields in a line."""
    return rf"octet_length({line}) - octet_length(replace({line}, '\t')) + 1"


def parse_dosage_sql(cell: str) -> str:
    """Return SQL that parses a cell as dosage 0, 1 or 2 (with an optional ``.0`` suffix), or null otherwise."""
    return f"if({cell} IN ('0', '1', '2', '0.0', '1.0', '2.0'), ascii({cell}) - ascii('0'), NULL)"


def dosage_digits_sql(missing_code: int) -> str:
    """Return SQL that encodes all cells of ``line_text`` as a string of digits.

    Equivalent to applying :func:`parse_dosage_sql` to each cell, with ``missing_code`` in place of null.
    """
    cells = f"substring(line_text, length({LABEL_SQL}) + 1)"
    cleaned_cells = rf"regexp_replace({cells}, r'\t(?![012](?:\.0)?(?![^\t]))[^\t]*', '\t{missing_code}')"
    return rf"replace(replace({cleaned_cells}, '\t'), '.0')"


def parse_number_sql(cell: str) -> str:
    """Return SQL that parses a cell as a double, or null unless the whole cell is a finite decimal number."""
    finite_value = f"if(abs(double({cell})) < double('inf'), double({cell}), NULL)"
    return f"CASE WHEN {cell} RLIKE r'{_DECIMAL_PATTERN}' THEN {finite_value} END"


def parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each sheet's header into ``study_id, header_no, n_fields, fields, samples``.

    ``samples`` holds each distinct ``sample_id``, in byte order, with the ``field_no`` of its first column.
    """
    columns = "transform(slice(fields, 2, size(fields)), (id, i) -> struct(id AS sample_id, i + 1 AS field_no))"
    return (
        lines.groupBy("study_id")
        .agg(expr("min(struct(line_no, line_text)) AS header"))
        .selectExpr(
            "study_id",
            "header.line_no AS header_no",
            f"{field_count_sql('header.line_text')} AS n_fields",
            r"split(header.line_text, '\t') AS fields",
        )
        .selectExpr("*", f"sort_array({columns}) AS columns")
        .withColumn(
            "samples",
            expr(
                "filter(columns, (c, i) -> i = 0 OR c.sample_id != columns[i - 1].sample_id)"
            ),
        )
        .drop("columns")
    )


def data_lines(lines: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return the well-formed lines after the header, with their ``label`` and the columns of ``shapes``.

    ``shapes`` must include ``study_id, header_no, n_fields``.
    """
    is_valid = f"line_no > header_no AND {field_count_sql('line_text')} = n_fields"
    return (
        skew_join(lines, shapes, "study_id")
        .filter(is_valid)
        .selectExpr("*", f"{LABEL_SQL} AS label")
    )


def deduplicate_by_label(lines: DataFrame) -> DataFrame:
    """Keep the row with the smallest ``line_no`` for each ``study_id, label``."""
    value_cols = ", ".join(
        name for name in lines.columns if name not in ("study_id", "label")
    )
    first_lines = lines.groupBy("study_id", "label").agg(
        expr(f"min_by(struct({value_cols}), line_no) AS line")
    )
    return first_lines.select("study_id", "label", "line.*")


def deduplicated_data_lines(lines: DataFrame, sheet_headers: DataFrame) -> DataFrame:
    """Return ``study_id, label, header_no, line_no, line_text`` for the first well-formed line of each label."""
    shapes = sheet_headers.select("study_id", "header_no", "n_fields")
    return deduplicate_by_label(data_lines(lines, shapes).drop("n_fields"))


def _parse_sheets(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the results of :func:`deduplicated_data_lines` and :func:`parse_headers`.

    The headers are materialized because finding them requires a full scan.
    """
    sheet_headers = materialize(parse_headers(lines))
    return deduplicated_data_lines(lines, sheet_headers), sheet_headers


def with_fields(deduped_lines: DataFrame, sheet_headers: DataFrame) -> DataFrame:
    """Join each sheet's ``samples`` to its deduplicated lines and replace ``line_text`` with the split ``fields``."""
    samples = sheet_headers.select("study_id", "samples")
    return (
        skew_join(deduped_lines, samples, "study_id", "left")
        .selectExpr("*", SPLIT_FIELDS_SQL)
        .drop("line_text")
    )


def _explode_cells(deduped_lines: DataFrame, sheet_headers: DataFrame) -> DataFrame:
    return (
        with_fields(deduped_lines, sheet_headers)
        .selectExpr("*", "inline_outer(samples)")
        .filter("field_no IS NOT NULL")
    )


def matrix_cells(lines: DataFrame) -> DataFrame:
    """Unpivot dosage matrices into one ``study_id, variant_id, sample_id, dosage`` row per cell."""
    dosage_expr = f"{parse_dosage_sql('fields[field_no]')} AS dosage"
    return _explode_cells(*_parse_sheets(lines)).selectExpr(
        "study_id", "label AS variant_id", "sample_id", dosage_expr
    )


def indexed_matrix_cells(lines: DataFrame) -> DataFrame:
    """Return :func:`matrix_cells` with ``idx``, the variant's 0-based index within its study."""
    dosage_expr = f"{parse_dosage_sql('fields[field_no]')} AS dosage"
    (deduped_lines, sheet_headers), line_key = _parse_sheets(lines), [
        "study_id",
        "label",
    ]
    variant_indices = number_lines(
        deduped_lines.select(*line_key, "line_no"), "study_id", "idx"
    ).drop("line_no")
    cells = _explode_cells(
        deduped_lines.join(variant_indices, line_key, "left"), sheet_headers
    )
    return cells.selectExpr(
        "study_id", "label AS variant_id", "sample_id", "int(idx) AS idx", dosage_expr
    )


def phenotype_cells(lines: DataFrame) -> DataFrame:
    """Unpivot phenotype files into one ``study_id, trait_id, sample_id, y`` row per cell."""
    value_expr = f"{parse_number_sql('fields[field_no]')} AS y"
    return _explode_cells(*_parse_sheets(lines)).selectExpr(
        "study_id", "label AS trait_id", "sample_id", value_expr
    )


def l2_normalize(lines: DataFrame) -> DataFrame:
    """Divide each variant's dosages by their L2 norm.

    Returns ``study_id, variant_id, sample_id, scaled``, where ``scaled`` is null if the norm is 0.
    """
    return (
        with_fields(*_parse_sheets(lines))
        .selectExpr(
            "*",
            f"explode(array(transform(samples.field_no, i -> {parse_dosage_sql('fields[i]')}))) AS dosages",
        )
        .selectExpr(
            "*",
            "sqrt(aggregate(dosages, 0L, (total, d) -> total + coalesce(d * d, 0))) AS norm",
        )
        .selectExpr("*", "posexplode(dosages) AS (place, dosage)")
        .selectExpr(
            "study_id",
            "label AS variant_id",
            "samples[place].sample_id AS sample_id",
            "try_divide(dosage, norm) AS scaled",
        )
    )


def sample_table(lines: DataFrame, variant_ids: Sequence[str]) -> DataFrame:
    """Pivot a few variants into ``study_id, sample_id`` and one dosage column each. Only their lines are parsed."""
    deduped_lines, sheet_headers = _parse_sheets(lines)
    variant_cells = _explode_cells(
        deduped_lines.filter(col("label").isin(list(variant_ids))), sheet_headers
    )
    headers_with_data = sheet_headers.join(
        deduped_lines.select("study_id").distinct(), "study_id", "left_semi"
    )
    pivot_cols = (
        F.max(when(col("label") == name, col("dosage"))).alias(name)
        for name in variant_ids
    )
    return (
        variant_cells.selectExpr(
            "study_id",
            "sample_id",
            "label",
            f"{parse_dosage_sql('fields[field_no]')} AS dosage",
        )
        .unionByName(
            sheet_samples(headers_with_data).drop("place"), allowMissingColumns=True
        )
        .groupBy("study_id", "sample_id")
        .agg(*pivot_cols)
    )


def sheet_samples(sheet_headers: DataFrame) -> DataFrame:
    """Explode :func:`parse_headers` output into ``study_id, place, sample_id``; ``place`` is a 0-based sample index."""
    # posexplode_outer prevents Spark from inferring a filter that would sort the header once per sample.
    exploded = sheet_headers.selectExpr(
        "study_id", "posexplode_outer(samples.sample_id) AS (place, sample_id)"
    )
    return exploded.filter("place IS NOT NULL")


def validate_studies(matrix_lines: DataFrame, phenotype_lines: DataFrame) -> DataFrame:
    """Report each study's dimensions and whether its two files list the same samples in the same order."""

    def summarize_sheets(lines: DataFrame, name: str) -> DataFrame:
        line_counts = lines.groupBy("study_id").agg(
            expr("count(DISTINCT line_no) AS n_lines")
        )
        deduped_lines, sheet_headers = _parse_sheets(lines)
        deduped_counts = deduped_lines.groupBy("study_id").count()
        fields = """coalesce(count, 0) AS n_kept, n_lines - 1 - coalesce(count, 0) AS n_dropped,
                    slice(fields, 2, size(fields)) AS ids"""
        summary = sheet_headers.join(line_counts, "study_id").join(
            deduped_counts, "study_id", "left"
        )
        return summary.selectExpr("study_id", f"struct({fields}) AS {name}")

    return (
        summarize_sheets(matrix_lines, "m")
        .join(summarize_sheets(phenotype_lines, "p"), "study_id", "full")
        .selectExpr(
            "study_id",
            "int(m.n_kept) AS n_variants",
            "int(p.n_kept) AS n_traits",
            "int(coalesce(m.n_dropped, 0) + coalesce(p.n_dropped, 0)) AS n_dropped",
            "array_size(array_distinct(m.ids)) AS n_samples",
            "array_size(array_distinct(p.ids)) AS n_phenotyped",
            "array_size(array_intersect(m.ids, p.ids)) AS n_shared",
            "(m.ids = p.ids) IS TRUE AS same_order",
        )
        .fillna(0)
    )
