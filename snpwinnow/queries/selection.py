"""Study queries: parse study files, score variants against phenotypes and evaluate feature selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from snpwinnow.operators.selection import (
    evaluation,
    fits,
    forest,
    interactions,
    lasso,
    relieff,
    sheets,
)
from snpwinnow.operators.selection.fits import STUDY_FIT_KEY, Fits
from snpwinnow.plans import screening, selector_benchmark
from snpwinnow.plans.selector_benchmark import (
    Selector,
    select_by_forest,
    select_by_lasso,
    select_by_relieff,
)
from snpwinnow.queries.settings import (
    CAUSAL_VARIANTS,
    FEATURE_POSITIONS,
    HIGH_THRESHOLD,
    KEYWORD,
    LOW_THRESHOLD,
    load_genotypes,
)
from snpwinnow.scratch import materialize, new_scratch_path
from snpwinnow.session import run_concurrently
from snpwinnow.sources import matrix_files
from snpwinnow.sources.tables import Tables
from snpwinnow.sources.text import FileNames

POOLED_RELIEFF_ERROR = 0.02


def _load_study_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables["matrix_lines"], tables["phenotype_lines"]


def _load_study_fits(spark: SparkSession, data_dir: str) -> Fits:
    return fits.study_fits(*_load_study_lines(spark, data_dir))


def _round_trip_through_files(lines: DataFrame, names: FileNames) -> DataFrame:
    study_dir = new_scratch_path(lines.sparkSession, "studies")
    matrix_files.write_study_files(lines, study_dir, names)
    return matrix_files.read_study_files(
        lines.sparkSession, study_dir, names, line_end="\n"
    )


def read_matrix_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one dosage matrix file per study and read the files back as one row per cell."""
    lines = _round_trip_through_files(
        Tables(spark, data_dir)["matrix_lines"], matrix_files.MATRIX_FILES
    )
    return sheets.indexed_matrix_cells(lines)


def read_phenotype_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one phenotype file per study and read the files back as one row per cell."""
    lines = _round_trip_through_files(
        Tables(spark, data_dir)["phenotype_lines"], matrix_files.PHENOTYPE_FILES
    )
    return sheets.phenotype_cells(lines)


def validate_study_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each study's dimensions and whether its two files list the same samples in the same order."""
    return sheets.validate_studies(*_load_study_lines(spark, data_dir))


def sample_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a feature vector and a phenotype value per study, trait and sample."""
    return fits.sample_vectors(_load_study_fits(spark, data_dir))


def sample_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the dosages to one row per sample and one column per causal variant."""
    variant_ids = sorted([*CAUSAL_VARIANTS.additive, *CAUSAL_VARIANTS.epistatic])
    return sheets.sample_table(Tables(spark, data_dir)["matrix_lines"], variant_ids)


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each variant's dosages to unit L2 norm within each study."""
    return sheets.l2_normalize(Tables(spark, data_dir)["matrix_lines"])


def lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the LASSO regularization path over 100 penalty values per study and trait."""
    return lasso.lasso_path(_load_study_fits(spark, data_dir))


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variant's feature importance in a 500-tree random forest per study and trait."""
    scores = forest.forest_importance(_load_study_fits(spark, data_dir))
    return scores.selectExpr(*STUDY_FIT_KEY, "variant_id", "score AS importance")


def relieff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variant's ReliefF score per study and trait."""
    return relieff.relieff_scores(_load_study_fits(spark, data_dir)).drop("idx")


def lasso_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one LASSO path per trait on the pooled samples of all studies."""
    pooled = fits.pooled_fits(*_load_study_lines(spark, data_dir))
    path_df = pooled.with_sizes(lasso.lasso_path(pooled))
    return path_df.select(
        "trait_id", "step", "variant_id", "n_samples", "alpha", "coef"
    )


def forest_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute random forest feature importances per trait on the pooled samples of all studies."""
    pooled = fits.pooled_fits(*_load_study_lines(spark, data_dir))
    scores = pooled.with_sizes(forest.forest_importance(pooled))
    return scores.selectExpr(
        "trait_id", "variant_id", "n_samples", "score AS importance"
    )


def relieff_pooled_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ReliefF scores per trait on the pooled samples of all studies."""
    pooled = fits.pooled_fits(*_load_study_lines(spark, data_dir))
    scores = pooled.with_sizes(
        relieff.relieff_scores(pooled, max_error=POOLED_RELIEFF_ERROR)
    )
    return scores.select("trait_id", "variant_id", "n_samples", "score")


def lasso_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variants LASSO selects at its smallest penalty, with the step at which each entered the path."""
    selected = select_by_lasso(_load_study_fits(spark, data_dir)).filter("selected")
    return selected.select(
        *STUDY_FIT_KEY,
        "variant_id",
        expr("score AS coef"),
        "entry_step",
        CAUSAL_VARIANTS.outcome(),
    )


def select_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select variants whose absolute ReliefF score exceeds their fit's mean, labeled against the causal variants."""
    selected = select_by_relieff(_load_study_fits(spark, data_dir)).filter("selected")
    return selected.select(
        *STUDY_FIT_KEY, "variant_id", "score", "cutoff", CAUSAL_VARIANTS.outcome()
    )


def select_above_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select variants whose ReliefF score exceeds the low threshold, and flag those above the high threshold."""
    scores = relieff.relieff_scores(_load_study_fits(spark, data_dir))
    selected = evaluation.select_above_threshold(scores, LOW_THRESHOLD).filter(
        "selected"
    )
    return selected.selectExpr(
        *STUDY_FIT_KEY,
        "variant_id",
        "idx",
        "score",
        f"score > {HIGH_THRESHOLD}D AS above_high",
    )


def lookup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the variant and its ReliefF score at each index in ``FEATURE_POSITIONS``."""
    return evaluation.lookup_features(
        relieff.relieff_scores(_load_study_fits(spark, data_dir)), FEATURE_POSITIONS
    )


def describe_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of each fit's absolute ReliefF scores."""
    return evaluation.describe_scores(
        relieff.relieff_scores(_load_study_fits(spark, data_dir))
    )


def selection_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recall and false discovery proportion of each fit's ReliefF selection."""
    return evaluation.selection_metrics(
        select_by_relieff(_load_study_fits(spark, data_dir)), CAUSAL_VARIANTS
    )


def selection_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank variants by ReliefF selection frequency across all studies and traits."""
    return evaluation.selection_stability(
        select_by_relieff(_load_study_fits(spark, data_dir))
    )


def _export_studies(spark: SparkSession, data_dir: str) -> str:
    """Write a matrix file and a phenotype file per study to a scratch directory and return its path."""
    study_dir, (matrices, phenotypes) = new_scratch_path(
        spark, "studies"
    ), _load_study_lines(spark, data_dir)
    run_concurrently(
        spark,
        lambda: matrix_files.write_study_files(
            matrices, study_dir, matrix_files.MATRIX_FILES
        ),
        lambda: matrix_files.write_study_files(
            phenotypes, study_dir, matrix_files.PHENOTYPE_FILES
        ),
    )
    return study_dir


def _evaluate_selector(
    spark: SparkSession, data_dir: str, selector: Selector
) -> DataFrame:
    return selector_benchmark.evaluate_folder(
        spark, selector, _export_studies(spark, data_dir), CAUSAL_VARIANTS, "\n"
    )


def evaluate_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well LASSO recovers each study's causal variants from its exported files."""
    return _evaluate_selector(spark, data_dir, select_by_lasso)


def evaluate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well random forest importance recovers each study's causal variants from its exported files."""
    return _evaluate_selector(spark, data_dir, select_by_forest)


def evaluate_relieff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well ReliefF recovers each study's causal variants from its exported files."""
    return _evaluate_selector(spark, data_dir, select_by_relieff)


def compare_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three selectors on the same fits."""
    return selector_benchmark.compare_selectors(
        *_load_study_lines(spark, data_dir), CAUSAL_VARIANTS
    )


def evaluate_study_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the study files, then use them to list and evaluate all three selectors' selected variants per fit."""
    study_dir = _export_studies(spark, data_dir)
    output_dir = new_scratch_path(spark, "evaluation")
    return selector_benchmark.evaluate_study_folder(
        spark, study_dir, output_dir, CAUSAL_VARIANTS, line_end="\n"
    )


def pair_interaction_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test every variant pair in every fit for interaction, and flag the pairs retained by the ReliefF selection."""
    stored_fits = _load_study_fits(spark, data_dir).stored()
    pairs, selection = run_concurrently(
        spark,
        lambda: interactions.interaction_scan(stored_fits),
        lambda: materialize(select_by_relieff(stored_fits)),
    )
    return interactions.flag_kept_pairs(pairs, selection, STUDY_FIT_KEY)


def screen_keyword_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the keyword's matrix and score its variants against case status with all three selectors."""
    inputs = load_genotypes(spark, data_dir), Tables(spark, data_dir)
    return screening.screen_keyword_variants(
        KEYWORD, *inputs, new_scratch_path(spark, "screen")
    )
