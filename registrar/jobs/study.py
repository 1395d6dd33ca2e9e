"""Academic-performance study jobs over a folder holding ``performance``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from registrar.operators import stats
from registrar.plans.runs import RunFolder, job_store, run_id_for
from registrar.sources.scratch import delete_tables, tables_made, written_once
from registrar.sources.study import STUDY_COLUMNS, read_study_files, read_study_table
from registrar.sources.tables import files_state, table_path


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.clean_performance(read_study_table(spark, table_path(tables_dir, "performance")))


def land_study_files(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Land a folder of survey files in CSV as the tables ``performance`` and ``unreadable_lines``.

    The first has every line that fits its file's header, all columns text; the
    second has the text and file name of the others. Both are published
    together, and landing unchanged files again finds them.
    """
    run = RunFolder(spark, job_store(spark, folder, "land_study_files"), run_id_for(files_state(spark, folder)))
    with tables_made() as made:
        lines = written_once(read_study_files(spark, folder), "study-lines")
    landed = run.publish({
        "performance": lines.where("line IS NULL").select(*STUDY_COLUMNS),
        "unreadable_lines": lines.where("line IS NOT NULL").select("source_file", "line"),
    })
    delete_tables(spark, made)
    return landed


def clean_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir)


def handle_missing_scores(spark: SparkSession, tables_dir: str, strategy: str = "median", by: str | None = "gender") -> DataFrame:
    return stats.handle_missing_scores(_clean(spark, tables_dir), strategy, by)


def flag_outliers(spark: SparkSession, tables_dir: str, by: str | None = None, drop: bool = False) -> DataFrame:
    return stats.flag_outliers(_clean(spark, tables_dir), by, drop)


def group_profile(spark: SparkSession, tables_dir: str, by: str = "gender") -> DataFrame:
    return stats.group_profile(_clean(spark, tables_dir), by)


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.score_histogram(_clean(spark, tables_dir))


def box_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.box_summary(_clean(spark, tables_dir))


def approx_box_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.box_summary(_clean(spark, tables_dir), approx=True)


def density_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.density_profile(_clean(spark, tables_dir))


def score_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.score_correlation(_clean(spark, tables_dir))


def gender_ttest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.gender_ttest(_clean(spark, tables_dir))


def institution_gender_ttests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.institution_gender_ttests(_clean(spark, tables_dir))


def normality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.normality_check(_clean(spark, tables_dir))


def variance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.variance_check(_clean(spark, tables_dir))


def gender_profile_by_institution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.gender_profile_by_institution(_clean(spark, tables_dir))


def gender_gap_explained(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.gender_gap_explained(_clean(spark, tables_dir))


def study_report(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Run the whole study on one cleaned table and publish its findings, outliers and chart tables together.

    They go to ``store`` (default: a folder of this survey under the shared
    working folder) as ``clean_performance``, ``flag_outliers``,
    ``score_histogram``, ``density_profile`` and ``findings``, which is returned.
    """
    from registrar.plans.runs import RunFolder, run_id_for
    from registrar.session import work_root
    from registrar.sources.tables import tables_state

    state = tables_state(spark, tables_dir, "performance")
    folder = RunFolder(spark, store or f"{work_root(spark)}/registrar/study_report/{run_id_for(tables_dir)}", run_id_for("study_report", state))
    clean = folder.keep("cleaned", _clean(spark, tables_dir))
    tables = {
        "clean_performance": clean,
        "flag_outliers": stats.flag_outliers(clean),
        "score_histogram": stats.score_histogram(clean),
        "density_profile": stats.density_profile(clean),
        "findings": stats.study_findings(clean),
    }
    return folder.publish(tables)["findings"]


def _model_path(spark: SparkSession, tables_dir: str) -> str:
    from registrar.plans.runs import run_id_for
    from registrar.sources.tables import tables_state
    from registrar.session import work_root

    return f"{work_root(spark)}/registrar/models/cgpa/{run_id_for(tables_state(spark, tables_dir, 'performance'))}"


def predict_cgpa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the CGPA model, save its coefficients for scoring, and return them with R² and n."""
    path = _model_path(spark, tables_dir)
    save_model(stats.predict_cgpa(_clean(spark, tables_dir)), path)
    return spark.read.parquet(path)


def predict_cgpa_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every complete row with the saved model (fitted here when none is saved yet)."""
    from registrar.plans.runs import _read_or_none

    clean = _clean(spark, tables_dir)
    model = _read_or_none(spark, _model_path(spark, tables_dir))
    if model is None:
        model = predict_cgpa(spark, tables_dir)
    return stats.predict_cgpa_scores(clean, model)


def save_model(model: DataFrame, path: str) -> None:
    """Write fitted coefficients (term, value) for a scoring job to read back."""
    model.coalesce(1).write.mode("overwrite").parquet(path)
