"""Trend queries over the stored progress history: levels, centers and enrollment."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollbook.analytics import centers, enrollment, levels
from rollbook.jobs.reports import export_level_drops
from rollbook.plans.inputs import REPORT_MONTH
from rollbook.sources.warehouse import read_report_rows, read_table
from rollbook.workspace import new_scratch_path


def _progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_progress")


def _students(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_students")


def level_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all level drops in the full history, for both current and former students."""
    return levels.level_drops(_progress(spark, data_dir))


def active_cohort(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Return the monthly level history of students active in the given month."""
    return levels.active_cohort(_progress(spark, data_dir), month)


def active_level_drops(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Export and return all level drops for students active in the given month."""
    return export_level_drops(
        _progress(spark, data_dir), month, new_scratch_path(spark, "drops")
    )


def level_spike_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-month level peaks and dips that are candidates for the correction log."""
    return levels.find_level_spikes(_progress(spark, data_dir))


def current_student_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster student with their latest English and Math levels as columns."""
    return levels.current_levels(_students(spark, data_dir), _progress(spark, data_dir))


def level_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each student stayed at each level."""
    return levels.level_spells(_progress(spark, data_dir))


def approx_level_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper-tail number of months needed to pass each level."""
    return levels.level_durations(_progress(spark, data_dir))


def stalled_students(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Find active students whose level in a subject is no higher than six months earlier."""
    return levels.find_stalled_students(_progress(spark, data_dir), month)


def level_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month transition frequencies between levels."""
    return levels.transition_matrix(_progress(spark, data_dir))


def level_mix_forecast(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Forecast student counts by center and level for the six months after the given month."""
    return levels.forecast_level_mix(_progress(spark, data_dir), month)


def level_for_age_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentile of each student's monthly level among students of the same age."""
    return levels.level_percentiles_by_age(
        _progress(spark, data_dir), _students(spark, data_dir)
    )


def progress_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up student counts, mean level and drops by center, subject and month, with subtotals."""
    return centers.progress_rollup(_progress(spark, data_dir))


def center_gain_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank centers by the number of levels their students gain per year."""
    return centers.gain_ranking(_progress(spark, data_dir))


def center_pace_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each center's monthly level gain, adjusted for its students' levels."""
    return centers.pace_effects(_progress(spark, data_dir))


def enrollment_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing, returning and departed students per center and month."""
    return enrollment.enrollment_flow(_progress(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly retention rate of each start-month cohort."""
    return enrollment.cohort_retention(_progress(spark, data_dir))


def center_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students who transferred between centers, with the transfer months."""
    return enrollment.center_transfers(_progress(spark, data_dir))


def absence_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students reported absent for two or more consecutive months, and flag who returned."""
    return enrollment.absence_streaks(read_report_rows(spark, data_dir))


def approx_active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct student counts per center and year, with totals across both."""
    return enrollment.estimate_active_students(_progress(spark, data_dir))
