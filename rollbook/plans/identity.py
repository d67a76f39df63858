"""Entity resolution queries that group roster rows into students and households."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.analytics import identity
from rollbook.plans.inputs import read_tables
from rollbook.sources.warehouse import read_table


def similar_student_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of likely duplicate roster rows, allowing for misspellings or a new email."""
    return identity.find_similar_pairs(read_table(spark, data_dir, "stored_students"))


def student_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster roster rows by student using similar pairs, with each cluster's date range."""
    table_names = ("stored_students", "stored_progress")
    return identity.cluster_identities(*read_tables(spark, data_dir, *table_names))


def household_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each roster row to a household based on shared emails and phone numbers."""
    return identity.cluster_households(read_table(spark, data_dir, "stored_students"))
