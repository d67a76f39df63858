"""Entity resolution: match roster rows that belong to the same student or household."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, posexplode

from rollbook.functions.text import normalize_email_or_null, normalize, phone_contact
from rollbook.operators.graphs import find_connected_components
from rollbook.operators.keys import null_safe_join
from rollbook.operators.similarity import find_similar_texts
from rollbook.workspace import materialize

# A contact shared by more rows than this is treated as a placeholder, e.g. the front desk's email.
MAX_HOUSEHOLD_SIZE = 12


def _with_blocking_keys(students: DataFrame) -> DataFrame:
    """Explode named rows by blocking key (email, birth date), with the name in `text`."""
    block_keys = (
        "array_compact(array('email ' || nullif(email, ''), 'born ' || string(dob)))"
    )
    return (
        students.withColumns(
            {"text": normalize("full_name"), "email": normalize("email")}
        )
        .filter("text != ''")
        .selectExpr(
            "student_id", "text", "email", "dob", f"explode({block_keys}) AS block"
        )
    )


def _distinct_names_per_block(names: DataFrame) -> DataFrame:
    """Deduplicate names within each block so that duplicate rows are compared only once."""
    return materialize(
        names.groupBy("block", "text").agg(
            F.min("student_id").alias("first_id"), count("*").alias("copies")
        )
    )


def find_similar_pairs(students: DataFrame) -> DataFrame:
    """Find all row pairs that share an email or birth date, with names within edit distance 2."""
    names = _with_blocking_keys(students)
    distinct_names = _distinct_names_per_block(names)
    exact_matches = distinct_names.filter("copies > 1").selectExpr(
        "block", "text", "text", "0"
    )
    pairs = find_similar_texts(distinct_names.select("block", "text")).union(
        exact_matches
    )
    for side in "ab":
        side_rows = names.selectExpr(
            "block", f"text AS text_{side}", f"struct(student_id, email, dob) AS {side}"
        )
        pairs = null_safe_join(pairs, side_rows, ("block", f"text_{side}"))
    same_email = "a.email = b.email AND a.email != ''"
    return (
        pairs.filter("distance > 0 OR a.student_id < b.student_id")
        # A pair that shares both keys appears in two blocks; keep the match from the email block.
        .filter(f"startswith(block, 'email') OR NOT ({same_email})").selectExpr(
            "least(a.student_id, b.student_id) AS id_a",
            "greatest(a.student_id, b.student_id) AS id_b",
            "distance",
            f"{same_email} AS same_email",
            "coalesce(a.dob = b.dob, false) AS same_dob",
        )
    )


def cluster_identities(students: DataFrame, progress: DataFrame) -> DataFrame:
    """Cluster similar roster rows into student identities, each with its progress date range.

    Edges link each row to the lowest-ID row with the same name in its block, and link similar names
    to each other. This gives the same connected components as all pairs, with far fewer edges.
    """
    names = _with_blocking_keys(students)
    distinct_names = _distinct_names_per_block(names)
    edges = find_similar_texts(distinct_names.select("block", "text"))
    for side in "ab":
        first_ids = distinct_names.selectExpr(
            "block", f"text AS text_{side}", f"first_id AS {side}"
        )
        edges = null_safe_join(edges, first_ids, ("block", f"text_{side}"))
    duplicates = null_safe_join(
        names, distinct_names.filter("copies > 1"), ("block", "text")
    )
    clusters = find_connected_components(
        students.selectExpr("student_id AS node"),
        edges.select("a", "b").union(duplicates.select("student_id", "first_id")),
    )
    date_ranges = (
        progress.groupBy("student_id")
        .agg(
            F.min("progress_date").alias("first_date"),
            F.max("progress_date").alias("last_date"),
        )
        .join(clusters, expr("student_id = string(node)"))
        .groupBy("group_id")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    return null_safe_join(
        clusters, date_ranges, ["group_id"], "left"
    ).withColumnsRenamed(
        {"node": "student_id", "group_id": "cluster_id", "group_size": "cluster_size"}
    )


def cluster_households(
    students: DataFrame, max_per_contact: int = MAX_HOUSEHOLD_SIZE
) -> DataFrame:
    """Cluster roster rows into households, linked transitively by shared email or phone number."""
    exploded_contacts = posexplode(
        array(normalize_email_or_null("email"), phone_contact("tel"))
    )
    contacts = students.select(
        "student_id", exploded_contacts.alias("kind", "contact")
    ).dropna()
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("student_id").alias("first_id"), count("*").alias("holders"))
        .filter(col("holders").between(2, max_per_contact))
    )
    edges = null_safe_join(contacts, shared_contacts, ("kind", "contact"))
    return find_connected_components(
        students.selectExpr("student_id AS node"),
        edges.selectExpr("student_id AS a", "first_id AS b"),
    ).toDF("student_id", "household_id", "household_size")
