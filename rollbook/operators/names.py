"""Normalize student names and correct known misspellings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from rollbook.functions.text import normalize_email, full_name, strip
from rollbook.operators.graphs import resolve_chains
from rollbook.operators.keys import null_safe_join

_WRONG_NAME_KEY = ("wrong_first", "wrong_last")
_NAME_FIX_COLUMNS = (*_WRONG_NAME_KEY, "right_first", "right_last")


def strip_names(df: DataFrame) -> DataFrame:
    """Strip surrounding whitespace from first_name and last_name."""
    return df.withColumns({name: strip(name) for name in ("first_name", "last_name")})


def normalize_person_key(df: DataFrame) -> DataFrame:
    """Normalize the name and email columns that identify a person across reports."""
    return strip_names(df).withColumn("email", normalize_email("email"))


def with_full_name(df: DataFrame) -> DataFrame:
    """Set full_name from first_name and last_name."""
    return df.withColumn("full_name", full_name("first_name", "last_name"))


def get_latest_name_fixes(name_fixes: DataFrame) -> DataFrame:
    """Return the latest complete fix for each misspelled name, with its seq as fix_seq."""
    return (
        name_fixes.dropna(subset=list(_NAME_FIX_COLUMNS))
        .withColumns({name: strip(name) for name in _NAME_FIX_COLUMNS})
        .groupBy(*_WRONG_NAME_KEY)
        .agg(expr("max(struct(seq AS fix_seq, right_first, right_last)) AS latest"))
        .select(*_WRONG_NAME_KEY, "latest.*")
    )


def fix_names(df: DataFrame, name_fixes: DataFrame) -> DataFrame:
    """Strip both names and apply fixes without chaining. fix_seq identifies the applied fix."""
    fixes = get_latest_name_fixes(name_fixes).withColumnsRenamed(
        {"wrong_first": "first_name", "wrong_last": "last_name"}
    )
    return (
        null_safe_join(strip_names(df), fixes, ("first_name", "last_name"), "left")
        .withColumns(
            {
                "first_name": coalesce("right_first", "first_name"),
                "last_name": coalesce("right_last", "last_name"),
            }
        )
        .drop("right_first", "right_last")
    )


def resolve_fix_chains(name_fixes: DataFrame, report_rows: DataFrame) -> DataFrame:
    """Resolve chained fixes to the final spelling and count the rows with each misspelled name.

    A name whose chain leads to a cycle has no final spelling and is flagged as cyclic.
    """
    edges = get_latest_name_fixes(name_fixes).selectExpr(
        "struct(wrong_first AS first, wrong_last AS last) AS node",
        "struct(right_first AS first, right_last AS last) AS target",
    )
    name_counts = strip_names(report_rows).groupBy("first_name", "last_name").count()
    chains = resolve_chains(edges.filter("node != target")).selectExpr(
        "node.first AS first_name", "node.last AS last_name", "target", "hops", "cyclic"
    )
    return chains.join(name_counts, ["first_name", "last_name"], "left").selectExpr(
        "first_name AS wrong_first",
        "last_name AS wrong_last",
        "target.first AS final_first",
        "target.last AS final_last",
        "hops",
        "cyclic",
        "coalesce(count, 0) AS affected_rows",
    )
