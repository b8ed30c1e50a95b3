"""A dosing chart implemented as a rule table. For illustration only; not medical advice."""

from pyspark.sql import DataFrame, SparkSession

from tablemill.operators.classification import apply_rule_table
from tablemill.sources.tables import from_rows

RULE_SCHEMA = "rule_no int, min_weight int, below_weight int, min_age int, below_age int, dose string"

# Default rules: tablets by minimum weight (kg) and minimum age (years), and the fallback if no rule matches.
STANDARD_RULES = [
    (1, 41, None, 13, None, "1-2"),
    (2, 26, None, 7, None, "0.5-1"),
    (3, 16, None, 3, None, "0.5"),
]
NO_DOSE = "alternative"


def dose_patients(
    spark: SparkSession,
    patients_path: str,
    rules_path: str | None = None,
    default: str = NO_DOSE,
) -> DataFrame:
    """Assign doses to a Parquet table of patients, using the standard rules or a custom Parquet rule table."""
    rules = None if rules_path is None else spark.read.parquet(rules_path)
    return assign_doses(spark.read.parquet(patients_path), rules, default)


def assign_doses(
    patients: DataFrame, rules: DataFrame | None = None, default: str = NO_DOSE
) -> DataFrame:
    """Add the ``rule_no`` and ``dose`` of the first rule that matches each patient's ``weight`` and ``age``."""
    if rules is None:
        rules = from_rows(patients.sparkSession, STANDARD_RULES, RULE_SCHEMA)
    return apply_rule_table(patients, rules, ["weight", "age"], "dose", default)
