"""Predicates for validating SIRET business IDs and classifying hygiene grades."""

from pyspark.sql import Column

GRADE_COLUMN = "app_code_synthese_eval_sanit"
BEST_GRADE = 1
FIRST_POOR_GRADE = 3
WORST_GRADE = 5


def is_valid_siret(siret: Column) -> Column:
    """Check whether `siret` is a valid establishment ID: exactly 14 ASCII digits, not all zeros."""
    return siret.rlike(r"\A(?!0{14})[0-9]{14}\z")


def is_valid_grade(grade: Column) -> Column:
    """Check whether `grade` is within the official range."""
    return grade.between(BEST_GRADE, WORST_GRADE)


def is_poor_grade(grade: Column) -> Column:
    """Check whether `grade` is in the range that requires corrective action."""
    return grade.between(FIRST_POOR_GRADE, WORST_GRADE)
