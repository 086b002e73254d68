"""Deterministic train/test split of venues."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

_TEST_FOLD_MODULUS = 5


def assign_venue_fold(label: Column) -> Column:
    """Assign 'train' or 'test' by venue id, so no venue is in both folds. Rows with a null label get 'unlabelled'."""
    is_test = col("meta_osm_id") % _TEST_FOLD_MODULUS == 0
    return when(label.isNull(), "unlabelled").when(is_test, "test").otherwise("train")
