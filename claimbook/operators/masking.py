"""Masking of sensitive columns based on the caller's access groups."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MASK = "****"

# The access group required to read each protected column.
PROTECTED_COLUMNS = {"date_of_birth": "PHI_ACCESS"}


def masked(
    df: DataFrame, required_groups: Mapping[str, str], caller_groups: Collection[str]
) -> DataFrame:
    """Replace each column whose required group the caller lacks with `MASK`, including nulls, so nothing leaks.

    This is a projection for the serving layer; it does not restrict access to the stored files.
    """
    if unknown_columns := required_groups.keys() - set(df.columns):
        raise ValueError(
            f"Masking rules name unknown columns: {', '.join(sorted(unknown_columns))}"
        )
    granted_groups = set(caller_groups)
    return df.withColumns(
        {
            name: F.lit(MASK)
            for name, group in required_groups.items()
            if group not in granted_groups
        }
    )
