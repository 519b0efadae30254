"""Change detection between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return each key's new values and its ``change`` type: 'inserted', 'deleted', 'updated' or 'kept'."""
    values = struct(*[name for name in new_df.columns if name not in key_cols])
    change_type = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "deleted")
        .when(col("old") == col("new"), "kept")
        .otherwise("updated")
    )
    joined_df = old_df.select(*key_cols, values.alias("old")).join(
        new_df.select(*key_cols, values.alias("new")), list(key_cols), "full"
    )
    return joined_df.select(*key_cols, "new.*", change_type.alias("change"))
