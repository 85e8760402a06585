"""Upsert as a DataFrame operation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str] | None = None,
    version_col: str | None = None,
    null_keys: bool = False,
) -> DataFrame:
    """Upsert ``source`` into ``target``, inserting new keys and updating existing ones.

    Matched rows take ``update_cols`` (all by default) from the source, including nulls, and keep their other columns.
    With ``version_col``, source rows older than the target row are ignored, so late or replayed loads are
    safe. Both sides must be unique on ``keys``, which also rules out join skew.
    Set ``null_keys`` if keys are nullable: the join then uses null-safe equality, at the cost of an extra
    shuffle when the source was just deduplicated on the keys.
    """
    cols_to_update = (
        set(target.columns) if update_cols is None else {*update_cols, version_col}
    )
    stored = target.withColumn("_present", F.lit(True)).alias("stored")
    incoming = source.withColumn("_present", F.lit(True)).alias("incoming")
    equality_op = "<=>" if null_keys else "="
    join_condition = " AND ".join(
        f"stored.`{key}` {equality_op} incoming.`{key}`" for key in keys
    )

    insert_condition = "stored._present IS NULL"
    update_condition = (
        f"incoming.`{version_col}` >= stored.`{version_col}`"
        if version_col
        else "incoming._present"
    )

    def build_merge_expr(column: str) -> str:
        use_source = (
            f"{insert_condition} OR {update_condition}"
            if column in cols_to_update
            else insert_condition
        )
        return f"IF({use_source}, incoming.`{column}`, stored.`{column}`) AS `{column}`"

    return stored.join(incoming, F.expr(join_condition), "full").selectExpr(
        *map(build_merge_expr, target.columns)
    )
