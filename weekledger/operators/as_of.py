"""As-of (point-in-time) joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekledger.operators.ordered import last_non_null, slice_in_order


def as_of_join(
    df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    row_order: tuple[str, str],
    history_order: tuple[str, str],
    forward: bool = False,
) -> DataFrame:
    """Left join each row to the latest `history_df` row for its key at or before its timestamp.

    With `forward`, match the earliest row at or after the timestamp instead. `row_order` and
    `history_order` each name a timestamp column and a unique ID column; ties go to the highest
    history ID. Unmatched rows, including those with a null in the join key, get nulls. To avoid
    generating row pairs, both tables are unioned into one timeline and history is forward-filled.
    """
    value_cols = [name for name in history_df.columns if name not in keys]
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")

    def add_sort_columns(
        side_df: DataFrame, order_by: tuple[str, str], is_left: bool
    ) -> DataFrame:
        timestamp_col, id_col = order_by
        sort_time = epoch - F.col(timestamp_col) if forward else F.col(timestamp_col)
        return side_df.withColumns(
            {"_at": sort_time, "_asks": F.lit(is_left), "_id": F.col(id_col)}
        )

    sort_cols = ["_at", "_asks", "_id"]
    right_df = add_sort_columns(
        history_df.dropna(subset=list(keys)), history_order, is_left=False
    )
    timeline_df = add_sort_columns(df, row_order, is_left=True).unionByName(
        right_df.select(*keys, *sort_cols, F.struct(*value_cols).alias("_answer")),
        allowMissingColumns=True,
    )
    filled_slices = slice_in_order(timeline_df, keys, sort_cols).scan(
        _match=last_non_null(F.col("_answer"))
    )
    return filled_slices.rows.where("_asks").select(*df.columns, "_match.*")
