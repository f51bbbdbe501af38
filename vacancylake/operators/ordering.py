"""Positions and running counts inside a few large groups, without one task per group.

Role families are few, so ``row_number().over(Window.partitionBy(role))`` would send every row of
a role to one task. These helpers give the same numbers from bounded pieces instead: rows are
cut into chunks of (group, date, id range); chunk sizes are aggregated with partial
aggregation; a window over the small chunk table turns sizes into offsets; and each row's
position is its offset plus its rank inside its own chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of the id range of one chunk; with unique ids a chunk never holds more rows than this.
CHUNK_ID_WIDTH = 1 << 16


def _join_null_safe(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL matches NULL, keeping one copy of each key column."""
    t = table.select(*[F.col(k).alias(f"_t_{k}") for k in keys], *[c for c in table.columns if c not in keys])
    cond = None
    for k in keys:
        part = rows[k].eqNullSafe(t[f"_t_{k}"])
        cond = part if cond is None else cond & part
    return rows.join(t, cond, "inner").drop(*[f"_t_{k}" for k in keys])


def position_in_group(
    df: DataFrame,
    group_col: str,
    date_col: str | None,
    id_col: str,
    out_col: str,
    newest_first: bool = False,
    chunk_width: int = CHUNK_ID_WIDTH,
) -> DataFrame:
    """Add ``out_col``: 1-based row number within ``group_col`` ordered by date, then id.

    ``newest_first`` orders dates descending; ids always break ties ascending. Without a date
    column the order is by id alone. The result equals
    ``row_number().over(partitionBy(group).orderBy(date, id))`` for ids unique in a group.
    """
    chunked = df.withColumn("_chunk", F.floor(F.col(id_col) / F.lit(chunk_width)).cast("long"))
    keys = [group_col] + ([date_col] if date_col else []) + ["_chunk"]
    sizes = chunked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    order = []
    if date_col:
        order.append(F.col(date_col).desc() if newest_first else F.col(date_col).asc())
    order.append(F.col("_chunk").asc())
    before = (
        Window.partitionBy(group_col).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sizes.select(*keys, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*keys).orderBy(F.col(id_col).asc())
    return (
        _join_null_safe(chunked, offsets, keys)
        .withColumn(out_col, (F.col("_offset") + F.row_number().over(inside)).cast("long"))
        .drop("_chunk", "_offset")
    )


def previous_in_group(
    df: DataFrame, group_col: str, date_col: str, id_col: str, out_col: str
) -> DataFrame:
    """Add ``out_col``: the date of the row just before, ordering by date then id ascending.

    Within one (group, date) all rows but the lowest id follow a row of the same date; the
    lowest-id row follows the previous distinct date of the group. Only the small table of
    distinct (group, date) pairs needs a window.
    """
    days = df.groupBy(group_col, date_col).agg(F.min(id_col).alias("_first_id"))
    w = Window.partitionBy(group_col).orderBy(F.col(date_col).asc())
    days = days.withColumn("_previous_day", F.lag(date_col).over(w))
    return (
        _join_null_safe(df, days, [group_col, date_col])
        .withColumn(
            out_col,
            F.when(F.col(id_col) == F.col("_first_id"), F.col("_previous_day")).otherwise(
                F.col(date_col)
            ),
        )
        .drop("_first_id", "_previous_day")
    )


def previous_id_in_group(df: DataFrame, group_col: str, id_col: str, out_col: str, chunk_width: int = CHUNK_ID_WIDTH) -> DataFrame:
    """Add ``out_col``: the largest ``id_col`` below this row's within ``group_col``.

    ``lag`` runs inside (group, id range) chunks; the first row of a chunk takes the largest id
    of the nearest earlier non-empty chunk, found by a window over the small chunk table.
    """
    chunked = df.withColumn("_chunk", F.floor(F.col(id_col) / F.lit(chunk_width)).cast("long"))
    keys = [group_col, "_chunk"]
    tops = chunked.groupBy(*keys).agg(F.max(id_col).alias("_top"))
    tops = tops.select(*keys, F.lag("_top").over(Window.partitionBy(group_col).orderBy("_chunk")).alias("_before"))
    inside = Window.partitionBy(*keys).orderBy(F.col(id_col).asc())
    return (
        _join_null_safe(chunked, tops, keys)
        .withColumn(out_col, F.coalesce(F.lag(id_col).over(inside), F.col("_before")))
        .drop("_chunk", "_before")
    )
