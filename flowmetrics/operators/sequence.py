"""Ordered-history operators that stay balanced when one entity is huge.

A plain ``Window.partitionBy(entity)`` puts each entity's whole history in one
task, and one service ticket can hold a large share of all change rows.
:func:`by_heat` counts rows per entity first; entities above ``hot_rows`` are
processed by the bucketed variants, which cut each history into time buckets
(one UTC day by default), run the window inside each (entity, bucket), and
stitch bucket edges together from a per-bucket summary that is small even for
the hottest entity. All other entities take the plain single-window path. Both
paths give exactly the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.functions.time import MICROS_PER_DAY

BUCKET_MICROS = MICROS_PER_DAY

# Rows an entity may have before its history is cut into buckets; a session can
# override it with the setting below.
HOT_ROWS = 100_000
HOT_ROWS_SETTING = "spark.flowmetrics.hotRows"
# Hot entities are marked through a broadcast table of at most this many keys;
# beyond it every entity takes the bucketed path.
MAX_HOT_KEYS = 100_000
# Rows that one task orders, on average, if the session's shuffle partitions would leave it more.
TASK_ROWS = 500_000

_B = "_bucket"


def by_heat(
    df: DataFrame,
    entity: Sequence[str],
    apply: Callable[[DataFrame, bool], DataFrame],
    hot_rows: int = HOT_ROWS,
    counted: DataFrame | None = None,
    scope: DataFrame | None = None,
) -> DataFrame:
    """``apply(part, bucketed)`` on normal and on hot entities separately, then union.

    Hot entities are those with more than ``hot_rows`` rows. Their keys are
    counted first (one aggregation job, combined map-side) over ``counted``,
    which defaults to ``df`` and may be any superset of its rows, such as the
    unjoined source, so the count needs no join. When there are no hot keys,
    ``df`` takes the plain path unsplit. If the rows are more than ``TASK_ROWS``
    for each of the session's shuffle partitions, the plain path deals them over
    more partitions, so what one task orders does not grow with the table.

    ``scope`` has one row per entity and is joined to ``df`` inside: after the split,
    so that hot rows meet a broadcast of the few hot scope rows and no join gathers
    an entity's history in one task.
    """
    entity = list(entity)
    if hot_rows == HOT_ROWS:
        hot_rows = int(df.sparkSession.conf.get(HOT_ROWS_SETTING, str(HOT_ROWS)))
    source = df if counted is None else counted
    sizes = source.groupBy(*entity).agg(F.count(F.lit(1)).alias("_rows"))
    hot = sizes.where(F.col("_rows") > hot_rows).select(*entity, F.lit(True).alias("_hot"))
    n_hot, n_rows = sizes.agg(F.count_if(F.col("_rows") > hot_rows), F.coalesce(F.sum("_rows"), F.lit(0))).first()
    tasks = -(-n_rows // TASK_ROWS)
    spread = tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def dealt(part: DataFrame) -> DataFrame:
        return part.repartition(tasks, *entity) if spread else part

    if n_hot == 0:
        df = dealt(df)
        return apply(df if scope is None else df.join(scope, entity, "inner"), False)
    if n_hot > MAX_HOT_KEYS:
        return apply(df if scope is None else df.join(scope, entity, "inner"), True)
    if scope is not None:
        # the joins below drop NULL entities anyway; said here, both parts read the same shuffled rows
        df = df.dropna(subset=entity)
    marked = df.join(F.broadcast(hot), entity, "left")
    cold, warm = dealt(marked.where(F.col("_hot").isNull()).drop("_hot")), marked.where(F.col("_hot")).drop("_hot")
    if scope is not None:
        cold = cold.join(scope, entity, "inner")
        warm = warm.join(F.broadcast(scope.join(F.broadcast(hot), entity, "left_semi")), entity, "inner")
    cold, warm = apply(cold, False), apply(warm, True)
    return cold.unionByName(warm)


def _bucket(time_col: str, bucket_micros: int) -> Column:
    return F.floor(F.unix_micros(F.col(time_col)) / F.lit(bucket_micros)).cast("long")


def with_neighbours(
    df: DataFrame,
    entity: Sequence[str],
    time_col: str,
    tiebreak: Sequence[str] = (),
    carry: Sequence[str] = (),
    *,
    seq: str | None = "seq",
    following: bool = True,
    preceding: bool = False,
    bucketed: bool = True,
    bucket_micros: int = BUCKET_MICROS,
) -> DataFrame:
    """Add position and neighbour values along each entity's ordered history.

    Order is ``time_col`` then ``tiebreak``; ``time_col`` must not be NULL.
    Adds ``seq`` (1-based, identical rows get consecutive numbers),
    ``next_<c>`` for ``time_col`` and each ``carry`` column when ``following``,
    and ``prev_<c>`` likewise when ``preceding``. ``bucketed=False`` uses one
    window per entity.
    """
    entity = list(entity)
    order_cols = [time_col, *tiebreak]
    values = list(dict.fromkeys([time_col, *carry]))
    if not bucketed:
        w = Window.partitionBy(*entity).orderBy(*[F.col(c).asc() for c in order_cols])
        cols = []
        if seq:
            cols.append(F.row_number().over(w).cast("int").alias(seq))
        for c in values:
            if following:
                cols.append(F.lead(c).over(w).alias(f"next_{c}"))
            if preceding:
                cols.append(F.lag(c).over(w).alias(f"prev_{c}"))
        return df.select(*df.columns, *cols)
    part = [*entity, _B]
    w_in = Window.partitionBy(*part).orderBy(*[F.col(c).asc() for c in order_cols])

    # dealt by bucket explicitly: rows already dealt by entity would satisfy the window and stay in one task
    dealt = df.withColumn(_B, _bucket(time_col, bucket_micros)).repartition(*part)
    rows = dealt.withColumn("_rn", F.row_number().over(w_in))
    edge_fields = list(dict.fromkeys([*order_cols, *values]))
    edge = F.struct(*[F.col(c) for c in edge_fields])
    for c in values:
        if following:
            rows = rows.withColumn(f"_nin_{c}", F.lead(c).over(w_in))
        if preceding:
            rows = rows.withColumn(f"_pin_{c}", F.lag(c).over(w_in))

    buckets = rows.groupBy(*part).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(edge).alias("_first"),
        F.max(edge).alias("_last"),
    )
    w_b = Window.partitionBy(*entity).orderBy(_B)
    buckets = buckets.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(w_b.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    if following:
        buckets = buckets.withColumn("_next_first", F.lead("_first").over(w_b))
    if preceding:
        buckets = buckets.withColumn("_prev_last", F.lag("_last").over(w_b))
    buckets = buckets.drop("_first", "_last").select(
        *[F.col(c).alias(f"_k{i}") for i, c in enumerate(part)],
        *[c for c in buckets.columns if c not in part and c not in ("_first", "_last")],
    )
    cond = [F.col(c) == F.col(f"_k{i}") for i, c in enumerate(part)]
    out = rows.join(buckets, cond, "inner")
    extra = []
    if seq:
        extra.append((F.col("_offset") + F.col("_rn")).cast("int").alias(seq))
    for c in values:
        if following:
            extra.append(
                F.when(F.col("_rn") == F.col("_n"), F.col("_next_first")[c])
                .otherwise(F.col(f"_nin_{c}"))
                .alias(f"next_{c}")
            )
        if preceding:
            extra.append(
                F.when(F.col("_rn") == 1, F.col("_prev_last")[c]).otherwise(F.col(f"_pin_{c}")).alias(f"prev_{c}")
            )
    keep = [c for c in df.columns]
    return out.select(*keep, *extra)


def rank_among_earlier(
    df: DataFrame,
    group: Sequence[str],
    time_col: str,
    name: str = "rank",
    *,
    bucketed: bool = True,
    bucket_micros: int = BUCKET_MICROS,
) -> DataFrame:
    """Add ``name`` = 1 + rows of the same group with a strictly earlier time.

    Equal times share a rank, as SQL ``rank()`` does. NULL group values form
    groups of their own. ``bucketed=False`` uses one window per group.
    """
    group = list(group)
    if not bucketed:
        w = Window.partitionBy(*group).orderBy(F.col(time_col).asc())
        return df.select(*df.columns, F.rank().over(w).cast("int").alias(name))
    part = [*group, _B]
    rows = df.withColumn(_B, _bucket(time_col, bucket_micros)).withColumn(
        "_rank_in", F.rank().over(Window.partitionBy(*part).orderBy(F.col(time_col).asc()))
    )
    counts = rows.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.select(
        *[F.col(c).alias(f"_k{i}") for i, c in enumerate(part)],
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(*group).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(part)]
    out = rows.join(counts, cond, "inner")
    return out.select(*df.columns, (F.col("_before") + F.col("_rank_in")).cast("int").alias(name))


def filled_forward(
    df: DataFrame,
    entity: Sequence[str],
    time_col: str,
    values: Sequence[str],
    *,
    bucketed: bool = True,
    bucket_micros: int = BUCKET_MICROS,
) -> DataFrame:
    """Replace each NULL in ``values`` by the entity's last earlier value that is not NULL.

    An entity's times must differ. ``bucketed=False`` uses one window per entity.
    """
    entity = list(entity)
    so_far = (Window.unboundedPreceding, Window.currentRow)
    if not bucketed:
        w = Window.partitionBy(*entity).orderBy(time_col).rowsBetween(*so_far)
        return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in values})
    part = [*entity, _B]
    dealt = df.withColumn(_B, _bucket(time_col, bucket_micros)).repartition(*part)
    w_in = Window.partitionBy(*part).orderBy(time_col).rowsBetween(*so_far)
    rows = dealt.withColumns({c: F.last(c, ignorenulls=True).over(w_in) for c in values})
    latest = dealt.groupBy(*part).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(time_col))).alias(c) for c in values]
    )
    earlier = Window.partitionBy(*entity).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    before = latest.select(*part, *[F.last(c, ignorenulls=True).over(earlier).alias(f"_before_{c}") for c in values])
    filled = {c: F.coalesce(c, f"_before_{c}") for c in values}
    return rows.join(before, part).select(*[filled.get(c, F.col(c)).alias(c) for c in df.columns])
