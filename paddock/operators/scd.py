"""Slowly changing dimensions as Spark plans.

``scd1``   latest state: per key, the whole row with the greatest (sequence, tie-break...).
``scd2``   history: per key, versions with half-open validity ``[__START_AT, __END_AT)``; the open
           version has a NULL ``__END_AT``.
``current`` the open versions of a history.
``as_of``  the versions that held on given dates.
``rejects`` rows kept out of a target because a key or the sequence is NULL.

Design for skew: both operators first reduce the input with an aggregate whose partial step runs
before the shuffle (``max`` over a struct whose leading fields are the ordering). A key that holds
a large share of the rows, such as a race polled every few minutes, is collapsed map-side. Struct
ordering compares field by field with NULL lowest, so the greatest struct is the winner of the
tie-break, NULLs included. ``scd2`` then orders each key's distinct sequence values with window
functions that share one shuffle by key, or, with ``chunk_by``, by (key, chunk of the sequence)
so that one key with many distinct sequence values is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "__START_AT"
END = "__END_AT"


def _not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _latest(df: DataFrame, group: Sequence[str], order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Per ``group``, the row with the greatest ``order`` fields; returns group + order + payload."""
    order_payload = [c for c in list(order) + list(payload) if c not in group]
    seen: list[str] = []
    for c in order_payload:
        if c not in seen:
            seen.append(c)
    fields = [F.col(c).alias(f"f{i}") for i, c in enumerate(seen)]
    best = df.groupBy(*group).agg(F.max(F.struct(*fields)).alias("__best"))
    return best.select(*group, *[F.col(f"__best.f{i}").alias(c) for i, c in enumerate(seen)])


def scd1(df: DataFrame, keys: Sequence[str], sequence_by: str, tiebreak: Sequence[str] = (),
         columns: Sequence[str] | None = None) -> DataFrame:
    """Latest row per key by (sequence, *tiebreak); rows with a NULL key or sequence are dropped.

    ``columns`` are the output columns (default: all input columns, in input order).
    """
    columns = list(columns or df.columns)
    kept = df.where(_not_null([*keys, sequence_by]))
    order = [sequence_by, *tiebreak]
    payload = [c for c in df.columns if c not in keys and c not in order]
    latest = _latest(kept, keys, order, payload)
    return latest.select(*columns)


def scd2(df: DataFrame, keys: Sequence[str], sequence_by: str, tiebreak: Sequence[str] = (),
         track: Sequence[str] | None = None, columns: Sequence[str] | None = None,
         chunk_by: Callable[[Column], Column] | None = None) -> DataFrame:
    """History of ``columns`` per key, sequenced by ``sequence_by``.

    1. Rows with a NULL key or sequence are dropped (see ``rejects``).
    2. Per (key, sequence) the row with the greatest ``tiebreak`` is kept.
    3. With ``track=None`` every kept row opens a version. Otherwise a kept row opens one when it
       is the key's first or a tracked column differs from the previous kept row's (NULL equals
       NULL); untracked columns come from the opening row.
    4. ``__START_AT`` is the opening sequence, ``__END_AT`` the next version's start.

    ``chunk_by`` maps the sequence to a coarser chunk (for example its day). The windows then
    partition by (key, chunk), so one key with a large share of the rows is spread over many
    tasks; per-chunk summaries carry the previous row and the next start across chunk
    boundaries. Without it, the windows partition by key, which suits keys whose number of
    distinct sequence values is bounded (such as race dates).
    """
    columns = list(columns or [c for c in df.columns if c not in keys and c != sequence_by])
    kept_rows = df.where(_not_null([*keys, sequence_by]))
    payload = [c for c in columns if c not in keys and c not in tiebreak]
    kept = _latest(kept_rows, [*keys, sequence_by], tiebreak, payload)
    if chunk_by is not None:
        versions = _chunked_versions(kept, list(keys), sequence_by, track, chunk_by)
    else:
        by_key = Window.partitionBy(*keys).orderBy(sequence_by)
        if track is not None:
            changed = F.lit(False)
            for c in track:
                changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(by_key))
            opens = F.lag(sequence_by).over(by_key).isNull() | changed
            kept = kept.withColumn("__opens", opens).where("__opens").drop("__opens")
        versions = kept.withColumn(END, F.lead(sequence_by).over(by_key))
    versions = versions.withColumnRenamed(sequence_by, START)
    return versions.select(*keys, *[c for c in columns if c not in keys], START, END)


_CHUNK = "__chunk"


def _chunked_versions(kept: DataFrame, keys: list[str], seq: str, track: Sequence[str] | None,
                      chunk_by: Callable[[Column], Column]) -> DataFrame:
    kept = kept.withColumn(_CHUNK, chunk_by(F.col(seq)))
    in_chunk = Window.partitionBy(*keys, _CHUNK).orderBy(seq)
    across = Window.partitionBy(*keys).orderBy(_CHUNK)
    if track is not None:
        last = kept.groupBy(*keys, _CHUNK).agg(F.max(F.struct(F.col(seq), *[F.col(c) for c in track])).alias("__last"))
        before = last.select(*keys, _CHUNK, F.lag("__last").over(across).alias("__before"))
        rows = kept.withColumn("__pos", F.row_number().over(in_chunk))
        for c in track:
            rows = rows.withColumn(f"__lag_{c}", F.lag(c).over(in_chunk))
        rows = rows.join(before, [*keys, _CHUNK])
        first_in_chunk = F.col("__pos") == 1
        has_prev = ~first_in_chunk | F.col("__before").isNotNull()
        changed = F.lit(False)
        for c in track:
            prev = F.when(first_in_chunk, F.col("__before").getField(c)).otherwise(F.col(f"__lag_{c}"))
            changed = changed | ~F.col(c).eqNullSafe(prev)
        kept = rows.where(~has_prev | changed).drop("__pos", "__before", *[f"__lag_{c}" for c in track])
    firsts = kept.groupBy(*keys, _CHUNK).agg(F.min(seq).alias("__first"))
    following = firsts.select(*keys, _CHUNK, F.lead("__first").over(across).alias("__following"))
    versions = kept.withColumn("__next", F.lead(seq).over(in_chunk)).join(following, [*keys, _CHUNK])
    return versions.withColumn(END, F.coalesce("__next", "__following")).drop("__next", "__following", _CHUNK)


def current(history: DataFrame) -> DataFrame:
    """The open version of every key."""
    return history.where(F.col(END).isNull())


def as_of(history: DataFrame, key: str, asked: DataFrame, date: str, columns: dict[str, str]) -> DataFrame:
    """The version of each ``key`` that held on each date, for the (key, date) pairs in ``asked``.

    Returns key, date and ``columns`` (output name to history column). Pairs with a NULL and pairs that no
    version covers are left out. Versions and distinct pairs are merged in date order, each pair taking
    the version that started last, so the work grows with their sum. A hot key sends one row per date.
    """
    version = F.struct(F.col(END).alias("end"), *(F.col(source).alias(name) for name, source in columns.items()))
    started = history.select(key, F.col(START).alias(date), F.lit(False).alias("__asked"), version.alias("__version"))
    pairs = asked.where(_not_null([key, date])).select(key, date).distinct().withColumn("__asked", F.lit(True))
    in_order = Window.partitionBy(key).orderBy(date, "__asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = started.unionByName(pairs, allowMissingColumns=True).withColumn(
        "__version", F.last("__version", ignorenulls=True).over(in_order)
    )
    held = F.col("__version").isNotNull() & (F.col("__version.end").isNull() | (F.col(date) < F.col("__version.end")))
    return merged.where(F.col("__asked") & held).select(key, date, *(F.col(f"__version.{name}").alias(name) for name in columns))


def rejects(df: DataFrame, keys: Sequence[str], sequence_by: str | None) -> DataFrame:
    """Rows kept out of a target: reason 'null_key', else 'null_sequence'."""
    reason = F.when(~_not_null(keys), F.lit("null_key"))
    if sequence_by is not None:
        reason = reason.when(F.col(sequence_by).isNull(), F.lit("null_sequence"))
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull())
