"""Sessionization of event logs.

A session of a key (for example ``(category, user_id)``) is a run of its
events ordered by time in whole seconds, then by a tie-breaker. A new session
starts at the key's first event, wherever the gap to the previous event is at
least ``gap_seconds``, and wherever an optional row rule holds between an
event and the one before it. Events of a key that fall in the same second
always share a session: a break on any of them starts the session at that
second. A NULL rule result is no break.

How it scales
-------------
No window spans the whole history of a key, so a hot key (a crawler holding a
tenth of all rows) is spread over many tasks:

1. Rows are brought together by key and day, in partitions whose number grows
   with the rows. Windows over one day of a key split it at breaks into parts,
   as if a session started with the day.
2. A table with one row per key and day tells whether the first part of a day
   goes on with a session of an earlier day, how many sessions came before,
   and where sessions that cross midnight start and end.
3. That table is joined back on key and day, for which no row moves again.

If only seconds matter, what they need of their rows is added up in the order
that the rows already have, and one row per key and second goes on.

Results are lazy, but for a count of the given rows, and use only built-in
expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionkit.functions.time import epoch_seconds, ntz_from_seconds
from sessionkit.operators.ordering import (
    DAY,
    SERIES,
    in_days,
    partitions_for,
    previous_in_order,
    shared_columns,
)

# A row rule gets two accessors, ``prev(name)`` and ``cur(name)``, each giving
# the named column of the previous or the current event, and returns a boolean
# Column. NULL means no break.
RowRule = Callable[[Callable[[str], Column], Callable[[str], Column]], Column]

SECOND = "_t"  # whole epoch seconds of the event
COUNT = "_n"  # rows collapsed into one
_PLACE = "_place"  # a number for the day of a key


@dataclass(frozen=True)
class Sessionizer:
    """A sessionizing rule: a gap threshold plus an optional row rule.

    ``rule_cols`` names the columns the row rule reads; they are carried
    through the tables of seconds and days.
    """

    gap_seconds: int = 300
    row_rule: RowRule | None = None
    rule_cols: tuple[str, ...] = ()
    # Optional step over the events that adds ``derived_cols`` for the row rule
    # to read.
    prepare: Callable[[DataFrame, str], DataFrame] | None = None
    derived_cols: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.gap_seconds is not None and self.gap_seconds <= 0:
            raise ValueError("gap_seconds must be positive")
        if self.row_rule is None and self.rule_cols:
            raise ValueError("rule_cols given without a row_rule")


def gap_rule(gap_seconds: int = 300) -> Sessionizer:
    """Break at inactivity gaps of ``gap_seconds`` or more."""
    return Sessionizer(gap_seconds=gap_seconds)


def change_rule(column: str, gap_seconds: int = 300) -> Sessionizer:
    """Break at a gap or where ``column`` differs from the previous event's.

    NULL on either side compares as no change.
    """
    return Sessionizer(
        gap_seconds=gap_seconds,
        row_rule=lambda prev, cur: cur(column) != prev(column),
        rule_cols=(column,),
    )


def previous_value_rule(
    column: str, value: object, gap_seconds: int = 300
) -> Sessionizer:
    """Break at a gap or right after an event whose ``column`` equals ``value``."""
    return Sessionizer(
        gap_seconds=gap_seconds,
        row_rule=lambda prev, cur: prev(column) == F.lit(value),
        rule_cols=(column,),
    )


def table_change_rule(column: str, gap_seconds: int = 300) -> Sessionizer:
    """Break at a gap within the key or where ``column`` differs from that of
    the event just before in the whole table, whatever its key.

    The table-wide previous value comes from :func:`previous_in_order`, which
    never moves the whole table into one partition.
    """
    prev_name = "_table_prev_" + column

    def prepare(events: DataFrame, tiebreak: str) -> DataFrame:
        events = previous_in_order(events, SECOND, tiebreak, [column], prefix="_table_prev_")
        # A flag is less to move than the previous value.
        return events.withColumn("_table_changed", F.col(column) != F.col(prev_name)).drop(prev_name)

    return Sessionizer(
        gap_seconds=gap_seconds,
        row_rule=lambda prev, cur: cur("_table_changed"),
        rule_cols=(column,),
        prepare=prepare,
        derived_cols=("_table_changed",),
    )


def with_seconds(df: DataFrame, ts: str) -> DataFrame:
    """Drop rows without a time and add whole epoch seconds as ``_t``."""
    return df.where(F.col(ts).isNotNull()).withColumn(SECOND, epoch_seconds(ts))


def _carry_aggs(flags: Sequence[str], sets: dict[str, str]) -> dict[str, Column]:
    """Aggregates of a second's rows carried into the second table."""
    out = {name: F.max(F.coalesce(name, F.lit(False))) for name in flags}
    # Values are wrapped in a struct so that NULL is kept as a value of its own.
    return out | {name: F.collect_set(F.struct(F.col(c).alias("v"))) for name, c in sets.items()}


def _mark_breaks(table: DataFrame, lag: Column, rule: Sessionizer, condition: str | None) -> DataFrame:
    """Add ``_brk``: whether the rule, or else the SQL condition, breaks between
    a row and the one before it, whose rule columns are in ``_before``."""
    if condition is not None:
        holds = F.coalesce(F.expr(condition), F.lit(False))
        return table.withColumn("lag_seconds", lag).withColumn("_brk", holds).drop("lag_seconds")
    brk = F.lit(False)
    if rule.gap_seconds is not None:
        brk = F.coalesce(lag >= rule.gap_seconds, F.lit(False))
    if rule.row_rule is not None:
        changed = rule.row_rule(lambda c: F.col("_before").getField(c), F.col)
        brk = brk | F.coalesce(changed, F.lit(False))
    return table.withColumn("_brk", brk)


def _with_sessions(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rule: Sessionizer,
    condition: str | None = None,
    partitions: int | None = None,
    per_second: dict[str, Column] | None = None,
) -> DataFrame:
    """Add ``_prev_t`` (second of the key's previous row), ``session_no``,
    ``_start`` and ``_end`` to every row.

    Rows of a key are ordered by ``_t``, then ``order``. With ``per_second``, only
    the first row of each second is kept, with these aggregates of the second's
    rows, which take the place of columns of the same name.
    """
    columns = list(dict.fromkeys([*rows.columns, *(per_second or {})]))
    # What a break at the first row of a day can depend on.
    read = columns if condition is not None else [*rule.rule_cols, *rule.derived_cols]
    has_rule = condition is None and rule.row_rule is not None
    rows = in_days(rows, keys, SECOND, keep=read, partitions=partitions)
    if not partitions:
        rows = rows.repartition(SERIES, DAY)
    # Rows are sorted by a number first, as most comparisons then end there. It is
    # taken after the shuffle, so it never moves.
    rows = rows.withColumn(_PLACE, F.xxhash64(SERIES, DAY))
    day = [_PLACE, SERIES, DAY]
    in_day = Window.partitionBy(*day).orderBy(SECOND, *order)
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    added = {"_prev_t": F.lag(SECOND).over(in_day), "_closes": F.lead(SECOND).over(in_day).isNull()}
    # Plain columns, as a struct would be built, and moved, for this use of the rows alone.
    added |= {f"_first_{c}": F.first(c).over(so_far) for c in read}
    if has_rule:
        added["_before"] = F.lag(F.struct(*read)).over(in_day)
    rows = shared_columns(rows.withColumns(added), rows.columns)
    rows = _mark_breaks(rows, F.col(SECOND) - F.col("_prev_t"), rule, condition)

    # A break on any row of a second starts a part at that second. What lies
    # before a day's first row is looked at below.
    opens_day = F.col("_prev_t").isNull()
    of_second = Window.partitionBy(*day, SECOND)
    brk = ~opens_day & F.col("_brk")
    if has_rule or condition is not None:
        # A gap alone breaks on the first row of a second only.
        brk = F.max(brk).over(of_second)
    carried = {name: agg.over(of_second) for name, agg in (per_second or {}).items()}
    rows = rows.withColumns({"_brk": brk, **carried})
    inside = F.col("_brk") & (F.col("_prev_t") < F.col(SECOND))
    starts = opens_day | F.coalesce(inside, F.lit(False))
    # Parts start on the first row of a second, so one order serves all that follows.
    rows = rows.withColumns({"_starts": starts, "_ended": F.when(inside, F.col("_prev_t"))})
    in_order = ", ".join(f"`{c}`" for c in (SECOND, *order))
    part_end = f"lead(_ended) IGNORE NULLS OVER (PARTITION BY {', '.join(day)} ORDER BY {in_order})"
    rows = rows.withColumns(
        {
            "_part": F.sum(F.col("_starts").cast("long")).over(so_far),
            "_part_start": F.max(F.when(F.col("_starts"), F.col(SECOND))).over(so_far),
            "_opening": F.min(SECOND).over(so_far),
            "_opening_brk": F.first("_brk").over(so_far),
            "_first_end": F.min("_ended").over(so_far),
            # A part ends where the next one says so.
            "_part_end": F.expr(part_end),
        }
    )
    days = rows.where("_closes").select(
        SERIES,
        DAY,
        F.col("_part").alias("_parts"),
        F.col("_part_start").alias("_last_start"),
        F.col(SECOND).alias("_closing"),
        "_opening",
        "_opening_brk",
        "_first_end",
        *([F.struct(*[F.col(f"_first_{c}").alias(c) for c in read]).alias("_first")] if read else []),
        *([F.struct(*read).alias("_last")] if has_rule else []),
    )
    if partitions:
        days = days.repartition(partitions, SERIES)
    bounds = _day_bounds(days, rule, condition, bool(read), has_rule)

    if per_second is not None:
        rows = rows.where(F.col("_prev_t").isNull() | (F.col("_prev_t") < F.col(SECOND)))
    # A partition's days are fewer than its rows, so they are looked up unsorted.
    out = rows.join(bounds.hint("shuffle_hash"), [SERIES, DAY])
    first, last = F.col("_part") == 1, F.col("_part") == F.col("_parts")
    return out.select(
        *[F.col(c) if c in rows.columns else F.col(SERIES).getField(c).alias(c) for c in columns],
        SERIES,
        DAY,
        F.coalesce("_prev_t", "_day_before").alias("_prev_t"),
        (F.col("_sessions_before") + F.col("_part")).alias("session_no"),
        F.when(first, F.col("_first_start")).otherwise(F.col("_part_start")).alias("_start"),
        F.when(last, F.col("_last_end")).otherwise(F.col("_part_end")).alias("_end"),
    )


def _day_bounds(
    days: DataFrame, rule: Sessionizer, condition: str | None, has_first: bool, has_rule: bool
) -> DataFrame:
    """What the parts of each day need to know of the key's other days: sessions
    before its first part, and where its first part's session starts and its
    last part's session ends."""
    by_day = Window.partitionBy(SERIES).orderBy(DAY)
    days = days.withColumn("_day_before", F.lag("_closing").over(by_day))
    if has_rule:
        days = days.withColumn("_before", F.lag("_last").over(by_day)).drop("_last")
    if has_first:
        days = days.select("*", "_first.*").drop("_first")
    days = _mark_breaks(days, F.col("_opening") - F.col("_day_before"), rule, condition)
    opens = F.col("_day_before").isNull() | F.col("_opening_brk") | F.col("_brk")
    days = days.withColumn("_opens", opens)
    opens, several = F.col("_opens"), F.col("_parts") > 1
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(SERIES).orderBy(F.desc(DAY)).rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("_parts") - 1 + opens.cast("long")
    running_start = F.max(F.when(several, F.col("_last_start")).when(opens, F.col("_opening"))).over(before)
    next_end = F.min(F.when(opens, F.col("_day_before")).when(several, F.col("_first_end"))).over(after)
    return days.select(
        SERIES,
        DAY,
        "_parts",
        "_day_before",
        (F.coalesce(F.sum(new).over(before), F.lit(0)) + opens.cast("long") - 1).alias("_sessions_before"),
        F.when(opens, F.col("_opening")).otherwise(running_start).alias("_first_start"),
        F.coalesce(next_end, F.max("_closing").over(Window.partitionBy(SERIES))).alias("_last_end"),
    )


def second_sessions(
    rows: DataFrame,
    keys: Sequence[str],
    tiebreak: str = "event_id",
    rule: Sessionizer | None = None,
    flags: dict[str, Column] | None = None,
    sets: dict[str, str] | None = None,
    last: dict[str, str] | None = None,
) -> DataFrame:
    """Session of every (key, second) in which the key has events.

    ``rows`` must already carry ``_t`` (see :func:`with_seconds`). Returns the
    key columns, ``_t``, ``_n`` (rows in that second), ``_prev_t`` (the key's
    previous active second), ``session_no`` (from 1 per key), ``_start`` and
    ``_end`` (epoch seconds of the session's first and last second).

    ``flags`` maps names to boolean row expressions, OR-ed per second;
    ``sets`` maps names to columns whose distinct values per second are kept
    as ``array<struct<v>>`` (NULL included); ``last`` maps names to columns
    whose last value per second, by ``tiebreak``, is kept (NULLs don't count).
    """
    rule = rule or gap_rule()
    keys = list(keys)
    flags = dict(flags or {})
    sets = dict(sets or {})
    last = dict(last or {})
    order = [] if rule.row_rule is None else [tiebreak]
    read = [*order, *rule.rule_cols, *sets.values(), *([tiebreak, *last.values()] if last else [])]
    cols = dict.fromkeys([*keys, SECOND, *read])
    partitions = partitions_for(rows)
    rows = rows.select(*cols, *[expr.alias(name) for name, expr in flags.items()])
    per_second = {COUNT: F.count(F.lit(1)), **_carry_aggs(list(flags), sets)}
    per_second |= {name: F.max(F.when(F.col(c).isNotNull(), F.struct(tiebreak, c))) for name, c in last.items()}
    out = _with_sessions(
        _prepared(rows, tiebreak, rule), keys, order, rule, partitions=partitions, per_second=per_second
    )
    return out.select(
        *keys,
        SECOND,
        COUNT,
        "_prev_t",
        "session_no",
        "_start",
        "_end",
        *flags,
        *sets,
        *[F.col(name).getField(c).alias(name) for name, c in last.items()],
    )


def _prepared(rows: DataFrame, tiebreak: str, rule: Sessionizer) -> DataFrame:
    return rows if rule.prepare is None else rule.prepare(rows, tiebreak)


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    ts: str = "event_time",
    tiebreak: str = "event_id",
    rule: Sessionizer | None = None,
) -> DataFrame:
    """Add ``session_no``, ``session_start`` and ``session_end`` to every event.

    Rows with a NULL ``ts`` are dropped; every other row is kept, exact copies
    included. ``ts`` is replaced by its value truncated to whole seconds, and
    the session bounds are ``timestamp_ntz`` of whole seconds. Key columns may
    be NULL; NULL is a key of its own.
    """
    rule = rule or gap_rule()
    rows = with_seconds(df, ts)
    if ts not in (*keys, tiebreak, *rule.rule_cols):
        rows = rows.drop(ts)
    partitions = partitions_for(df)
    rows = _prepared(rows, tiebreak, rule)
    return _with_bounds(_with_sessions(rows, list(keys), [tiebreak], rule, partitions=partitions), ts, df.columns)


def _with_bounds(rows: DataFrame, ts: str, columns: Sequence[str]) -> DataFrame:
    """``columns`` of every row with its session, times in whole seconds."""
    return rows.select(
        *[ntz_from_seconds(SECOND).alias(c) if c == ts else F.col(c) for c in columns],
        "session_no",
        ntz_from_seconds("_start").alias("session_start"),
        ntz_from_seconds("_end").alias("session_end"),
    )


def sessionize_where(
    df: DataFrame,
    keys: Sequence[str],
    condition: str,
    ts: str = "event_time",
    tiebreak: str = "event_id",
) -> DataFrame:
    """Sessions that start wherever an SQL condition holds.

    ``condition`` may use every column of ``df`` and ``lag_seconds``, the whole
    seconds since the key's previous event by (second, ``tiebreak``); a column
    of that name in ``df`` is hidden from it. A key's first event always starts
    a session, and a NULL result is no break. The result is that of
    :func:`sessionize`.
    """
    # The condition's ``lag_seconds`` must not replace a column of the events.
    own = {"lag_seconds": "_own_lag_seconds"} if "lag_seconds" in df.columns else {}
    rows = with_seconds(df, ts).withColumnsRenamed(own)
    rows = _with_sessions(rows, list(keys), [tiebreak], gap_rule(), condition, partitions_for(df))
    return _with_bounds(rows.withColumnsRenamed({v: k for k, v in own.items()}), ts, df.columns)


def session_summary(
    df: DataFrame,
    keys: Sequence[str],
    ts: str = "event_time",
    tiebreak: str = "event_id",
    rule: Sessionizer | None = None,
    flags: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per session: key, ``session_no``, ``_start``, ``_end`` (epoch
    seconds), ``duration`` (seconds), ``events`` (rows, copies counted) and
    each flag OR-ed over the session.

    Works on a table of the key's active seconds; sessions are combined in part
    before they move.
    """
    keys = list(keys)
    flags = dict(flags or {})
    secs = second_sessions(with_seconds(df, ts), keys, tiebreak, rule, flags=flags)
    return summarize_seconds(secs, keys, list(flags))


def summarize_seconds(
    secs: DataFrame, keys: Sequence[str], flags: Sequence[str] = ()
) -> DataFrame:
    """Aggregate a second-level session table to one row per session."""
    return secs.groupBy(*keys, "session_no").agg(
        F.min(SECOND).alias("_start"),
        F.max(SECOND).alias("_end"),
        F.sum(COUNT).alias("events"),
        *[F.max(f).alias(f) for f in flags],
    ).withColumn("duration", F.col("_end") - F.col("_start"))


def summarize_events(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per session from saved sessionized events (see :func:`sessionize`).

    The columns are those of :func:`session_summary`, so every session metric
    can be computed from a stored table without sessionizing again.
    """
    return events.groupBy(*keys, "session_no").agg(
        F.min(epoch_seconds("session_start")).alias("_start"),
        F.max(epoch_seconds("session_end")).alias("_end"),
        F.count(F.lit(1)).alias("events"),
    ).withColumn("duration", F.col("_end") - F.col("_start"))


def normalize_time(df: DataFrame, ts: str, source_tz: str | None = None) -> DataFrame:
    """Replace ``ts`` by its value in whole seconds; with ``source_tz``, first
    read it as wall-clock time in that zone and shift it to UTC."""
    col = F.col(ts)
    if source_tz is not None:
        col = F.convert_timezone(F.lit(source_tz), F.lit("UTC"), col)
    return df.withColumn(ts, ntz_from_seconds(epoch_seconds(col)))


def sessionize_by_gap(
    df: DataFrame,
    keys: Sequence[str],
    ts: str = "event_time",
    gap_seconds: int = 300,
    tiebreak: str = "event_id",
) -> DataFrame:
    """Sessions broken at inactivity gaps of ``gap_seconds`` or more."""
    return sessionize(df, keys, ts, tiebreak, gap_rule(gap_seconds))


def sessionize_by_change(
    df: DataFrame,
    keys: Sequence[str],
    ts: str = "event_time",
    column: str = "product",
    tiebreak: str = "event_id",
    gap_seconds: int = 300,
    scope: str = "key",
) -> DataFrame:
    """Sessions broken at a gap or where ``column`` changes.

    ``scope="key"`` compares with the previous event of the same key;
    ``scope="global"`` with the event just before in the whole table.
    """
    if scope == "key":
        rule = change_rule(column, gap_seconds)
    elif scope == "global":
        rule = table_change_rule(column, gap_seconds)
    else:
        raise ValueError("scope must be 'key' or 'global'")
    return sessionize(df, keys, ts, tiebreak, rule)
