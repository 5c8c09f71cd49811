"""Aggregates over each row's trailing days, for any aggregate and any key.

A window of whole days ends and begins at the same time of day. It is therefore the
first part of its last day, the days in between, and the last part of the day on
which it begins. Running aggregates within a day give both parts, and a small table
per (key, day) gives the middle, so minima and maxima work like sums and the work grows
with the rows, not with rows times window length. A very active key is spread over its days.

Distinct counts follow each value instead: it enters the window when it
occurs after a pause longer than the window, and leaves when no occurrence follows in
time. The entries minus the exits so far are the distinct values now.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000  # microseconds
FUNCTIONS = {"sum": F.sum, "min": F.min, "max": F.max}


def day_number(micros: Column) -> Column:
    """Days since the epoch, in UTC."""
    return F.rint((micros - F.pmod(micros, F.lit(DAY))) / DAY).cast("long")


def _add(a: Column, b: Column) -> Column:
    """The sum of two values, either of which may be missing."""
    return F.coalesce(a + b, a, b)


def _merged(function: str, parts: list[Column]) -> Column:
    return reduce(_add, parts) if function == "sum" else (F.least if function == "min" else F.greatest)(*parts)


def exact_stddev(n: Column, total: Column, squares: Column) -> Column:
    """Sample standard deviation from exact decimal sums; NULL for fewer than two values."""
    exact = F.try_subtract(F.try_multiply(n.cast("decimal(20,0)"), squares), F.try_multiply(total, total)).cast("double")
    rounded = n * squares.cast("double") - total.cast("double") * total.cast("double")  # for sums beyond 38 digits
    return F.when(n > 1, F.sqrt(F.greatest(F.coalesce(exact, rounded), F.lit(0.0)) / n / (n - 1)))


class _Parts:
    """What is needed of each day for a set of aggregates, and how the results follow from it."""

    def __init__(self, aggregates: dict[str, tuple[str, str | Column]]):
        self.values: dict[str, tuple[str, Column]] = {}
        self.distinct: dict[str, Column] = {}
        self.results = {name: self._result(function, F.col(c) if isinstance(c, str) else c)
                        for name, (function, c) in aggregates.items()}

    def _part(self, function: str, value: Column) -> Column:
        name = f"_v{len(self.values)}"
        self.values[name] = function, value
        return F.col(name)

    def _result(self, function: str, value: Column) -> Column:
        if function in FUNCTIONS:
            return self._part(function, value)
        if function == "count_distinct":
            self.distinct[name := f"_d{len(self.distinct)}"] = value
            return F.coalesce(name, F.lit(0)).cast("long")
        count = F.coalesce(self._part("sum", F.when(value.isNotNull(), 1)), F.lit(0)).cast("long")
        if function == "count":
            return count
        if function == "avg":
            return F.try_divide(self._part("sum", value), count)
        if function == "stddev":
            value = value.cast("decimal(18,4)")
            return exact_stddev(count, self._part("sum", value), self._part("sum", value * value))
        raise ValueError(f"unknown aggregate {function!r}")


def value_steps(df: DataFrame, key: str, at: Column, value: Column, length: int, name: str) -> DataFrame:
    """When each value enters (1) and leaves (-1) a trailing window: ``key``, ``_at`` and ``name``.

    Only a value's first and last occurrence of a day matter, as windows are a day or longer.
    """
    days = (df.select(F.col(key), value.alias("_value"), at.alias("_at")).where("_value IS NOT NULL")
            .groupBy(key, "_value", day_number(F.col("_at")).alias("_day"))
            .agg(F.min("_at").alias("first"), F.max("_at").alias("last")))
    order = Window.partitionBy(key, "_value").orderBy("_day")
    days = days.select("*", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    enters = F.when(F.expr(f"before IS NULL OR first - before > {length}"), F.struct(F.col("first").alias("_at"), F.lit(1).alias(name)))
    leaves = F.when(F.expr(f"after IS NULL OR after - last > {length}"), F.struct((F.col("last") + length + 1).alias("_at"), F.lit(-1).alias(name)))
    return days.select(key, F.explode(F.array_compact(F.array(enters, leaves))).alias("_step")).select(key, "_step.*")


def rolling_window(df: DataFrame, partition_by: str, days: int, aggregates: dict[str, tuple[str, str | Column]],
                   order_by: str = "event_at") -> DataFrame:
    """``df`` plus one column per entry of ``aggregates`` over the trailing ``days`` of the row's own key.

    An entry is ``name: (function, column)``, the function being sum, count, min, max,
    avg, stddev or count_distinct. Both ends of the window and rows at the same time are
    included. NULL values are skipped, as in any aggregate. Rows without a key or time
    are left out. Other columns stay; one with the name of an entry is replaced.
    """
    if days < 1:
        raise ValueError("a window has one day at least")
    parts = _Parts(aggregates)
    df = df.where(F.col(partition_by).isNotNull() & F.col(order_by).isNotNull())
    at, length = F.unix_micros(order_by), days * DAY
    kept = [c for c in df.columns if c not in aggregates]
    rows = df.select(F.col(partition_by).alias("_key"), at.alias("_at"), F.struct(*kept).alias("_row"),
                     *[v.alias(n) for n, (_, v) in parts.values.items()])
    # Each row counts on its own day and, until its time of day, ``days`` later.
    role = F.explode(F.array(F.lit(False), F.lit(True)))
    moves = rows.select("*", role.alias("_old")).withColumns({
        "_row": F.when(~F.col("_old"), F.col("_row")), "_at": F.col("_at") + F.col("_old").cast("int") * length})
    table = rows.groupBy("_key", day_number(F.col("_at")).alias("_day")).agg(
        *[FUNCTIONS[f](n).alias(n) for n, (f, _) in parts.values.items()], F.lit(None).alias("_none"))
    for name, value in parts.distinct.items():
        steps = value_steps(df.withColumn("_key", F.col(partition_by)), "_key", at, value, length, name)
        moves = moves.unionByName(steps, allowMissingColumns=True)
        table = table.unionByName(steps.groupBy("_key", day_number(F.col("_at")).alias("_day")).agg(F.sum(name).alias(name)), allowMissingColumns=True)
    if parts.distinct:
        table = table.groupBy("_key", "_day").agg(*[FUNCTIONS[f](n).alias(n) for n, (f, _) in parts.values.items()],
                                                  *[F.sum(n).alias(n) for n in parts.distinct])

    by_day = Window.partitionBy("_key").orderBy("_day")
    between = {n: FUNCTIONS[f](n).over(by_day.rangeBetween(1 - days, -1)) if days > 1 else F.lit(None)
               for n, (f, _) in parts.values.items()}
    between |= {n: F.sum(n).over(by_day.rangeBetween(Window.unboundedPreceding, -1)) for n in parts.distinct}
    table = table.select("_key", "_day", *[c.alias(f"{n}_between") for n, c in between.items()])

    in_day = Window.partitionBy("_key", "_day")
    until = in_day.orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    since = in_day.orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, 0)
    ends = {f"{n}_last": FUNCTIONS[f](F.when(~F.col("_old"), F.col(n))).over(until) for n, (f, _) in parts.values.items()}
    ends |= {f"{n}_last": F.sum(n).over(until) for n in parts.distinct}
    ends |= {f"{n}_first": FUNCTIONS[f](F.when(F.col("_old"), F.col(n))).over(since) for n, (f, _) in parts.values.items()}
    whole = (moves.withColumn("_day", day_number(F.col("_at"))).select("*", *[c.alias(n) for n, c in ends.items()])
             .where("NOT _old").join(table, ["_key", "_day"]))
    merged = {n: _merged(f, [F.col(f"{n}_{part}") for part in ("first", "between", "last")]) for n, (f, _) in parts.values.items()}
    merged |= {n: _add(F.col(f"{n}_between"), F.col(f"{n}_last")) for n in parts.distinct}
    return (whole.select("_row", *[c.alias(n) for n, c in merged.items()])
            .select("_row.*", *[c.alias(name) for name, c in parts.results.items()]))
