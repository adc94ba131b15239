"""Window sums of every series as spans: stretches of periods over which they don't change.

A row of clicks enters a window at one period, moves through its buckets and leaves it at
another.  Running sums over these few changes give all windows at once.  So a row costs a
few additions, whatever the length of the windows or the number of periods.

``by_series`` shuffles the rows once, so that each series lies in one partition.  Its rows
are then gathered into one array, which the number of calendar days bounds, and the sums of
many series are formed together as NumPy arrays.  The changes never become rows of their
own, so nothing but the rollup is shuffled or sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from decimal import Decimal
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partpulse.functions.numeric import STAT
from partpulse.functions.predicates import SERIES
from partpulse.operators.periods import DAY, PeriodSet

if TYPE_CHECKING:
    from partpulse.operators.detectors import DetectorSpec

NEVER = 2**31 - 1
SLICE = 1000


def by_series(rows: DataFrame) -> DataFrame:
    """``rows`` with each series in one partition."""
    return rows.repartition(*SERIES)


def axis(periods: PeriodSet) -> tuple[int, int]:
    """The first and the last as-of ordinal; reversed if there are no periods."""
    if periods.empty:
        return (1, 0)
    return (periods.min_day, periods.max_day) if periods.grain == DAY else (periods.min_week, periods.max_week)


def baseline_spans(calendar: DataFrame, spec: DetectorSpec) -> DataFrame:
    """Per week (``week_ord``): the first as-of day whose baseline holds it (``opens``), and the first after those (``closes``)."""
    # One row per calendar week, so this window stays small.
    weeks = calendar.groupBy("week_ord").agg(F.min("date_ord").alias("first_day"))
    first_day_after = lambda n: F.coalesce(F.min("first_day").over(Window.orderBy("week_ord").rangeBetween(n, Window.unboundedFollowing)), F.lit(NEVER))
    return weeks.select("week_ord", first_day_after(spec.baseline_last).alias("opens"), first_day_after(spec.baseline_first + 1).alias("closes"))


def _running(changes: tuple[np.ndarray, np.ndarray], points: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The sums of the changes ``(place, values)`` from ``begins`` up to and including each of ``points``, one row per sum."""
    place, values = changes
    order = np.argsort(place)
    place, so_far = place[order], np.concatenate([np.zeros((len(values), 1), values.dtype), np.cumsum(values[:, order], axis=1)], axis=1)
    return so_far[:, np.searchsorted(place, points, "right")] - so_far[:, np.searchsorted(place, begins, "left")]


def _versions(series: np.ndarray, week: np.ndarray, visible: np.ndarray, known: np.ndarray, clicks: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """What each row changes in the baseline moments when it joins the rows of its week that were visible before it."""
    order = np.lexsort((visible, week, series))
    first = np.ones(len(order), bool)
    first[1:] = (np.diff(series[order]) != 0) | (np.diff(week[order]) != 0)
    group = np.cumsum(first) - 1

    def in_week(values: np.ndarray) -> np.ndarray:
        total = np.cumsum(values)
        return total - (total - values)[first][group]

    n, total = in_week(known[order].astype(np.int64)), in_week(clicks[order])
    before = total - clicks[order]
    return order, {
        "b_weeks": first.astype(np.int64),
        "b_n": (n > 0).astype(np.int64) - (n > known[order]),
        "b_total": clicks[order],
        "b_squares": total * total - before * before,
    }


def _mean(total: np.ndarray, n: np.ndarray) -> pa.Array:
    """``total / n`` rounded half away from zero to four places, exactly; NULL where ``n`` is 0."""
    some = np.maximum(n, 1)
    units = (np.abs(total) * 20_000 + some) // (2 * some)
    units = np.where(total < 0, -units, units)
    if units.dtype == object:
        return pa.array([Decimal(u).scaleb(-4) if k else None for u, k in zip(units, n > 0)], pa.decimal128(18, 4))
    # A decimal takes two words; the upper one repeats the sign.
    words = np.stack([units, units >> 63], axis=1)
    return pa.Array.from_buffers(pa.decimal128(18, 4), len(units), [pa.array(n > 0).buffers()[1], pa.py_buffer(words)])


def _deviation(n: np.ndarray, total: np.ndarray, squares: np.ndarray) -> pa.Array:
    """The population standard deviation; only its root is taken in double precision."""
    if squares.dtype != object and squares.max(initial=0) >= 2**57:
        squares = squares.astype(object)
    spread = n * squares - total * total
    return pa.array(np.sqrt(spread.astype(float)) / np.maximum(n, 1).astype(float), mask=n == 0)


def _statistics(sums: dict[str, np.ndarray], specs: Sequence[DetectorSpec]) -> dict[str, pa.Array]:
    """The statistics of the baseline and of each recent window."""
    n, total = sums["b_n"], sums["b_total"]
    found = {
        "b_n": pa.array(n, pa.int32()),
        "b_confidence": pa.array((sums["b_weeks"].astype(np.int64) * 100 / specs[0].divisor).astype(np.int32)),
        "b_mean": _mean(total, n),
        "b_root": _deviation(n, total, sums["b_squares"]),
    }
    for r, s in enumerate(specs):
        filled = sums[f"r{r}_filled"]
        whole = lambda c: pa.array(sums[f"r{r}_{c}"], pa.int64(), mask=filled == 0)
        found |= {f"r{r}_total": whole("sum")} if s.buckets == 1 else {f"r{r}_mean": _mean(sums[f"r{r}_sum"], filled), f"r{r}_drop": whole("drop")}
    return found


def _may_flag(sums: dict[str, np.ndarray], spec: DetectorSpec) -> np.ndarray:
    """Whether the recent measure may lie outside the band; the margin covers all rounding."""
    n, total, squares = (sums[c].astype(float) for c in ("b_n", "b_total", "b_squares"))
    mean, sd = total / n, np.sqrt(np.maximum(n * squares - total * total, 0)) / n
    recent = sums["r0_sum"].astype(float) / (sums["r0_filled"] if spec.buckets > 1 else 1)
    margin = 0.001 * (1 + spec.sigmas) + 1e-6 * (np.sqrt(squares / n) * (1 + spec.sigmas) + np.abs(recent))
    if spec.direction == "below":
        return mean - recent > spec.sigmas * sd - margin
    # Totals that don't fit in an int are kept, since they must fail the job.
    return (recent - mean > spec.sigmas * sd - margin) | (np.abs(recent) >= 2**31 - 1)


def _stays(days: pa.Array, specs: Sequence[DetectorSpec]) -> Iterator[tuple[tuple[str, ...], np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """What the rows add to which sums: (names, series, first as-of ordinal inside, first one after, visible from, values)."""
    series = np.repeat(np.arange(len(days)), days.value_lengths().to_numpy(zero_copy_only=False))
    *places, clicks = days.flatten().flatten()
    day, week, opens, closes, visible = (p.to_numpy(zero_copy_only=False).astype(np.int64) for p in places)
    known, clicks = clicks.is_valid().to_numpy(zero_copy_only=False), clicks.fill_null(0).to_numpy(zero_copy_only=False)
    if np.abs(clicks.astype(float)).sum() >= 2**31:
        # Squares may not fit in 64 bits, so these are summed as Python integers.
        clicks = clicks.astype(object)
    order, moments = _versions(series, week, visible, known, clicks)
    yield tuple(moments), series[order], opens[order], closes[order], visible[order], np.stack(list(moments.values()))
    values = np.stack([clicks, known.astype(np.int64)])
    for r, s in enumerate(specs):
        length = (s.recent_first - s.recent_last + 1) // s.buckets
        for i in range(s.buckets):
            end = day + s.recent_first - i * length + 1
            yield (f"sum{r}_{i}", f"filled{r}_{i}"), series, end - length, end, visible, values


def _on_time(stays: list, first: int, last: int) -> dict[tuple[str, ...], tuple[np.ndarray, np.ndarray]]:
    """The changes of all sums along the as-of ordinals of each series, as ``_running`` takes them."""
    width, changes = last - first + 2, {}
    for names, of, opens, closes, visible, values in stays:
        start = np.maximum(opens, np.maximum(visible, first))
        inside = (start < closes) & (start <= last)
        of, start, end, values = of[inside] * width - first, start[inside], np.minimum(closes[inside], last + 1), values[:, inside]
        changes[names] = np.concatenate([of + start, of + end]), np.concatenate([values, -values], axis=1)
    return changes


def _measures(sums: dict[str, np.ndarray], specs: Sequence[DetectorSpec]) -> dict[str, np.ndarray]:
    """``sums`` with the buckets of each window put together."""
    for r, s in enumerate(specs):
        buckets = [(sums.pop(f"sum{r}_{i}"), sums.pop(f"filled{r}_{i}") > 0) for i in range(s.buckets)]
        sums[f"r{r}_sum"], sums[f"r{r}_filled"] = sum(b for b, _ in buckets), sum(filled.astype(np.int64) for _, filled in buckets)
        oldest = newest = np.zeros_like(buckets[0][0])
        for (old, has_old), (new, has_new) in zip(reversed(buckets), buckets):
            oldest, newest = np.where(has_old, old, oldest), np.where(has_new, new, newest)
        sums[f"r{r}_drop"] = oldest - newest
    return sums


def _named(changes: dict, points: np.ndarray, begins: np.ndarray) -> dict[str, np.ndarray]:
    return {name: values for names, change in changes.items() for name, values in zip(names, _running(change, points, begins))}


def _near(sums: dict[str, np.ndarray], spec: DetectorSpec) -> np.ndarray:
    """Whether both windows have clicks and ``_may_flag`` holds."""
    near = (sums["b_n"] > 0) & (sums["r0_filled"] > 0)
    near[near] = _may_flag({name: values[near] for name, values in sums.items()}, spec)
    return near


def _by_series_sums(
    rows: DataFrame, calendar: DataFrame, periods: PeriodSet, specs: Sequence[DetectorSpec], visible_from: str | None, keys: tuple[str, str], found: Callable
) -> DataFrame:
    """Gather the rows of each series and let ``found`` sum them; ``keys`` name where the sums that it returns hold.

    ``found`` takes the gathered rows of many series and returns the sums, and where those of
    each series begin and end.
    """
    spec = specs[0]
    if periods.grain == DAY:
        rows = rows.join(F.broadcast(baseline_spans(calendar, spec)), "week_ord")
    else:
        rows = rows.withColumns({"opens": F.col("week_ord") + spec.baseline_last, "closes": F.col("week_ord") + spec.baseline_first + 1})
    ordinal = F.col("date_ord" if spec.recent_unit == DAY else "week_ord").alias("ordinal")
    seen = F.col(visible_from) if visible_from else F.lit(-NEVER)
    fields = [ordinal, F.col("week_ord").alias("week"), F.col("opens"), F.col("closes"), seen.alias("visible"), F.col("clicks")]
    measures = [c for r, s in enumerate(specs) for c in ([f"r{r}_total bigint"] if s.buckets == 1 else [f"r{r}_mean decimal(18,4)", f"r{r}_drop bigint"])]
    columns = [*[f"{key} int" for key in keys], "b_n int", "b_confidence int", "b_mean decimal(18,4)", "b_root double", *measures]

    @F.arrow_udf("array<struct<" + ",".join(c.replace(" ", ":") for c in columns) + ">>")
    def summed(days: pa.Array) -> pa.Array:
        sums, ends = found(days)
        arrays = {key: pa.array(sums[key], pa.int32()) for key in keys} | _statistics(sums, specs)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(list(arrays.values()), list(arrays)))

    gathered = rows.groupBy(*SERIES).agg(F.collect_list(F.struct(*fields)).alias("days"))
    inlined = gathered.select(*SERIES, F.inline(summed("days")))
    return inlined.withColumn("b_root", F.round("b_root", 4).cast(STAT)).withColumnRenamed("b_root", "b_sd")


def standing(
    rows: DataFrame, calendar: DataFrame, periods: PeriodSet, specs: Sequence[DetectorSpec], visible_from: str | None = None, flags_only: bool = False
) -> DataFrame:
    """The statistics of all windows from ``since`` to ``until``, where they hold, per series.

    ``rows`` are totals by day that ``by_series`` has dealt out; several may share a day.  With
    ``visible_from``, a row takes no part in periods before that column's.  Columns are the
    baseline's number of weeks with clicks ``b_n``, ``b_mean``, ``b_sd`` and ``b_confidence`` by
    the first of ``specs``, and for the window of each its measure: ``r0_total``, or ``r0_mean``
    and ``r0_drop``, then ``r1_...``; NULL if the window has no clicks.  Only spans with clicks in the baseline and the first window are returned; with
    ``flags_only``, those that can't be flagged may be missing as well.
    """
    first, last = axis(periods)
    width = last - first + 2

    def found(days: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
        changes = _on_time(_stays(days, specs), first, last)
        points = np.unique(np.concatenate([place for place, _ in changes.values()]))
        at = points % width
        sums = _measures(_named(changes, points, points - at), specs)
        # A series ends with a point after the last period, so each span ends before the next point.
        sums |= {"since": at + first, "until": np.append(at, 0)[1:] + first - 1}
        kept = (at <= last - first) & (_near(sums, specs[0]) if flags_only else (sums["b_n"] > 0) & (sums["r0_filled"] > 0))
        return {name: values[kept] for name, values in sums.items()}, np.searchsorted(points[kept], np.arange(len(days) + 1) * width)

    return _by_series_sums(rows, calendar, periods, specs, visible_from, ("since", "until"), found)


def _repeated(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers ``starts .. starts + counts - 1`` of all items, each with the place of its item."""
    item = np.repeat(np.arange(len(counts)), counts)
    return item, np.arange(len(item)) - (np.cumsum(counts) - counts)[item] + starts[item]


def delayed(rows: DataFrame, calendar: DataFrame, periods: PeriodSet, spec: DetectorSpec, visible_from: str) -> DataFrame:
    """The sums of the windows of each ``as_of`` day, on the rows visible ``delay`` days later.

    They hold until the next delay of the day and series.  Columns are those of ``standing``.
    Sums that can't be flagged are only returned where they follow some that may be.
    """
    first, last = axis(periods)
    width = last - first + 2

    def found(days: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
        stays = list(_stays(days, [spec]))
        changes = _on_time(stays, first, last)
        points = np.unique(np.concatenate([place for place, _ in changes.values()]))
        near = _near(_measures(_named(changes, points, points - points % width), [spec]), spec) & (points % width <= last - first)
        on_time = _repeated(points[near], (np.append(points, 0)[1:] - points)[near])[1]

        # A row that comes after the run of a day changes the sums of that day once more.
        late = {}
        for names, of, opens, closes, visible, values in stays:
            start = np.maximum(opens, first)
            row, day = _repeated(start, np.maximum(np.minimum(np.minimum(closes, visible), last + 1) - start, 0))
            late[names] = of[row] * width + day - first, visible[row] - day, values[:, row]
        depth = 1 + max(int(delay.max(initial=0)) for _, delay, _ in late.values())
        late = {names: (place * depth + delay, values) for names, (place, delay, values) in late.items()}

        points = np.unique(np.concatenate([on_time * depth, *[place for place, _ in late.values()]]))
        place, delay = points // depth, points % depth
        before, after = _named(changes, place, place - place % width), _named(late, points, points - delay)
        sums = _measures({name: before[name] + after[name] for name in before}, [spec])
        near = _near(sums, spec)
        kept = near.copy()
        kept[1:] |= near[:-1] & (place[1:] == place[:-1])
        sums |= {"as_of": place % width + first, "delay": delay}
        return {name: values[kept] for name, values in sums.items()}, np.searchsorted(place[kept], np.arange(len(days) + 1) * width)

    def in_slices(days: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
        # Late rows are repeated for each day that they change, so fewer series are summed together.
        parts = [found(days[i : i + SLICE]) for i in range(0, max(len(days), 1), SLICE)]
        before = np.cumsum([0, *[ends[-1] for _, ends in parts]])
        ends = np.concatenate([[0], *[part[1:] + n for (_, part), n in zip(parts, before)]])
        return {name: np.concatenate([sums[name] for sums, _ in parts]) for name in parts[0][0]}, ends

    return _by_series_sums(rows, calendar, periods, [spec], visible_from, ("as_of", "delay"), in_slices)


def each_period(spans: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """The rows of ``spans`` once for each of their periods in ``labels``."""
    days = spans.withColumn(key, F.explode(F.sequence("since", "until"))).drop("since", "until")
    return days.join(labels, key)


def within_periods(spans: DataFrame, periods: PeriodSet) -> DataFrame:
    """The parts of ``spans`` that lie within ``periods``, cut where these skip an ordinal."""
    # One row per period, so this window stays small.
    place = F.row_number().over(Window.orderBy(periods.key))
    runs = periods.frame.select(F.col(periods.key).alias("at"), (F.col(periods.key) - place).alias("run"))
    runs = F.broadcast(runs.groupBy("run").agg(F.min("at").alias("first"), F.max("at").alias("last")).drop("run"))
    cut = {"since": F.greatest("since", "first"), "until": F.least("until", "last")}
    return spans.join(runs, (F.col("since") <= F.col("last")) & (F.col("until") >= F.col("first"))).withColumns(cut).drop("first", "last")
