"""The daily detectors in plain Python, for small inputs."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, localcontext

import fixtures as fx

DAYS = {row[0]: row[2:4] for row in fx.calendar_rows()}
WEEKS = dict(DAYS.values())


def rounded(value: Decimal) -> Decimal:
    return value.quantize(Decimal("0.0001"), ROUND_HALF_UP)


def mean_and_sd(values: list[int]) -> tuple[Decimal, Decimal]:
    with localcontext(prec=60):
        n, total = len(values), sum(values)
        return rounded(Decimal(total) / n), rounded(Decimal(n * sum(v * v for v in values) - total * total).sqrt() / n)


def daily_flags(rows: list[tuple], as_of: int, detector: str, any_name: bool = False) -> dict[tuple[str, str], tuple]:
    """(mean, sd, confidence, recent clicks, their drop) of each flagged series; rows are (date_key, mfr, part, clicks, ...)."""
    week, series = WEEKS[as_of], {}
    for date_key, mfr, part, clicks, *_ in rows:
        if date_key in DAYS and part and mfr is not None and (any_name or "../" not in mfr):
            series.setdefault((mfr, part), []).append((*DAYS[date_key], clicks))
    low = detector == "underperforming"
    divisor = 26 if low else 25
    found = {}
    for name, clicks in series.items():
        weeks, buckets = {}, {}
        for day, day_week, n in clicks:
            if week - 26 <= day_week <= week - (1 if low else 2):
                weeks.setdefault(day_week, []).append(n)
            if as_of - (28 if low else 7) <= day < as_of:
                buckets.setdefault((as_of - 1 - day) // 7, []).append(n)
        total = lambda groups: [sum(v for v in g if v is not None) for _, g in sorted(groups.items()) if any(v is not None for v in g)]
        base, recent = total(weeks), total(buckets)
        if base and recent:
            mean, sd = mean_and_sd(base)
            measure = rounded(Decimal(sum(recent)) / len(recent))
            if (measure < mean - sd) if low else (measure > mean + sd):
                found[name] = (mean, sd, 100 * len(weeks) // divisor, measure, recent[-1] - recent[0])
    return found
