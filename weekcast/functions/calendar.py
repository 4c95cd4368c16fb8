"""Week arithmetic and calendar attributes.

A week ends on a Sunday.  ``epoch_week`` counts weeks from Sunday 1970-01-04,
so week 0 ends on that day and ``week_end = 1970-01-04 + 7 * epoch_week``.
All expressions are plain date arithmetic that stays inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_SUNDAY = dt.date(1970, 1, 4)
EPOCH_THURSDAY = dt.date(1970, 1, 1)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_week_of(day) -> Column:
    """Epoch week of the Sunday on or after ``day`` (bigint)."""
    days = F.datediff(_col(day), F.lit(EPOCH_SUNDAY))
    return F.floor((days + F.lit(6)) / F.lit(7)).cast("bigint")


def week_end_of_epoch(epoch) -> Column:
    """The Sunday that ends epoch week ``epoch``."""
    return F.date_add(F.lit(EPOCH_SUNDAY), (_col(epoch) * 7).cast("int"))


def week_end_of(day) -> Column:
    """The Sunday on or after ``day``."""
    return week_end_of_epoch(epoch_week_of(day))


def week_start_of_epoch(epoch) -> Column:
    """1970-01-01 + 7 * epoch (a Thursday): the month key used by month pivots."""
    return F.date_add(F.lit(EPOCH_THURSDAY), (_col(epoch) * 7).cast("int"))


def half_of_year(day) -> Column:
    return F.when(F.month(_col(day)) <= 6, F.lit(1)).otherwise(F.lit(2))


def calendar_columns(day) -> dict[str, Column]:
    """ISO week, month, quarter, half-year and calendar year of ``day``.

    The calendar year is paired with the ISO week, so 2023-01-01 has week 52
    and year 2023.
    """
    d = _col(day)
    return {
        "woy": F.weekofyear(d),
        "moy": F.month(d),
        "qoy": F.quarter(d),
        "soy": half_of_year(d),
        "year": F.year(d),
    }


def seasonal_phase(epoch) -> dict[str, Column]:
    """Position of the week within a 52-week year as sine and cosine."""
    angle = F.lit(2.0 * 3.141592653589793) * _col(epoch).cast("double") / F.lit(52.0)
    return {"epoch_week_sin": F.sin(angle), "epoch_week_cos": F.cos(angle)}


def thanksgiving(year) -> Column:
    """Fourth Thursday of November of ``year``."""
    first_thu = F.next_day(F.make_date(_col(year), F.lit(10), F.lit(31)), "THU")
    return F.date_add(first_thu, 21)


def holiday_flag(day) -> Column:
    """Retail holiday intensity 0..3 of a date.

    Rules, where a later rule overrides an earlier one: August and November
    are 2; then by month and day of month: 1 Jan 2, 4 Jul 1, 1 Sep 1, 31 Oct 2,
    4 and 5 Nov 3; every December date is 3.
    """
    d = _col(day)
    m, dom = F.month(d), F.dayofmonth(d)

    def on(month: int, day_of_month: int) -> Column:
        return (m == month) & (dom == day_of_month)

    return (
        F.when(m == 12, 3)
        .when(on(11, 4) | on(11, 5), 3)
        .when(on(10, 31), 2)
        .when(on(9, 1), 1)
        .when(on(7, 4), 1)
        .when(on(1, 1), 2)
        .when(m.isin(8, 11), 2)
        .otherwise(0)
        .cast("int")
    )


# Fixed-date holidays of the date-exact calendar, in override order: (name, month, day, impact).
# Memorial Day is listed with day -1 ("last"), which no calendar date equals.
EXACT_DATE_HOLIDAYS = [
    ("New Year", 1, 1, 2),
    ("Memorial Day", 5, -1, 1),
    ("Independence Day", 7, 4, 1),
    ("Labor Day", 9, 1, 1),
    ("Halloween", 10, 31, 2),
    ("Christmas", 12, 25, 3),
]
# Days after Thanksgiving of the dates that follow it, all with impact 3: Thanksgiving itself,
# Black Friday, Cyber Monday and the four peak shopping weeks.
THANKSGIVING_FAMILY_OFFSETS = [0, 1, 4, 7, 14, 21, 28]


def exact_date_holiday_flag(day) -> Column:
    """Holiday impact 0..3 of a date that equals a calendar date exactly.

    The fixed-date holidays come first and the Thanksgiving family of the
    date's year after them; a later entry overrides an earlier one on the
    same date.  Dates that are no holiday get 0.  On Sunday-ending weeks only
    the fixed dates that fall on a Sunday can match.
    """
    d = _col(day)
    flag = F.lit(0)
    for _, month, dom, impact in EXACT_DATE_HOLIDAYS:
        flag = F.when((F.month(d) == month) & (F.dayofmonth(d) == dom), F.lit(impact)).otherwise(flag)
    tg = thanksgiving(F.year(d))
    family = F.lit(False)
    for offset in THANKSGIVING_FAMILY_OFFSETS:
        family = family | (d == F.date_add(tg, offset))
    return F.when(family, F.lit(3)).otherwise(flag).cast("int")
