"""Calendar dimension: consecutive days with 29 date attributes.

All attributes are built-in Spark expressions over one generated date column,
so generating any number of days is a narrow ``range -> select`` with no
shuffle and no Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.schemas import CALENDAR_SCHEMA

# Russian day names, Monday first, capitalised nominative.
DAY_NAMES_RU = ["Понедельник", "Вторник", "Среда", "Четверг", "Пятница", "Суббота", "Воскресенье"]
# Russian month names, January first, capitalised nominative.
MONTH_NAMES_RU = ["Январь", "Февраль", "Март", "Апрель", "Май", "Июнь",
                  "Июль", "Август", "Сентябрь", "Октябрь", "Ноябрь", "Декабрь"]
# Russian month names in the genitive, as in a date, January first.
MONTHS_OF_RU = ["января", "февраля", "марта", "апреля", "мая", "июня",
                "июля", "августа", "сентября", "октября", "ноября", "декабря"]
# English month names, January first, and day names, Monday first.
MONTH_NAMES_EN = ["January", "February", "March", "April", "May", "June",
                  "July", "August", "September", "October", "November", "December"]
DAY_NAMES_EN = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
# Quarter labels, first quarter first.
QUARTER_NAMES = ["First", "Second", "Third", "Fourth"]

CALENDAR_START = dt.date(2007, 1, 1)
CALENDAR_DAYS = 5843


def _names(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def day_suffix(dom: Column) -> Column:
    """Day of month with its English ordinal suffix: 1st, 2nd, 3rd, 4th, 11th..."""
    suffix = (F.when(dom.isin(1, 21, 31), "st")
              .when(dom.isin(2, 22), "nd")
              .when(dom.isin(3, 23), "rd")
              .otherwise("th"))
    return F.concat(dom.cast("string"), suffix)


def day_title(d: Column, months: list[str]) -> Column:
    """Day, month name and year: '1 September 2022', '1 сентября 2022'.

    Names come from the given list, never from the language set on the machine.
    """
    return F.concat_ws(" ", F.dayofmonth(d), F.element_at(_names(months), F.month(d)), F.year(d))


def day_name(d: Column, days: list[str]) -> Column:
    """Name of the weekday from a list that starts with Monday."""
    return F.element_at(_names(days), F.weekday(d) + 1)


def date_series(spark: SparkSession, start: dt.date, n: int) -> DataFrame:
    """``n`` consecutive days from ``start`` as column ``d``; empty when ``n <= 0``."""
    ids = spark.range(max(int(n), 0))
    return ids.select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))


def calendar_columns(d: Column) -> list[Column]:
    """The 29 calendar attributes of date column ``d``, in table order."""
    dow = (F.weekday(d) + 1)
    dom = F.dayofmonth(d)
    q0 = F.trunc(d, "quarter")
    year = F.year(d)
    month = F.month(d)
    iso_week = F.weekofyear(d)
    iso_year = F.extract(F.lit("YEAROFWEEK"), d)
    cols = {
        "date_dim_pk": year * 10000 + month * 100 + dom,
        "date_actual": d,
        "epoch": F.unix_date(d).cast("long") * 86400,
        "day_suffix": day_suffix(dom),
        "day_name": F.element_at(_names(DAY_NAMES_RU), dow),
        "day_of_week": dow,
        "day_of_month": dom,
        "day_of_quarter": F.datediff(d, q0) + 1,
        "day_of_year": F.dayofyear(d),
        "week_of_month": F.floor((dom - 1) / 7) + 1,
        "week_of_year": iso_week,
        "week_of_year_iso": F.format_string("%d-W%02d-%d", iso_year, iso_week, dow),
        "month_actual": month,
        "month_name": F.element_at(_names(MONTH_NAMES_RU), month),
        "month_name_abbreviated": F.date_format(d, "MMM"),
        "quarter_actual": F.quarter(d),
        "quarter_name": F.element_at(_names(QUARTER_NAMES), F.quarter(d)),
        "year_actual": year,
        "first_day_of_week": F.date_sub(d, dow - 1),
        "last_day_of_week": F.date_add(d, 7 - dow),
        "first_day_of_month": F.trunc(d, "month"),
        "last_day_of_month": F.last_day(d),
        "first_day_of_quarter": q0,
        "last_day_of_quarter": F.last_day(F.add_months(q0, 2)),
        "first_day_of_year": F.trunc(d, "year"),
        "last_day_of_year": F.make_date(year, F.lit(12), F.lit(31)),
        "mmyyyy": F.date_format(d, "MMyyyy"),
        "mmddyyyy": F.date_format(d, "MMddyyyy"),
        "weekend_indr": dow >= 6,
    }
    return [cols[f.name].cast(f.dataType).alias(f.name) for f in CALENDAR_SCHEMA.fields]


def generate_calendar(spark: SparkSession, start: dt.date = CALENDAR_START,
                      n: int = CALENDAR_DAYS) -> DataFrame:
    """Calendar rows for ``n`` days from ``start`` (none when ``n <= 0``)."""
    return date_series(spark, start, n).select(*calendar_columns(F.col("d")))


class OverlappingCalendarError(ValueError):
    """Raised when appended days already exist in the calendar."""


def extend_calendar(existing: DataFrame | None, spark: SparkSession, start: dt.date,
                    n: int) -> DataFrame:
    """Append ``n`` days from ``start`` to ``existing``, rejecting any overlap.

    The new days are checked against the existing keys before anything is
    returned, so a rejected range leaves the calendar as it was.
    """
    new = generate_calendar(spark, start, n)
    if existing is None:
        return new
    clash = (existing.select("date_dim_pk")
             .join(new.select("date_dim_pk"), "date_dim_pk", "left_semi").limit(1).count())
    if clash:
        raise OverlappingCalendarError(
            f"days from {start} for {n} days overlap the existing calendar")
    return existing.unionByName(new)
