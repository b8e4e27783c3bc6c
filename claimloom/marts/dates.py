"""Date dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.periods import Calendar, date_literal


def build_date_dimension(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Build one row per calendar day. Day 1 of the week is Sunday; week numbers are ISO weeks."""
    num_days = (calendar.last_day - calendar.first_day).days + 1
    offset = F.col("id").cast("int")
    days = spark.range(num_days, numPartitions=1).select(
        F.date_add(date_literal(calendar.first_day), offset).alias("date_day")
    )
    day = F.col("date_day")
    is_weekend = F.dayname(day).isin("Sat", "Sun")
    return days.withColumns(
        {
            "year": F.year(day),
            "month_num": F.month(day),
            "month_name": F.monthname(day),
            "quarter_num": F.quarter(day),
            "quarter": F.date_format(day, "QQQ"),
            "day_of_week_num": F.dayofweek(day),
            "day_name": F.dayname(day),
            "day_of_month": F.dayofmonth(day),
            "day_of_year": F.dayofyear(day),
            "week_of_year": F.weekofyear(day),
            "is_weekend": is_weekend,
            "is_weekday": ~is_weekend,
            "year_month_key": F.date_format(day, "yyyyMM").cast("int"),
            "first_day_of_month": F.trunc(day, "month"),
            "first_day_of_quarter": F.trunc(day, "quarter"),
        }
    )
