"""Working days of staff, from the time slots of their appointments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caresheet.functions.dates import day_of
from caresheet.plans.visit_report import VISIT_STATUSES
from caresheet.sources.tables import ClinicTables

#: Two clock times, without spaces: hour, minute and half of the day of each.
SLOT = r"(?i)^([0-9]{1,2}):([0-5][0-9])(AM|PM)?-([0-9]{1,2}):([0-5][0-9])(AM|PM)?\z"


def slot_minutes(slot: Column) -> tuple[Column, Column]:
    """Start and end of a slot as minutes of the day; NULL unless both times are 24-hour or both have AM or PM."""
    text = F.replace(slot, F.lit(" "), F.lit(""))

    def half(group: int) -> Column:
        return F.upper(F.regexp_extract(text, SLOT, group))

    def minute(group: int) -> Column:
        hour, past = (F.regexp_extract(text, SLOT, group + i).try_cast("int") for i in (0, 1))
        clock = F.when(half(group + 2) == "", F.when(hour < 24, hour)).when(
            hour.between(1, 12), hour % 12 + F.when(half(group + 2) == "PM", 12).otherwise(0))
        return F.when((half(3) == "") == (half(6) == ""), clock * 60 + past)

    return minute(1), minute(4)


def daily_schedule(appointments: DataFrame) -> DataFrame:
    """One row per staff member and day with the minutes held by one slot or more, and by two or more.

    Slots become changes in the number of open slots, summed per minute before they are
    put in order, so a day has at most 1,440 rows to order, however many appointments it has.
    """
    start, end = slot_minutes(F.col("appointment_time_slot"))
    slots = (appointments.where(F.col("appointment_status").isin(*VISIT_STATUSES) & F.col("assigned_to").isNotNull()
                                & F.col("appointment_date").isNotNull())
             .select("assigned_to", day_of("appointment_date").alias("day"), start.alias("start"), end.alias("end"))
             .where("end > start"))
    day = ["assigned_to", "day"]
    changes = (slots.select(*day, F.inline(F.array(
        F.struct(F.col("start").alias("minute"), F.lit(1).alias("change"), F.lit(1).alias("starts")),
        F.struct(F.col("end").alias("minute"), F.lit(-1).alias("change"), F.lit(0).alias("starts")))))
        .groupBy(*day, "minute").agg(F.sum("change").alias("change"), F.sum("starts").alias("starts")))
    in_order = Window.partitionBy(*day).orderBy("minute")
    spans = changes.select(*day, "minute", "starts", F.sum("change").over(in_order).alias("open"),
                           (F.lead("minute").over(in_order) - F.col("minute")).alias("length"))

    def clock(minute: Column) -> Column:
        return F.format_string("%02d:%02d", F.floor(minute / 60), minute % 60)

    def minutes(least: int) -> Column:
        return F.sum(F.when(F.col("open") >= least, F.col("length")).otherwise(0)).cast("long")

    return spans.groupBy(*day).agg(
        F.sum("starts").alias("appointments"), clock(F.min("minute")).alias("first_start"),
        clock(F.max("minute")).alias("last_end"), minutes(1).alias("booked_minutes"),
        minutes(2).alias("double_booked_minutes"))


def staff_daily_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours booked and minutes double-booked per staff member and day, over all kept appointments."""
    return daily_schedule(ClinicTables(spark, source_dir).appointments)
