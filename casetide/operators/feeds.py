"""The message topic and the report files beside each other.

Both feeds report counts for a place and day. ``messages`` are accepted topic
reports, each once; ``lines`` are accepted report lines with their file's path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetide.functions import reports as R
from casetide.operators.messages import MESSAGE_KEY
from casetide.schemas import COUNTS, PLACE, PLACE_DAY

MESSAGE = [*MESSAGE_KEY, "msg_ts", *PLACE_DAY]


def known_when_sent(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """What the files had said about each message's place by the day it was sent.

    That is the line with the latest report day (then the last to arrive) among the files up to that day.
    Lines are reduced to one for each place and file day, and messages to the
    days on which a place has some, before both are sorted together. So the
    sorted rows of a place are bounded by the calendar, and messages only meet their place's row of one day.
    """
    day = R.utc_day("msg_ts")
    best = F.struct("report_date", "seq", "path", *COUNTS)
    news = lines.groupBy(*PLACE, R.file_day("path").alias("day")).agg(F.max(best).alias("news")).where("day is not null")
    asked = messages.select(*PLACE, day.alias("day")).distinct()
    upto = Window.partitionBy(*PLACE).orderBy("day", F.col("asked")).rowsBetween(Window.unboundedPreceding, 0)
    known = (news.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
             .withColumn("known", F.max("news").over(upto)).where("asked").select(*PLACE, "day", "known"))
    return (messages.withColumn("day", day).join(known, [*PLACE, "day"], "left")
            .select(*MESSAGE, "confirmed", F.col("known.report_date").alias("known_date"), *[F.col(f"known.{c}").alias(f"known_{c}") for c in COUNTS]))


def confirmed_by_file(messages: DataFrame, lines: DataFrame, within_days: int = 3) -> DataFrame:
    """Each message with the earliest day of a file that confirms it, or NULL.

    A line of ``lines(file_day, ...)`` confirms a message of its place and report day if both give the same
    confirmed count, no other count that both give differs, and the file's day is
    at most ``within_days`` from the day on which the message was sent.
    """
    given = lines.select("file_day", *[F.col(c).alias(f"_{c}") for c in (*PLACE_DAY, *COUNTS)])
    same = F.abs(F.datediff("file_day", R.utc_day("msg_ts"))) <= within_days
    for c in (*PLACE_DAY, "confirmed"):
        same = same & (F.col(c) == F.col(f"_{c}"))
    for c in COUNTS[1:]:
        same = same & F.coalesce(F.col(c) == F.col(f"_{c}"), F.lit(True))
    return messages.join(given, same, "left").groupBy(*MESSAGE, "confirmed").agg(F.min("file_day").alias("file_day"))
