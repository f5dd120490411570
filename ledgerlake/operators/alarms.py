"""Tell from evidence gathered over days when deliveries turned bad."""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.predicates import unix_day
from ledgerlake.schema import FLAG_AMOUNT, FLAG_REGION, FLAG_RISK


def bad_delivery_alarm(flagged: DataFrame, usual: float = 0.0162, bad: float = 0.05, days_between: float = 1000) -> DataFrame:
    """Per arrival day: records, problem rows, the evidence so far, and the alarm with the day it goes back to.

    Evidence is a sum of log likelihood ratios of the share ``bad`` against
    ``usual``. It never falls below 0 and starts again after an alarm. While
    problems come independently with share ``usual``, alarms are false at most
    once in ``days_between`` days on average. ``flagged`` has ``received_at`` and the
    quality flags. Records are added up per day first; only the days, as many as
    the calendar has, are gone through in order.
    """
    problem = F.lit(False)
    for flag in (FLAG_AMOUNT, FLAG_RISK, FLAG_REGION):
        problem |= F.coalesce(flag, F.lit(False))
    days = flagged.groupBy(unix_day("received_at").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(problem).alias("problem_rows")
    )
    for_problem, for_others, limit = log(bad / usual), log((1 - bad) / (1 - usual)), log(days_between)

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        evidence, since = 0.0, None
        for batch in batches:
            rows = []
            for day, records, problems in batch.itertuples(index=False):
                evidence = max(0.0, evidence + problems * for_problem + (records - problems) * for_others)
                since = (since or day) if evidence > 0 else None
                alarm = evidence >= limit
                rows.append((day, records, problems, evidence, alarm, since if alarm else None))
                if alarm:
                    evidence, since = 0.0, None
            yield pd.DataFrame(rows, columns=["arrival_day", "records", "problem_rows", "evidence", "alarm", "bad_since"])

    schema = "arrival_day date, records bigint, problem_rows bigint, evidence double, alarm boolean, bad_since date"
    return days.repartition(1).sortWithinPartitions("arrival_day").mapInPandas(follow, schema)
