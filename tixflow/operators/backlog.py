"""Open tickets per team at the end of each day.

Nothing is counted per ticket and day. Each ticket adds itself on the day it is opened and takes itself out on the day
it is closed, and likewise for the time it is overdue; the stock of a day is the running sum of these changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tixflow.functions import rules as R
from tixflow.operators.series import SERIES_CTES, TOTAL
from tixflow.session import cut_lineage


def open_backlog(silver: DataFrame) -> DataFrame:
    """Opened, open and overdue tickets of ``total`` and every team on every date of the common range.

    A ticket is open at the end of a day if it was opened before the next midnight and is not closed before it. It is
    overdue if more than its priority's expected hours have passed by then; other priorities are never overdue.
    """
    opened, closed = F.to_date("aberto"), F.to_date("encerrado")
    limit = F.make_dt_interval(hours=R.expected_hours())
    overdue = F.to_date(F.col("aberto") + limit)  # at the next midnight the limit has passed

    def change(day, opens: int, stock: int, late: int):
        return F.struct(day.alias("ds"), *(F.lit(n).cast("long").alias(c) for n, c in ((opens, "abertos"), (stock, "em_aberto"), (late, "vencidos"))))

    def end(start):
        return F.when(closed.isNotNull() & start.isNotNull(), F.greatest(closed, start))

    changes = F.array(change(opened, 1, 1, 0), change(end(opened), 0, -1, 0), change(overdue, 0, 0, 1), change(end(overdue), 0, 0, -1))
    changes = F.filter(changes, lambda c: c["ds"].isNotNull())
    days = silver.select("grupo_designado", F.inline(changes))
    days = days.groupingSets([["grupo_designado", "ds"], ["ds"]], "grupo_designado", "ds").agg(
        *(F.sum(c).alias(c) for c in ("abertos", "em_aberto", "vencidos")), F.grouping_id().alias("all"))
    days = cut_lineage(days.select(F.when(F.col("all") == 0, F.col("grupo_designado")).otherwise(TOTAL).alias("serie"), "ds",
                                   "abertos", "em_aberto", "vencidos"))
    span = days.filter("abertos > 0")
    dates = F.explode(F.sequence(span.select(F.min("ds")).scalar(), span.select(F.max("ds")).scalar()))
    grid = days.select("serie").distinct().select("serie", dates.alias("ds"))
    until = Window.partitionBy("serie").orderBy("ds")
    return grid.join(days, ["serie", "ds"], "left").select(
        "serie", "ds", F.coalesce("abertos", F.lit(0)).alias("abertos"),
        F.coalesce(F.sum("em_aberto").over(until), F.lit(0)).alias("em_aberto"), F.coalesce(F.sum("vencidos").over(until), F.lit(0)).alias("vencidos"))


OPEN_BACKLOG_SQL = SERIES_CTES + """,
moment AS (
  SELECT grupo_designado AS g, c.ds, CAST(aberto AS DATE) = c.ds AS novo,
    coalesce(date_diff('microsecond', aberto, CAST(c.ds + 1 AS TIMESTAMP)) / 3.6e9
             > CASE prioridade_num WHEN 1 THEN 4 WHEN 2 THEN 4 WHEN 3 THEN 12 WHEN 4 THEN 24 WHEN 5 THEN 96 END, false) AS tarde,
    encerrado IS NULL OR encerrado >= CAST(c.ds + 1 AS TIMESTAMP) AS em
  FROM silver JOIN cal c ON aberto < CAST(c.ds + 1 AS TIMESTAMP)
),
stock AS (
  SELECT coalesce(g, 'total') AS serie, ds, count(*) FILTER (WHERE novo) AS abertos, count(*) FILTER (WHERE em) AS em_aberto,
    count(*) FILTER (WHERE em AND tarde) AS vencidos
  FROM moment GROUP BY GROUPING SETS ((g, ds), (ds))
)
SELECT serie, ds, coalesce(abertos, 0) AS abertos, coalesce(em_aberto, 0) AS em_aberto, coalesce(vencidos, 0) AS vencidos
FROM series LEFT JOIN stock USING (serie, ds)"""
