"""Incident families: tickets connected through parent references, over any number of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tixflow.functions.graph import connected_components
from tixflow.operators.silver import CURRENT_CTE
from tixflow.session import cut_lineage


def incident_families(current: DataFrame) -> DataFrame:
    """One row per family of at least two ticket numbers, named by its smallest number.

    A parent number without a ticket of its own still connects its children and is counted in ``pais_ausentes``.
    """
    tickets = cut_lineage(current.select("numero", "incidente_pai", "grupo_designado", "item_configuracao", "aberto"))
    members = connected_components(tickets.filter("incidente_pai is not null").select(F.col("numero").alias("a"), F.col("incidente_pai").alias("b")))
    found = members.join(tickets, members["node"] == tickets["numero"], "left")
    return found.groupBy(F.col("component").alias("familia")).agg(
        F.count("numero").alias("chamados"), (F.count("*") - F.count("numero")).alias("pais_ausentes"),
        F.countDistinct("grupo_designado").alias("equipes"), F.countDistinct("item_configuracao").alias("itens"),
        F.min("aberto").alias("primeiro"), F.max("aberto").alias("ultimo"))


INCIDENT_FAMILIES_SQL = "WITH RECURSIVE " + CURRENT_CTE + """,
link AS (SELECT numero AS a, incidente_pai AS b FROM cur WHERE incidente_pai <> numero
         UNION SELECT incidente_pai, numero FROM cur WHERE incidente_pai <> numero),
fam(id, f) USING KEY (id) AS (
  SELECT DISTINCT a, a FROM link
  UNION
  (SELECT DISTINCT ON (u.id) u.id, v.f FROM recurring.fam u JOIN link ON link.a = u.id JOIN fam v ON v.id = link.b
   WHERE v.f < u.f ORDER BY u.id, v.f)
)
SELECT f AS familia, count(numero) AS chamados, count(*) FILTER (WHERE numero IS NULL) AS pais_ausentes,
  count(DISTINCT grupo_designado) AS equipes, count(DISTINCT item_configuracao) AS itens, min(aberto) AS primeiro, max(aberto) AS ultimo
FROM fam LEFT JOIN cur ON numero = id GROUP BY f"""
