"""Row rules of the silver table over all combinations of what they depend on, and the annual target bands."""

from __future__ import annotations

import datetime as dt
from itertools import product

import pytest
from pyspark.sql import functions as F

from tixflow.functions import rules as R
from tixflow.operators import kpi
from tixflow.operators.silver import silver_full
from tixflow.operators.sinks import MissingKeyError, join_must_match
from tixflow.sources.tables import INCIDENTES_SCHEMA, read_table

NIGHTFALL = dt.datetime(2025, 3, 4, 18)
HOURS = {"1": 4, "2": 4, "3": 12, "4": 24, "5": 96}


def silver_rows(spark, tickets: list[dict]) -> list:
    """Silver rows of made-up tickets; columns that a ticket does not name are null."""
    rows = [tuple(t.get(f.name) for f in INCIDENTES_SCHEMA) for t in tickets]
    return silver_full(spark.createDataFrame(rows, INCIDENTES_SCHEMA)).collect()


def test_flags_target_and_score_in_every_combination(spark):
    kpi_states = {(False, None): -1, (True, None): 0, (True, False): 0, (True, True): 1}
    tickets = []
    for level, (inside, broken), parent, late, second in product("123458", kpi_states, (None, "p"), (0, 1), (-1, 0)):
        tickets.append({"numero": str(len(tickets)), "prioridade": f"{level} - any", "entrou_kpi": inside, "kpi_violado": broken, "incidente_pai": parent,
                        "duracao_min": 60 * HOURS.get(level, 500) + late, "aberto": NIGHTFALL + dt.timedelta(seconds=second), "extraido_em": NIGHTFALL})
    found = {r.numero: r for r in silver_rows(spark, tickets)}
    assert len(found) == len(tickets)
    for t in tickets:
        r, level = found[t["numero"]], int(t["prioridade"][0])
        exceeded = level <= 5 and t["duracao_min"] % 60 == 1
        state = kpi_states[t["entrou_kpi"], t["kpi_violado"]]
        at_risk = t["incidente_pai"] is None and (state == 1 or state == -1 and level == 2 and exceeded)
        score = 1 + 3 * at_risk + 2 * (level <= 2) + (t["incidente_pai"] is not None) + (t["aberto"] >= NIGHTFALL)
        assert (r.prioridade_num, r.kpi_status_int, r.excedeu_tempo_esperado, r.target_risco_sla, r.score_risco_operacional) == (
            level, state, exceeded, int(at_risk), score), t


def test_only_the_newest_extract_decides_what_is_kept(spark):
    start = dt.datetime(2025, 1, 1)
    noise, second = "Sem Intervenção", dt.timedelta(seconds=1)
    states = {"became noise": [None, noise], "was noise": [noise, None], "two copies": ["Encerrado"]}
    tickets = [{"numero": name, "status": status, "aberto": start, "extraido_em": start + i * second, "entrou_kpi": False}
               for name, seen in states.items() for i, status in enumerate(seen)]
    tickets += [tickets[-1], {**tickets[-1], "numero": "too old", "aberto": start - second}]
    assert sorted(r.numero for r in silver_rows(spark, tickets)) == ["two copies", "was noise"]


def test_codes_of_closing_without_technician(spark):
    codes = ["Sem Descrição", "Resolvido pelo Usuário", "Outro", None]
    tickets = [{"numero": str(i), "codigo_fechamento": code, "aberto": NIGHTFALL, "extraido_em": NIGHTFALL, "entrou_kpi": True} for i, code in enumerate(codes)]
    assert [r.fechado_sem_tecnico for r in sorted(silver_rows(spark, tickets), key=lambda r: r.numero)] == [True, True, False, False]


def test_text_kpi_variants(spark):
    df = spark.createDataFrame([(" sim ",), ("NAO",), ("talvez",), (None,)], "f string")
    got = df.select(R.kpi_state_from_text("f").alias("a"), R.kpi_state_from_yes_no("f").alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [(1, -1), (0, 0), (0, -1), (0, -1)]


def test_every_band_holds_exactly_its_range(spark, sf_dir):
    bands = read_table(spark, sf_dir, "metas_sla_anual")
    edges = {(b.prioridade_num, b.indicador, count): b.ordem_faixa for b in bands.collect()
             for count in (b.faixa_min or 0, b.faixa_max if b.faixa_max is not None else 10 * b.faixa_min)}
    counts = spark.createDataFrame(list(edges), "prioridade_num int, indicador string, contagem long")
    assert {(r.prioridade_num, r.indicador, r.contagem): r.ordem_faixa for r in kpi.find_band_strict(counts, bands).collect()} == edges
    for wrong, error in (((5, "volume_tratado", 7), LookupError), ((3, "volume_tratado", -7), ValueError), ((3, "volume", 7), ValueError)):
        with pytest.raises(error):
            kpi.find_band_strict(spark.createDataFrame([wrong], counts.schema), bands)


def test_must_match_join_lists_missing_keys(spark):
    left = spark.createDataFrame([("a",), ("b",)], "k string")
    right = spark.createDataFrame([("a", 1)], "k string, v int")
    with pytest.raises(MissingKeyError, match="b"):
        join_must_match(left, right, ["k"])
    assert join_must_match(left.filter(F.col("k") == "a"), right, ["k"]).count() == 1
