"""Row-level business rules of the service desk, each returned as a native Spark ``Column``.

All rules stay inside whole-stage code generation: lookups are ``create_map`` literals or ``CASE``
chains, keys are the built-in ``md5``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Expected handling time in hours per priority number (official service-level thresholds).
EXPECTED_HOURS = {1: 4, 2: 4, 3: 12, 4: 24, 5: 96}

# Status that marks monitoring noise without real effort.
NOISE_STATUS = "Sem Intervenção"

# Closing codes that mean the ticket was closed without a technician.
CLOSED_WITHOUT_TECH = ("Resolvido pelo Usuário", "Sem Descrição")

# Fill vocabulary of the silver table.
FILL_NOT_CLASSIFIED = "Não Classificado"
FILL_NOT_INFORMED_F = "Não Informada"
FILL_NOT_INFORMED_M = "Não Informado"

# Portuguese month names (January first) and weekday names (Sunday first), without accents.
MONTH_NAMES = ["Janeiro", "Fevereiro", "Marco", "Abril", "Maio", "Junho", "Julho", "Agosto",
               "Setembro", "Outubro", "Novembro", "Dezembro"]
DAY_NAMES = ["Domingo", "Segunda", "Terca", "Quarta", "Quinta", "Sexta", "Sabado"]

# Priority bucket labels; other priority numbers are 'Nao Classificada'.
PRIORITY_BUCKETS = {1: "P1 - Critica", 2: "P2 - Alta", 3: "P3 - Moderada", 4: "P4 - Baixa"}


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lookup(mapping: dict, key, default=None) -> Column:
    """Literal map lookup with a default for missing keys."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    value = m[col(key)]
    return value if default is None else F.coalesce(value, F.lit(default))


def md5_key(*parts, sep: str = "") -> Column:
    """Lower-case hex MD5 of the parts joined by ``sep``; null parts count as ''."""
    texts = [F.coalesce(col(p).cast("string"), F.lit("")) for p in parts]
    if sep:
        return F.md5(F.concat_ws(sep, *texts))
    return F.md5(F.concat(*texts))


def priority_number(prioridade="prioridade") -> Column:
    """First character of the priority text as an integer ('2 - Alta' -> 2)."""
    return F.substring(col(prioridade), 1, 1).try_cast("int")


def expected_hours(prio="prioridade_num") -> Column:
    return lookup(EXPECTED_HOURS, prio)


def exceeded_expected_time(hours="duracao_horas", prio="prioridade_num") -> Column:
    """Duration above the priority's expected hours; unknown priorities never exceed."""
    return F.coalesce(col(hours) > expected_hours(prio), F.lit(False))


def hours_between(start, end) -> Column:
    """Exact elapsed hours between two timestamps (null when either is null)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(3.6e9)


def kpi_state(entrou_kpi="entrou_kpi", kpi_violado="kpi_violado") -> Column:
    """-1 outside the KPI, 1 when breached, else 0."""
    return (F.when(~col(entrou_kpi), F.lit(-1))
            .when(col(kpi_violado) == F.lit(True), F.lit(1))
            .otherwise(F.lit(0)))


def kpi_state_from_breach(kpi_violado="kpi_violado") -> Column:
    """Notebook variant: 1 breached, 0 met, -1 unknown."""
    return F.when(col(kpi_violado).isNull(), F.lit(-1)).when(col(kpi_violado), F.lit(1)).otherwise(F.lit(0))


def sla_target_unclamped(kpi="kpi_status_int", prio="prioridade_num", hours="duracao_horas",
                         has_parent="possui_pai") -> Column:
    """KPI state, then the P2 > 4 h heuristic for unknown states, then children exempt (may stay -1)."""
    step1 = F.when((col(kpi) == -1) & (col(prio) == 2) & (col(hours) > 4), F.lit(1)).otherwise(col(kpi))
    return F.when(col(has_parent), F.lit(0)).otherwise(step1)


def sla_target(kpi="kpi_status_int", prio="prioridade_num", hours="duracao_horas",
               has_parent="possui_pai") -> Column:
    """SLA-risk target: the unclamped target with the remaining -1 turned into 0."""
    t = sla_target_unclamped(kpi, prio, hours, has_parent)
    return F.when(t == -1, F.lit(0)).otherwise(t)


def off_hours_strict(ts="aberto") -> Column:
    """Opened before 08:00 or from 18:00 on (score rule: hour 18 is off-hours)."""
    h = F.hour(col(ts))
    return (h < 8) | (h >= 18)


def off_hours_dimension(ts="aberto") -> Column:
    """Hour not between 8 and 18 inclusive (dimension rule: hour 18 is business time)."""
    h = F.hour(col(ts))
    return ~h.between(8, 18)


def operational_score(target="target_risco_sla", prio="prioridade_num", has_parent="possui_pai",
                      ts="aberto") -> Column:
    """Operational risk score 0..8: 3 target + 2 critical priority + 1 effort + 1 parent + 1 off-hours."""
    parts = [
        F.when(col(target) == 1, 3).otherwise(0),
        F.when(col(prio) <= 2, 2).otherwise(0),
        F.lit(1),
        F.when(col(has_parent), 1).otherwise(0),
        F.when(off_hours_strict(ts), 1).otherwise(0),
    ]
    return reduce(lambda a, b: a + b, parts).cast("int")


def weekday_sun0(d) -> Column:
    """Weekday with Sunday = 0 .. Saturday = 6."""
    return F.dayofweek(col(d)) - 1


def weekday_mon0(d) -> Column:
    """Weekday with Monday = 0 .. Sunday = 6."""
    return F.weekday(col(d))


def is_weekend(d) -> Column:
    return F.dayofweek(col(d)).isin(1, 7)


def month_name(d) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in MONTH_NAMES]), F.month(col(d)))


def day_name(d) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in DAY_NAMES]), F.dayofweek(col(d)))


def shift(hour) -> Column:
    """Shift of an hour: 0-5 Madrugada, 6-11 Manha, 12-17 Tarde, 18-23 Noite."""
    h = col(hour)
    return (F.when(h < 6, "Madrugada").when(h < 12, "Manha").when(h < 18, "Tarde").otherwise("Noite"))


def priority_bucket(prio="prioridade_num") -> Column:
    return lookup(PRIORITY_BUCKETS, prio, "Nao Classificada")


def criticality(prio="prioridade_num") -> Column:
    return F.when(col(prio) <= 2, "Critico").otherwise("Normal")


def attainment_status(pct) -> Column:
    """KPI status from the attainment percent of a band."""
    p = col(pct)
    return (F.when(p.isNull(), F.lit(None).cast("string")).when(p >= 100, "dentro_da_meta")
            .when(p >= 50, "atencao").otherwise("critico"))


def ola_risk_level(pct) -> Column:
    p = col(pct)
    return F.when(p <= 1.0, "baixo").when(p <= 2.5, "medio").otherwise("alto")


def pressure_level(pct) -> Column:
    p = col(pct)
    return F.when(p > 30, "critico").when(p > 10, "atencao").otherwise("normal")


def risk_band(score) -> Column:
    """Right-closed risk bands of a probability."""
    s = col(score)
    return (F.when(s <= 0.2, "Baixo").when(s <= 0.5, "Moderado").when(s <= 0.8, "Alto")
            .otherwise("Critico"))


def safe_div(num, den) -> Column:
    """num / den, null when den is 0 or null."""
    d = col(den)
    return F.when(d == 0, F.lit(None)).otherwise(col(num) / d)


def kpi_state_from_text(flag) -> Column:
    """KPI state from a text flag: upper-cased and trimmed 'SIM' -> 1, 'NAO' -> 0, anything else -> 0."""
    t = F.upper(F.trim(col(flag)))
    return F.when(t == "SIM", 1).when(t == "NAO", 0).otherwise(0)


def kpi_state_from_yes_no(flag) -> Column:
    """KPI state from 'SIM'/'NAO' exactly; anything else (including null) -> -1."""
    return F.when(col(flag) == "SIM", 1).when(col(flag) == "NAO", 0).otherwise(-1)


def priority_number_regex(prioridade="prioridade") -> Column:
    """First digit found in the priority text, as an integer (null when there is none)."""
    return F.nullif(F.regexp_extract(col(prioridade), r"(\d)", 1), F.lit("")).try_cast("int")
