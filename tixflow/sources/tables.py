"""Explicit schemas and readers for the service-desk tables.

Raw extracts are read with a fixed ``StructType`` (no inference) so that a drifting file fails at the
scan instead of producing silently different columns downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

INCIDENTES_SCHEMA = T.StructType([
    T.StructField("numero", T.StringType()),
    T.StructField("prioridade", T.StringType()),
    T.StructField("produto", T.StringType()),
    T.StructField("categoria", T.StringType()),
    T.StructField("subcategoria", T.StringType()),
    T.StructField("grupo_designado", T.StringType()),
    T.StructField("item_configuracao", T.StringType()),
    T.StructField("aberto", T.TimestampNTZType()),
    T.StructField("resolvido", T.TimestampNTZType()),
    T.StructField("encerrado", T.TimestampNTZType()),
    T.StructField("duracao_min", T.LongType()),
    T.StructField("codigo_fechamento", T.StringType()),
    T.StructField("descricao_resumida", T.StringType()),
    T.StructField("solucao", T.StringType()),
    T.StructField("aberto_por", T.StringType()),
    T.StructField("incidente_pai", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("entrou_kpi", T.BooleanType()),
    T.StructField("kpi_violado", T.BooleanType()),
    T.StructField("extraido_em", T.TimestampNTZType()),
])

# Source columns the ticket system is expected to deliver (the extract adds ``extraido_em``).
EXPECTED_SOURCE_COLUMNS = [
    "numero", "prioridade", "produto", "categoria", "subcategoria", "grupo_designado",
    "item_configuracao", "aberto", "resolvido", "encerrado", "duracao_min", "codigo_fechamento",
    "descricao_resumida", "solucao", "aberto_por", "incidente_pai", "status", "entrou_kpi",
    "kpi_violado",
]

METAS_SCHEMA = T.StructType([
    T.StructField("prioridade_num", T.IntegerType()),
    T.StructField("indicador", T.StringType()),
    T.StructField("faixa_min", T.IntegerType()),
    T.StructField("faixa_max", T.IntegerType()),
    T.StructField("pct_atingimento", T.DoubleType()),
    T.StructField("ordem_faixa", T.IntegerType()),
])

PERFIS_SCHEMA = T.StructType([
    T.StructField("cluster_id", T.StringType()),
    T.StructField("nome_perfil", T.StringType()),
    T.StructField("descricao_curta", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("cor_hex", T.StringType()),
    T.StructField("modelo_versao_referencia", T.StringType()),
])

REVISOES_SCHEMA = T.StructType([
    T.StructField("revisao_id", T.LongType()),
    T.StructField("cluster_id", T.StringType()),
    T.StructField("nome_perfil", T.StringType()),
    T.StructField("descricao_curta", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("revisado_em", T.TimestampNTZType()),
])

FERIADOS_SCHEMA = T.StructType([
    T.StructField("data", T.DateType()),
    T.StructField("nome", T.StringType()),
    T.StructField("abrangencia", T.StringType()),
])

CONCEITOS_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("conceito", T.StringType()),
])

SCHEMAS = {
    "incidentes": INCIDENTES_SCHEMA,
    "metas_sla_anual": METAS_SCHEMA,
    "perfis_cluster": PERFIS_SCHEMA,
    "perfis_cluster_revisoes": REVISOES_SCHEMA,
    "feriados": FERIADOS_SCHEMA,
    "conceitos_feature": CONCEITOS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its explicit schema when one is declared."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_incidentes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ticket extracts (one row per ticket per extract)."""
    return read_table(spark, data_dir, "incidentes")


def current_tickets(raw: DataFrame) -> DataFrame:
    """Current state of every ticket: the extract with the latest ``extraido_em`` per ``numero``.

    Rows equal in (numero, extraido_em) are identical copies, so which copy survives is irrelevant.
    ``row_number() == 1`` lets Spark insert a partial window-group limit before the shuffle on
    ``numero``, so only one row per ticket and map task crosses the network.
    """
    w = Window.partitionBy("numero").orderBy(F.col("extraido_em").desc())
    return raw.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Exported CSV with a header and an explicit schema (dates and timestamps parsed, no inference)."""
    return (spark.read.schema(schema).option("header", True).option("dateFormat", "yyyy-MM-dd")
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(path))


def load_daily_series(spark: SparkSession, candidates: list[str], date_col: str = "ds", value_col: str = "y",
                      required: tuple[str, ...] = ()) -> DataFrame:
    """Daily series from the first existing parquet path of ``candidates``.

    Required columns are checked; a file at ticket grain (a timestamp column, no value column) is
    re-aggregated to one count per day.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for path in candidates:
        p = jvm.org.apache.hadoop.fs.Path(path)
        if p.getFileSystem(conf).exists(p):
            df = spark.read.parquet(path)
            missing = [c for c in (date_col, *required) if c not in df.columns]
            if missing:
                raise ValueError(f"{path} lacks columns {missing}")
            if value_col not in df.columns or dict(df.dtypes)[date_col].startswith("timestamp"):
                return df.groupBy(F.to_date(date_col).alias("ds")).agg(F.count(F.lit(1)).cast("double").alias("y"))
            return df.select(F.to_date(date_col).alias("ds"), F.col(value_col).cast("double").alias("y"))
    raise FileNotFoundError(f"none of the candidate series paths exists: {candidates}")


def catalog_sample(spark: SparkSession, database: str, rows: int = 10) -> list[tuple[str, DataFrame]]:
    """Tables of a catalog database with a sample of each (the sample is a limit: this is a peek)."""
    return [(t.name, spark.table(f"{database}.{t.name}").limit(rows)) for t in spark.catalog.listTables(database)]
