from tixflow.operators.silver import (
    SILVER_NOTEBOOK_RULES_SQL,
    SILVER_TICKETS_SQL,
    silver_notebook_rules,
    silver_tickets,
)
from tixflow.sources import read_incidentes

from tests.compare import assert_same


def test_silver_matches_sql(spark, sf_dir, duck):
    df = silver_tickets(read_incidentes(spark, sf_dir))
    assert_same(df, duck, SILVER_TICKETS_SQL)


def test_silver_one_row_per_ticket_on_odd_rows(spark, odd_dir, duck_odd):
    df = silver_tickets(read_incidentes(spark, odd_dir))
    assert df.count() == df.select("numero").distinct().count()
    assert_same(df, duck_odd, SILVER_TICKETS_SQL)


def test_notebook_rules_match_sql(spark, sf_dir, duck):
    df = silver_notebook_rules(read_incidentes(spark, sf_dir))
    assert_same(df, duck, SILVER_NOTEBOOK_RULES_SQL)
