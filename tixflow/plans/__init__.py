"""Query plans: named queries over a folder of tables, dashboards and whole jobs."""
