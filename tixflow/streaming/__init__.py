"""Structured Streaming jobs over a folder of ticket extracts.

Every job reads the folder with the explicit extract schema and processes micro-batches with
``foreachBatch``. Outputs are addressed by batch id (``.../batch=<id>``) and overwritten on replay, and
the state a batch reads comes only from earlier batch ids, so a restart from the checkpoint neither
loses nor double-counts rows.
"""
