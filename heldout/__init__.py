"""Trigram language models by deleted (two-way held-out) estimation, on Spark.

``heldout.plans.model.trigram_model`` turns raw n-gram lines into a ranked
model; ``heldout.plans.queries`` holds ready-made reports over a folder of
tables; the subpackages hold the steps (``operators``), readers and writers
(``sources``), column expressions (``functions``), batch jobs (``plans``) and
streaming jobs (``streaming``).
"""
