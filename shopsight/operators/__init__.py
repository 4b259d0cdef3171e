"""DataFrame-in, DataFrame-out operators.

Modules follow the stages of the shop's jobs: ``prepare`` (dimension,
validation, enrichment), ``aggregates``, ``ranking``, ``encoding``,
``content``, ``baskets``, ``collaborative``, ``segments``, ``embeddings``,
``routing``, ``evaluation`` and ``statistics``.  Operators know only the
column names of the raw tables; reading and writing live in
``shopsight.sources`` and whole jobs in ``shopsight.plans``.
"""
