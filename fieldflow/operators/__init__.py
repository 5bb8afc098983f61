"""Reusable DataFrame -> DataFrame operators.

Modules group operators by what they do: ``conform`` (projections,
filters, type coercion), ``quality`` (validation and audits), ``enrich``
(reshaping, ids, checksums, provenance), ``joins`` (denormalisation and
nesting), ``graph`` (property-graph patterns), ``rollups`` (aggregations),
``retrieval`` (ordering, top-k, neighbours), ``changes`` (upserts and
deletes), ``serving`` (snapshot tables) and ``lake`` (the tagged lake).
"""
