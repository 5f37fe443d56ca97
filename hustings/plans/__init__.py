"""Data pipelines, with one package per domain.

In each package, the domain modules hold DataFrame transformations, ``jobs`` writes results and
reports on them, ``queries`` runs each job or report on a directory of input tables, ``steps``
exposes individual stages, and ``sql`` holds the equivalent plain SQL.
"""
