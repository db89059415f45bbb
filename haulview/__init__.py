"""Denormalized, continuously updated reporting tables for road freight, built with PySpark.

``functions`` and ``operators`` are domain-agnostic and work on any schema. ``sources`` handles
storage I/O. ``plans`` flattens the freight tables into one row per request, ``sync`` and
``streaming`` keep that row current, and ``audits``, ``reports`` and ``models`` analyse the data.
"""

__version__ = "0.1.0"
