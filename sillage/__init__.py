"""Data jobs on Spark for sales, located sales and clusters, trips, JSON records and rules,
document delivery and broker telemetry.

``sillage.plans`` holds the named jobs over a folder of tables; the other
packages hold the column functions, sources, sinks, DataFrame operators and
streaming pieces they are built from.
"""
