"""Named jobs: ``(spark, base) -> DataFrame``.

Each job reads the tables it needs from the folder ``base`` (one
``<table>.parquet`` per table) and composes operators. Parameters such as a
day or a keyword are keyword arguments with the dashboard's defaults.
"""
