"""Small tables made up for a test, written as a folder that the jobs read."""

from __future__ import annotations

from boxoffice.sources.tables import SCHEMAS


def write_tables(spark, folder, **tables) -> str:
    """Write each table from rows given as dicts; columns left out are null."""
    for name, rows in tables.items():
        frame = spark.createDataFrame([], SCHEMAS[name])
        columns = frame.columns
        unknown = {key for row in rows for key in row} - set(columns)
        assert not unknown, unknown
        spark.createDataFrame([tuple(row.get(column) for column in columns) for row in rows], frame.schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
