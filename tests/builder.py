"""Write small clinic tables, built in a test, as a landed snapshot folder."""

from __future__ import annotations

import datetime as dt
import os

from caresheet.sources.tables import SCHEMAS


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def write_tables(spark, folder: str, rows: dict[str, list[dict]]) -> str:
    """Every clinic table under ``folder``; tables without rows are written empty."""
    for name, schema in SCHEMAS.items():
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
