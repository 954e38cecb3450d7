"""Write small hand-made tables to a folder, in the layout the jobs read."""

from __future__ import annotations

import os
import tempfile

from coldstar.sources import schemas

DEFAULTS = {
    "businesses": dict(split="training", name="Biz", full_address="1 Main St\nTown, AZ 85001", city="Town",
                       state="AZ", latitude=33.5, longitude=-112.0, stars=None, review_count=3, open=True,
                       categories=["Food"], neighborhoods=[], type="business"),
    "reviewers": dict(split="training", name="Ann", review_count=3, average_stars=None,
                      votes={"cool": 0, "funny": 0, "useful": 0}, type="user"),
    "reviews": dict(stars=4, date="2012-01-01", text="", votes={"cool": 0, "funny": 0, "useful": 0}, type="review"),
    "checkins": dict(split="training", checkin_info={}, type="checkin"),
    "requests": dict(split="final", type="review"),
    "recommendation_ids": dict(),
    "model_predictions": dict(segment=None),
    "rec_queries": dict(),
    "sentiment_words": dict(),
    "stop_words": dict(),
    "name_labels": dict(),
}


def write_tables(spark, tables: dict[str, list[dict]], folder: str | None = None) -> str:
    """Write every table (missing ones empty) as ``<name>.parquet`` under a new folder."""
    folder = folder or tempfile.mkdtemp(prefix="coldstar-tables-")
    for name, schema in schemas.TABLES.items():
        rows = []
        for r in tables.get(name, []):
            full = {**DEFAULTS[name], **r}
            rows.append(tuple(full.get(f.name) for f in schema.fields))
        df = spark.createDataFrame(rows, schema)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def collect(df, key: str) -> dict:
    return {r[key]: r.asDict() for r in df.collect()}
