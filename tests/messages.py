"""Builders of change records for tests.

All records built here are made up for the tests: they imitate the layout of
the captured topics but carry invented users and workouts.
"""

from __future__ import annotations

import datetime as dt
import json

from changeflow.schemas import MESSAGE_SCHEMA

USER_TOPIC = "fitcdc.workouts.user"
ACTIVITY_TOPIC = "fitcdc.workouts.activity"


def envelope(op, table, before=None, after=None, pos=100, row=0, ts_ms=1772409600000, server=2000,
             file="bin.000001", snapshot="false", capture_ms=None, extra_payload=None) -> bytes:
    payload = {
        "before": before,
        "after": after,
        "source": {"version": "1", "connector": "mysql", "name": "fitcdc", "ts_ms": ts_ms, "snapshot": snapshot,
                   "db": "workouts", "sequence": None, "table": table, "server_id": server, "gtid": None,
                   "file": file, "pos": pos, "row": row, "thread": None, "query": None},
        "op": op,
        "ts_ms": capture_ms if capture_ms is not None else ts_ms + 500,
        "transaction": None,
    }
    payload.update(extra_payload or {})
    return json.dumps({"schema": {"type": "struct"}, "payload": payload}, ensure_ascii=False).encode("utf-8")


def key(i) -> bytes:
    return json.dumps({"schema": {}, "payload": {"id": i}}).encode()


class Topic:
    """Accumulates records of one topic with increasing offsets."""

    def __init__(self, topic: str, partition: int = 0, start: int = 0):
        self.topic, self.partition, self.offset = topic, partition, start
        self.rows = []
        self.clock = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

    def add(self, value: bytes | None, k: bytes | None = None, partition: int | None = None, seconds: int = 1):
        self.clock += dt.timedelta(seconds=seconds)
        self.rows.append((k, value, self.topic, self.partition if partition is None else partition, self.offset,
                          self.clock, 0))
        self.offset += 1
        return self

    def frame(self, spark, rows=None):
        return spark.createDataFrame(rows if rows is not None else self.rows, MESSAGE_SCHEMA)


def user(i, birth_year, location, gender):
    return {"id": i, "birth_year": birth_year, "location": location, "gender": gender}


def activity(i, user_id, activity_type, intensity, duration, datetime_ms=None):
    out = {"id": i, "user_id": user_id, "activity_type": activity_type, "intensity": intensity, "duration": duration}
    if datetime_ms is not None:
        out["datetime"] = datetime_ms
    return out
