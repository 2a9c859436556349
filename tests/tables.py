"""Small deployment folders built by the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, 12, 0, 0, tzinfo=UTC)

SCHEMAS = {
    "post_feed": "msg_id BIGINT, topic STRING, msg_partition INT, received_at TIMESTAMP, archive_path STRING, value STRING",
    "clean_feed": "msg_id BIGINT, received_at TIMESTAMP, value STRING",
    "term_requests": "req_id BIGINT, requested_at TIMESTAMP, origin STRING, value STRING",
    "tracked_terms": "query_id STRING, word STRING, degree INT, parent STRING, registered_at TIMESTAMP",
    "stop_words": "line_no INT, line STRING",
    "count_writes": "run_id STRING, batch_id BIGINT, batch_ts TIMESTAMP, target STRING, word STRING, key STRING, delta BIGINT",
}


def write_tables(spark, **tables) -> str:
    """Write each given table (a list of tuples) as <name>.parquet; missing ones are empty."""
    folder = tempfile.mkdtemp(prefix="echotrack-tables-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def clean_message(text, place, time_ms=None, hashtags=None) -> str:
    body = {"text": text, "hashtags": hashtags or [], "place": place}
    if time_ms is not None:
        body["time"] = str(time_ms)
    return json.dumps(body)


def raw_message(text, name, cc, time_ms=1772452800000, **extra) -> str:
    body = {"created_at": "Mon Mar 02 12:00:00 +0000 2026", "text": text, "timestamp_ms": str(time_ms)}
    if name is not None or cc is not None:
        body["place"] = {"name": name, "country_code": cc}
    body.update(extra)
    return json.dumps(body)


def registry_rows(*words, at=None):
    at = at or T0 - dt.timedelta(days=1)
    return [(f"q{i:019d}", w, 1, None, at) for i, w in enumerate(words)]


def stop_rows(*words):
    return [(i + 1, w) for i, w in enumerate(words)]
