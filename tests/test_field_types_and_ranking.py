"""Field types of the raw table, and the live ranking of pages."""

from __future__ import annotations

import datetime as dt
import json
import os
from navstream.plans import streams
from navstream.sources.topic import ENVELOPE_SCHEMA
from navstream.streaming import ranking
from table_checks import duck, same_rows

T0 = dt.datetime(2024, 1, 1)


def test_ranking_of_the_stored_topic(spark, sf001):
    same_rows(streams.live_page_ranking(spark, sf001), duck(sf001, ranking.HOURLY_RANKING_SQL))


def test_ranking_goes_on_after_a_stop(spark, scratch):
    """Made-up views: an hour is written when it is complete, and never again."""
    topic, table, checkpoint = (os.path.join(scratch, x) for x in ("topic", "ranking", "checkpoint"))
    assert ranking.read_page_ranking(spark, table).count() == 0

    def run(*events):
        made = [(None, json.dumps({"project": "en", "page": page, "views": views}).encode(), "t", 0, i, T0 + dt.timedelta(minutes=minute))
                for i, (page, views, minute) in enumerate(events)]
        spark.createDataFrame(made, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
        ranking.stream_page_ranking(spark, table, checkpoint, topic_path=topic, k=2)
        rows = ranking.read_page_ranking(spark, table).orderBy("hour", "rank").collect()
        return [((r.hour - T0).seconds // 3600, r.rank, r.page, r.views, r.events) for r in rows]

    assert run(("b", 5, 0), ("a", 2, 10), ("c", 1, 59), ("a", 3, 20), ("x", 9, 74)) == []
    first = [(0, 1, "a", 5, 2), (0, 2, "b", 5, 1)]
    assert run((None, 99, 75)) == first  # an event without a page completes the hour, but has no rank
    assert run(("c", 100, 30), ("y", 1, 140)) == [*first, (1, 1, "x", 9, 1)]
