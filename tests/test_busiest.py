"""The error bounds of the busiest titles, for any order and division of the edits."""

import json
import os
import random
from collections import Counter

import pytest

from tallystream.operators import edits
from tallystream.plans.edits import busiest_titles_job as replayed_titles
from tallystream.schemas import TOPIC_RECORD
from tallystream.sinks.results import read_result
from tallystream.sources.tables import load_table
from tallystream.streaming import busiest
from tallystream.streaming.runs import run_to_end


def check(found, true, share, error):
    total = sum(true.values())
    assert all(row.all_edits == total for row in found)
    assert all(true[row.title] - error * total <= row.edits <= true[row.title] for row in found)
    reported = {row.title for row in found}
    assert {t for t, n in true.items() if n >= share * total} <= reported
    assert all(true[t] >= (share - error) * total for t in reported)


@pytest.mark.parametrize("order", ["rising", "mixed"])
def test_bounds_hold_across_batches_and_restarts(spark, scratch, order):
    titles = [f"t{i}" for i in range(60) for _ in range(i)] + [f"once {i}" for i in range(900)] + ["T59"] * 100
    random.Random(1).shuffle(titles) if order == "mixed" else titles.sort(key=Counter(titles).get)
    for part in range(4):
        mine = titles[part * len(titles) // 4:(part + 1) * len(titles) // 4]
        # Edit payloads made up for the test.
        rows = [("edits", 0, i, None, 0, None, json.dumps({"title": t}).encode()) for i, t in enumerate(mine)]
        rows.append(("edits", 0, -1, None, 0, None, b'{"title":"Talk:t1"}'))
        spark.createDataFrame(rows, TOPIC_RECORD).repartition(2).write.parquet(f"{scratch}/topic/{part}")
        run_to_end(busiest.busiest_titles_job(spark, None, "subscribe", "edits", f"{scratch}/checkpoint", f"{scratch}/out",
                                              share=0.02, error=0.01, archive=f"{scratch}/topic", archive_glob="*",
                                              max_files_per_trigger=1, trigger="availableNow"))
        check(read_result(spark, f"{scratch}/out").collect(), Counter(titles[:(part + 1) * len(titles) // 4]), 0.02, 0.01)


def test_bounds_hold_for_the_recorded_feed(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    parsed = edits.filter_article_edits(edits.parse_edit_events(load_table(spark, folder, "edit_feed")))
    true = Counter({r.title: r["count"] for r in parsed.groupBy("title").count().collect()})
    check(replayed_titles(spark, folder).collect(), true, 0.01, 0.001)
