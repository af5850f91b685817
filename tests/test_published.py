"""Published tables: one visible step per write, whatever fails or happens at the same time."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest

from tickcast.sources.published import PublishedTable


@pytest.fixture()
def table(spark, scratch):
    return PublishedTable(spark, os.path.join(scratch, "table"), partition_by="day")


def _rows(spark, *days):
    return spark.createDataFrame([(i, day) for i, day in enumerate(days)], "id long, day date").selectExpr("id", "day")


def _days(table):
    return sorted(str(row["day"]) for row in table.read().collect())


def test_writes_become_visible_whole(spark, table):
    import datetime as dt
    first, second = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(_rows(spark, first, first, second, None))
    earlier = table.read()
    with pytest.raises(Exception):
        table.replace(_rows(spark, first).selectExpr("raise_error('boom') as id", "day"))
    with pytest.raises(ZeroDivisionError):
        table.replace(_rows(spark, first), check=lambda written: 1 / 0)
    assert _days(table) == ["2026-01-01", "2026-01-01", "2026-01-02", "None"]
    table.replace_partitions(_rows(spark, second, second, second), [second])
    assert _days(table) == ["2026-01-01"] * 2 + ["2026-01-02"] * 3 + ["None"]
    with pytest.raises(ValueError):
        table.replace_partitions(_rows(spark, first), [second])
    table.replace_partitions(_rows(spark, first).limit(0), [second])
    assert _days(table) == ["2026-01-01"] * 2 + ["None"]
    assert earlier.count() == 4 == table.read(1).count()  # readers keep what they began with
    table.replace(_rows(spark, first).limit(0))
    assert table.read().count() == 0 and table.read().columns == ["id", "day"]


def test_a_replayed_batch_adds_nothing(spark, table):
    import datetime as dt
    rows = _rows(spark, dt.date(2026, 1, 1))
    assert table.append(rows, "stream", 0) and not table.append(rows, "stream", 0)
    assert table.append(rows, "other", 0) and table.append(rows, "stream", 1) and table.append(rows)
    assert table.read().count() == 4


def test_writers_that_finish_together_keep_both_changes(spark, table):
    import datetime as dt
    rows, others = _rows(spark, dt.date(2026, 1, 1)), []

    def change(now):
        if not others:  # another writer commits between reading the snapshot and writing the next one
            others.append(table.append(rows))
        return replace(now, batches={**now.batches, "slow": 7})

    assert table._commit(change)
    assert table.read().count() == 1 and table.snapshot().batches == {"slow": 7} and table.snapshot().number == 2
