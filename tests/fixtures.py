"""Small hand-built inputs. All instants are UTC; dN means 2014-01-0N 09:00."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from followscope.schemas import SNAPSHOTS


def d(n: int, hours: float = 0) -> datetime:
    return datetime(2014, 1, n, 9, tzinfo=timezone.utc) + timedelta(hours=hours)


def snapshot_frame(spark, rows):
    """rows: (load_id, account_id, followers, friends, added_dt)."""
    return spark.createDataFrame(rows, SNAPSHOTS)


# The four polls of one account: follower 3 and friend 202 leave, 4 and 203
# come, then 4 and 203 leave again while 5 and 204 arrive.
F1 = [
    (1, 123, [1, 2, 3], [200, 201, 202], d(1)),
    (2, 123, [1, 2], [200, 201], d(2)),
    (3, 123, [1, 2, 4], [200, 201, 203], d(3)),
    (4, 123, [1, 2, 5], [200, 201, 204], d(4)),
]

F1_EVENTS = {
    (3, "unfollow", 123, d(1), d(2)),
    (123, "unfollow", 202, d(1), d(2)),
    (4, "follow", 123, d(2), d(3)),
    (123, "follow", 203, d(2), d(3)),
    (4, "unfollow", 123, d(3), d(4)),
    (5, "follow", 123, d(3), d(4)),
    (123, "unfollow", 203, d(3), d(4)),
    (123, "follow", 204, d(3), d(4)),
}

# Made up for the tests: two tracked accounts; 456 starts following 123,
# seen from both sides.
F3 = [
    (1, 123, [1, 2], [200], d(1)),
    (2, 456, [7], [300], d(1, 1)),
    (3, 123, [1, 2, 456], [200], d(2)),
    (4, 456, [7], [123, 300], d(2, 1)),
]


def utc(value: datetime) -> datetime:
    """A collected instant in UTC without tzinfo, as Spark returns it in a UTC session."""
    return value.astimezone(timezone.utc).replace(tzinfo=None)


def events_of(df) -> set[tuple]:
    return {
        (r.subject_id, r.verb, r.object_id, r.event_start_dt, r.event_end_dt) for r in df.collect()
    }


def expected(events) -> set[tuple]:
    return {(s, v, o, utc(a), utc(b)) for s, v, o, a, b in events}
