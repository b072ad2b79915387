"""The raw 1 s gateway feed: readable points, role names and exact copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.functions.times import parse_feed_time
from dosewise.sources.tables import FEED_ROLES, FEED_TAGS

ROLE_TAGS = tuple(FEED_ROLES[t] for t in FEED_TAGS)


def with_event_time(feed: DataFrame) -> DataFrame:
    """Adds ``ts``: the ``time`` text read as UTC, NULL when unreadable.

    Taken from an array of one, so that the text is read once however many
    later columns and filters use the time.
    """
    return feed.select("*", F.explode(F.array(parse_feed_time("time"))).alias("ts"))


def readable_points(feed: DataFrame) -> DataFrame:
    """Points whose time text is readable, with ``ts`` added."""
    return with_event_time(feed).where(F.col("ts").isNotNull())


def distinct_points(points: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Exact copies (same unit, time text and tag values) count once.

    ``extra_keys`` are columns derived from those (such as the bucket label)
    that the input is already partitioned by.
    """
    return points.dropDuplicates(["unit_id", "time", *FEED_TAGS, *extra_keys])


def with_roles(points: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Tags renamed to their roles (o2, hz, temp_in, temp_out, nox, ai, act_status)."""
    return points.select(
        "unit_id", "ts", *keep, *[F.col(tag).alias(FEED_ROLES[tag]) for tag in FEED_TAGS]
    )
