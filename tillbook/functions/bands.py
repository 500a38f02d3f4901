"""Time-of-day and rating bands used in customer reports."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, when

# Band lower bounds and dashboard labels. The numeric prefixes set the labels' sort order.
AFTERNOON_START_HOUR = 12
EVENING_START_HOUR = 17
MORNING = "1. Morning (before 12pm)"
AFTERNOON = "2. Afternoon (12-5pm)"
EVENING = "3. Evening (after 5pm)"

MIN_MEDIUM_RATING = 6
MIN_HIGH_RATING = 8
LOW = "1. Low (below 6)"
MEDIUM = "2. Medium (6-8)"
HIGH = "3. High (8+)"

# Minimum row count for a group's mean to be considered reliable.
MIN_SAMPLE_SIZE = 30


def time_of_day(hour: Column) -> Column:
    """Map an hour to its time-of-day label. Null hours default to evening."""
    labels_by_hour = (
        [MORNING] * AFTERNOON_START_HOUR
        + [AFTERNOON] * (EVENING_START_HOUR - AFTERNOON_START_HOUR)
        + [EVENING] * (24 - EVENING_START_HOUR)
    )
    return coalesce(get(lit(labels_by_hour), hour), lit(EVENING))


def rating_tier(rating: Column) -> Column:
    """Map a rating to its tier label. Null ratings default to high."""
    return (
        when(rating < MIN_MEDIUM_RATING, LOW)
        .when(rating < MIN_HIGH_RATING, MEDIUM)
        .otherwise(HIGH)
    )
