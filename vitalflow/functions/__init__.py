"""Column -> Column functions: parsing, ages, codes and age bands."""

from vitalflow.functions.ages import age_at_observation, age_at_scoring, calendar_age, day_of
from vitalflow.functions.bands import band_bounded, band_open, indicator_columns
from vitalflow.functions.codes import feed_gender_from_training, training_gender_code
from vitalflow.functions.parsing import parse_date, parse_decimal, parse_timestamp, wall_clock_utc

__all__ = [
    "age_at_observation",
    "age_at_scoring",
    "band_bounded",
    "band_open",
    "calendar_age",
    "day_of",
    "feed_gender_from_training",
    "indicator_columns",
    "parse_date",
    "parse_decimal",
    "parse_timestamp",
    "training_gender_code",
    "wall_clock_utc",
]
