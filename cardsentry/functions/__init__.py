"""Column expressions shared by the jobs; all are built-in Spark functions."""

from cardsentry.functions.postcode import postcode_key
from cardsentry.functions.timeparse import day_first_ts, is_day_first
from cardsentry.functions.geo import great_circle_km, travel_kmh, KM_PER_DEGREE
from cardsentry.functions.cells import cell_int, cell_double, cell_text, cell_time
from cardsentry.functions.labels import clean_label

__all__ = [
    "postcode_key", "day_first_ts", "is_day_first", "great_circle_km", "travel_kmh",
    "KM_PER_DEGREE", "cell_int", "cell_double", "cell_text", "cell_time", "clean_label",
]
