"""Column expressions used across the jobs; all run inside the JVM."""

from daybook.functions.time import (
    DEVICE_EPOCH_OFFSET, epoch_to_timestamp, month_end, parse_mdy_date, seconds_to_timestamp, utc_date, utc_instant, utc_timestamp,
    week_ending_monday,
)
from daybook.functions.numbers import number_text_problem, parse_number, strip_ws
from daybook.functions.jsonish import json_value, list_literal_items
from daybook.functions.tags import GENERIC_TAGS, clean_tags
from daybook.functions.geo import dms_to_degrees
from daybook.functions.binary import image_base64
