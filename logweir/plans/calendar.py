"""Dates for the three-week reporting period of the predefined jobs. All times are UTC."""

from datetime import date, datetime

FIRST_WEEK = datetime(2024, 2, 19)
SECOND_WEEK = datetime(2024, 2, 26)
SUBMIT_TIME = datetime(2024, 3, 1, 12)
THIRD_WEEK = datetime(2024, 3, 4)
NOW = datetime(2024, 3, 11)
TODAY = date(2024, 3, 10)
