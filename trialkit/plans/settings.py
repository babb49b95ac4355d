"""Defaults shared by the jobs."""

import datetime

# Day against which "future" dates and ages in days are measured, unless a job is given another.
REFERENCE_DATE = datetime.date(2026, 2, 19)

# Start of the year whose dates the date check reports separately.
YEAR_2026 = datetime.date(2026, 1, 1)
