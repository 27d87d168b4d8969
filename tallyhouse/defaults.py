"""Default dates for the predefined queries.

They describe one nightly run: extracts from the end of 2024 are loaded into a warehouse that was
last loaded in mid-December. The jobs themselves always take their dates as arguments.
"""

from datetime import date, datetime

RUN_TIME = datetime(2025, 1, 1, 3)
LAST_LOAD_DATE = date(2024, 12, 16)
LAST_REFRESH_DATE = date(2024, 12, 9)
REFRESH_TIMES = (*(datetime(2024, month, 1, 3) for month in (10, 11, 12)), RUN_TIME)
TRAINING_CUTOFF = date(2024, 7, 1)
FORECAST_DATE = date(2024, 9, 1)
DEMAND_FROM = date(2023, 12, 1)
INACTIVE_BEFORE = date(2023, 1, 1)
