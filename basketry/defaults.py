"""Default parameters and column names shared across jobs."""

YEARS = (2020, 2021, 2022, 2023, 2024, 2025)
BASE_YEAR = 2020

# Grouping keys. Each basket, delivery or series is processed independently.
BASKET_KEYS = ("basket_id",)
DELIVERY_KEYS = ("delivery_id",)
SERIES = ("series_id",)

INDEX_COLUMNS = ("index_fixed", "index_chain")
LEVEL_COLUMNS = (*INDEX_COLUMNS, "official_index")
GROWTH_COLUMN_BY_LEVEL = {
    "index_fixed": "yoy_fixed",
    "index_chain": "yoy_chain",
    "official_index": "yoy_official",
}

# Levels and rates that differ by less than this are treated as equal.
TOLERANCE = 1e-9
