"""Column names and types for the college dataset."""

# Numeric columns and their types, in CSV column order.
MEASURE_TYPES = {
    "apps": "int",
    "accept": "int",
    "enroll": "int",
    "top10perc": "int",
    "outstate": "int",
    "room_board": "int",
    "books": "int",
    "personal": "int",
    "phd": "int",
    "terminal": "int",
    "s_f_ratio": "double",
    "expend": "int",
    "grad_rate": "int",
}
MEASURES = list(MEASURE_TYPES)
CATEGORIES = ("private", "district")

# These names override the CSV header, where the first column name is blank and some others contain dots.
CSV_TYPES = {"college": "string", "private": "string", **MEASURE_TYPES}
