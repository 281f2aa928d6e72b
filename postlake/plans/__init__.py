"""Built-in queries. Each takes a SparkSession and an export directory, and returns a DataFrame.

Queries write to shared scratch space and never modify the export. Date parameters are keyword
arguments with fixed defaults, so results for a given export do not depend on the current date.
"""

import datetime as dt

DEFAULT_RUN_DATE = dt.date(2024, 3, 20)
