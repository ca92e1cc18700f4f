"""Default date parameters for jobs.

Jobs never derive the reporting date from the system clock, which keeps runs reproducible.
"""

from datetime import date, datetime

# As-of date for invoice ageing and reporting periods.
TODAY = date(2025, 6, 30)

# Rows fetched before this timestamp are historical; incremental runs process rows fetched at or after it.
CUTOVER = datetime(2025, 4, 1)
