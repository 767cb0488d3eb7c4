"""Fixed dates for the predefined queries, so results do not depend on the run date."""

from datetime import date, datetime

from tillworks.operators.periods import DateRange, ReportRequest

AS_OF = datetime(2025, 6, 15)

REPORT_MONTH = DateRange(date(2024, 3, 1), date(2024, 3, 31))
MONTHLY_REPORT = ReportRequest("monthly", REPORT_MONTH)
WEEKLY_REPORT = ReportRequest(
    "weekly", DateRange(date(2024, 11, 18), date(2024, 11, 24))
)
PERIODIC_RANGE = DateRange(date(2024, 1, 10), date(2024, 12, 20))
ROLLING_RANGE = DateRange(date(2023, 1, 1), date(2025, 6, 14))

# Each model is trained on the orders before its cutoff.
REPEAT_ORDER_CUTOFF = datetime(2025, 3, 1)
RECOMMENDATION_CUTOFF = datetime(2025, 3, 1)
RETURN_RISK_CUTOFF = datetime(2025, 1, 1)
FORECAST_START = date(2025, 5, 18)
