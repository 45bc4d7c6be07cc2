"""Default locations, dates and sizes for the named queries."""

from __future__ import annotations

from datetime import date

from tripmart.period import Period
from tripmart.reporting.suite import ReportSettings

MONTH = Period.month(2025, 7)
PREVIOUS_MONTH = Period.month(2025, 6)
SUMMER = Period(date(2025, 6, 1), date(2025, 8, 31))
SURGE_PERIOD = Period(date(2025, 7, 1), date(2025, 8, 31))

REPORTS = ReportSettings(
    period=MONTH,
    borough="Corvane",
    drill_day=date(2025, 7, 10),
    drill_location=("Quellhaven", "Halvermere Airport", "Airports"),
)
REQUESTED_BOROUGHS = ("corvane", "BRINMOOR", "Nowhere")
COMPARED_BOROUGHS = ("Brinmoor", "Corvane", "Quellhaven")
ZONE_REVENUE_PARAMS = {"zone": "Côte d'Évrenne", "since": 20250701, "min_miles": 1.5}

SAMPLE_TRIPS = 15_000
SEED = 42

FIRST_SCORED_DAY = date(2025, 8, 1)
FORECAST_HISTORY = Period(date(2025, 6, 1), date(2025, 8, 17))
FORECAST_HORIZON = Period(date(2025, 8, 18), date(2025, 8, 31))
