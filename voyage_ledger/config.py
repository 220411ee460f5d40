"""Business parameters with their default values.

All of them are plain data so a caller can pass different values to the
operators that use them.
"""

from __future__ import annotations

import datetime as _dt

# Tokens that mean "no value" once a text cell is trimmed and lower-cased.
MISSING_TOKENS = ("", "na", "n/a", "null", "none")

# Static conversion rates to US dollars per unit of local currency.
FX_RATES_TO_USD = {"USD": "1.0", "EUR": "1.07", "AED": "0.27", "SGD": "0.74"}

# Fill value for a missing discharge port, country, region or port-call port:
# the cargo went ship to ship.
STS = "STS"

# Canonical fleet names: the company prefix and the abbreviations used in the
# commercial tracker, mapped to the hull name that follows the prefix.
FLEET_PREFIX = "Nord"
VESSEL_ABBREVIATIONS = {
    "STR": "Star",
    "POL": "Polaris",
    "HRZ": "Horizon",
    "APX": "Apex",
    "Merdian": "Meridian",
}

# Position-to-voyage match weights and the score needed to link.
MATCH_WEIGHTS = {
    "charterer": 25,
    "vessel": 25,
    "load_port": 15,
    "discharge_port": 15,
    "grade": 10,
    "quantity": 10,
}
MATCH_THRESHOLD = 85
QUANTITY_TOLERANCE = 0.02

# Share of a claimed amount assumed when a laytime amount has to be imputed
# from an open (not yet agreed) demurrage claim.
OPEN_CLAIM_FACTOR = 0.72

# Open-position rows allowed to stay without a voyage reference.
MAX_UNLINKED_POSITIONS = 42

# Money reconciliation tolerance per voyage, in US dollars.
RECONCILE_TOLERANCE_USD = 1.00

# Default report selection.
REPORT_START = _dt.date(2022, 1, 1)
REPORT_END = _dt.date(2024, 12, 31)
REPORT_TCE_LOW = -100_000.0
REPORT_TCE_HIGH = 300_000.0
# Daily TCE trend is offered only for selections of at most this many days.
DAILY_TREND_MAX_DAYS = 100

# Workbook sheets: header markers and the labels read from each sheet.
OPEN_POSITIONS_SHEET = "Open Positions"
OPEN_POSITIONS_MARKERS = ("voy ref (erp)",)
OPEN_POSITIONS_LABELS = {
    "vessel": "vessel_raw",
    "voy ref (erp)": "voy_ref",
    "charterer": "charterer",
    "load port": "load_port",
    "disch port": "disch_port",
    "grade": "grade",
    "qty (mt)": "qty_mt",
    "ws rate": "ws_rate",
    "est. tce ($/d)": "est_tce_usd_day",
    "status": "status",
    "notes / internal ref": "notes",
}
CLAIMS_SHEET = "Demurrage Claims"
CLAIMS_MARKERS = ("voy ref", "claimed (usd)")
CLAIMS_LABELS = {
    "voy ref": "voy_ref",
    "vessel": "vessel",
    "counterparty": "counterparty",
    "type": "claim_type",
    "claimed (usd)": "claimed_usd",
    "agreed (usd)": "agreed_usd",
    "status": "status",
    "days outstanding": "days_outstanding",
}
BUDGET_SHEET = "Bunker Budget"
BUDGET_MARKERS = ("voyage id", "budget mt")
BUDGET_LABELS = {
    "voyage id": "voyage_id",
    "vessel": "vessel",
    "grade": "grade",
    "budget mt": "budget_mt",
    "budget $/mt": "budget_usd_per_mt",
    "actual mt": "actual_mt",
    "actual $/mt": "actual_usd_per_mt",
    "variance $": "variance_usd",
}

# Invoice ageing.
INVOICE_AGING_AS_OF = _dt.date(2025, 1, 31)
