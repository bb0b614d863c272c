"""Business constants of the cohort-economics jobs.

Every value here is a default that a caller can override through the job
parameters; nothing reads the clock. Dates are the first day of a month unless
named otherwise.
"""

from __future__ import annotations

import datetime as dt

# Reference day of a run ("today"); M is the first day of its month.
AS_OF = dt.date(2024, 10, 15)

# Cohort month whose acquisition target the targets job reports.
TARGET_MONTH = dt.date(2024, 9, 1)

# Reservations created at or after this instant are banded with the new thresholds.
RISK_CUTOVER = "2023-04-19 18:28:00"

# Risk bin labels, from the safest band to the riskiest; NA is a real bin for a missing score.
RISK_BINS = ("A1", "A2", "A3", "B", "C", "D", "E")
TOP_BIN = "F"
MISSING_BIN = "NA"
LOW_RISK_BINS = ("A1", "A2", "A3")
ALL_BINS = RISK_BINS + (TOP_BIN, MISSING_BIN)

# Upper bounds of A1..E before the cutover (score strictly below the bound).
BOUNDS_BEFORE = (0.01, 0.02, 0.03, 0.06, 0.09, 0.12, 0.18)

# Upper bounds of A1..E after the cutover, per scheme, with "<=" or "<" per bound.
BOUNDS_AFTER = {
    "cost": ((0.0033, "le"), (0.0075, "le"), (0.0135, "le"), (0.0315, "le"),
             (0.05, "le"), (0.07, "le"), (0.10, "le")),
    "profit": ((0.0045, "le"), (0.009, "le"), (0.0135, "le"), (0.0315, "le"),
               (0.05, "le"), (0.07, "le"), (0.10, "le")),
    "mix": ((0.0033, "lt"), (0.0075, "lt"), (0.0135, "lt"), (0.0315, "le"),
            (0.05, "le"), (0.07, "le"), (0.10, "le")),
}

# Reservation statuses that mean a cancelled trip.
CANCELLED_STATUSES = (2, 11)

# Platforms known to the cost and mix segments; anything else is 'Undefined'.
KNOWN_PLATFORMS = ("Android native", "Desktop web", "iOS native", "Mobile web")
UNDEFINED_PLATFORM = "Undefined"

# Countries of the paid-days forecast and the pooling of Australian Google channels.
LAUNCH_COUNTRIES = ("US", "GB", "CA", "AU")
AU_CHANNEL_POOLING = {
    "Google_Desktop": "Google",
    "Google_Mobile": "Google",
    "Google_Desktop_Brand": "Google_Brand",
    "Google_Mobile_Brand": "Google_Brand",
}
UNATTRIBUTED_CHANNEL = "Unknown"
SESSION_SIGNUP_CHANNEL = "Apple_Brand"

# Free (unpaid) channels, pooled as 'all free' in cost segments and left out of the mix.
FREE_CHANNELS = ("Free_Google", "Free_Microsoft", "Free_Other")

# Channels whose cohorts only count from their launch month (cost jobs match the exact name).
CHANNEL_LAUNCHES = {"Tiktok": dt.date(2022, 7, 1)}

# Channels of the acquisition-target report (the "payback" channels).
PAYBACK_CHANNELS = (
    "Apple", "Apple_Brand", "Google_Desktop", "Google_Desktop_Brand", "Google_Mobile",
    "Google_Mobile_Brand", "Kayak_Desktop", "Kayak_Desktop_Core", "Kayak_Mobile_Core",
    "Mediaalpha", "Expedia", "Microsoft_Desktop", "Microsoft_Desktop_Brand", "Reddit", "Moloco",
    "Kayak_Desktop_Compare", "Google_Pmax", "Kayak_Desktop_Carousel", "Kayak_Mobile_Carousel",
    "Kayak_Afterclick", "Facebook/IG_App", "Facebook/IG_Web",
)

# Paid channels of the profit triangle (US attribution rows of these channels only).
PROFIT_CHANNELS = (
    "Apple", "Google_Desktop", "Google_Desktop_Brand", "Google_Discovery", "Google_Mobile",
    "Google_Mobile_Brand", "Google_UAC_Android", "Kayak_Desktop", "Kayak_Desktop_Core",
    "Kayak_Mobile_Core", "Mediaalpha", "Expedia", "Microsoft_Desktop", "Microsoft_Desktop_Brand",
    "Microsoft_Mobile", "Microsoft_Mobile_Brand", "Kayak_Desktop_Front_Door",
    "Kayak_Desktop_Compare", "Google_Pmax", "Kayak_Desktop_Carousel", "Kayak_Mobile_Carousel",
    "Kayak_Mobile", "Kayak_Afterclick",
)
# Halo given to session-credited signups in the profit triangle.
SESSION_SIGNUP_HALO = 0.415
# First cohort month of the profit triangle.
PROFIT_FIRST_COHORT = dt.date(2016, 1, 1)

# Channels reported by the projection-inputs job.
PROJECTION_CHANNELS = (
    "Apple", "Google_Desktop", "Google_Desktop_Brand", "Google_Discovery", "Google_Mobile",
    "Google_Mobile_Brand", "Google_UAC_Android", "Kayak_Desktop", "Kayak_Desktop_Core",
    "Kayak_Mobile_Core", "Mediaalpha", "Expedia", "Microsoft_Desktop", "Microsoft_Desktop_Brand",
    "Microsoft_Mobile", "Microsoft_Mobile_Brand", "Kayak_Desktop_Front_Door",
    "Kayak_Desktop_Compare", "Google_Pmax", "Kayak_Desktop_Carousel", "Kayak_Mobile_Carousel",
    "Kayak_Mobile", "Kayak_Afterclick", "Facebook/IG_App", "Facebook/IG_Web",
)

# Cost segment of a channel: the pool whose trailing cost rates it borrows ('all paid' otherwise).
COST_SEGMENT_MAP = {
    "Google_Desktop": "Google_Desktop",
    "Google_Mobile": "Google_Mobile",
    "Google_UAC_Android": "all app", "Google_UAC_iOS": "all app",
    "Kayak_Desktop_Core": "all desktop",
    "Free_Google": "all free", "Free_Microsoft": "all free", "Free_Other": "all free",
    "Google_Discovery": "all desktop", "Microsoft_Desktop": "all desktop",
    "Kayak_Desktop_Front_Door": "all desktop", "Kayak_Desktop_Compare": "all desktop",
    "Kayak_Desktop": "all desktop", "Google_Desktop_Brand": "all desktop",
    "Autorental_Desktop": "all desktop",
    "Microsoft_Mobile": "all mobile", "Google_Mobile_Brand": "all mobile",
    "Kayak_Mobile_Core": "all mobile", "Autorental_Mobile": "all mobile",
    "Kayak_Mobile": "all mobile", "Hopper": "all mobile", "Kayak_Mobile_Front_Door": "all mobile",
    "Kayak_Carousel": "all web", "Delta": "all web", "Capital_One": "all web",
    "Mediaalpha": "all web", "Expedia": "all web",
    "Tiktok": "all app", "Apple": "all app", "Snapchat": "all app",
}

# Mix segment of a channel: the pool whose risk mix it follows ('all paid' otherwise).
MIX_SEGMENT_MAP = {
    "Google_UAC_Android": "all app", "Google_UAC_iOS": "all app", "Tiktok": "all app",
    "Apple": "all app", "Snapchat": "all app",
    "Google_Discovery": "all desktop", "Microsoft_Desktop": "all desktop",
    "Kayak_Desktop_Front_Door": "all desktop", "Kayak_Desktop_Compare": "all desktop",
    "Kayak_Desktop": "all desktop", "Google_Desktop_Brand": "all desktop",
    "Autorental_Desktop": "all desktop", "Google_Desktop": "all desktop",
    "Kayak_Desktop_Core": "all desktop",
    "Microsoft_Mobile": "all mobile", "Google_Mobile_Brand": "all mobile",
    "Kayak_Mobile_Core": "all mobile", "Autorental_Mobile": "all mobile",
    "Kayak_Mobile": "all mobile", "Hopper": "all mobile", "Kayak_Mobile_Front_Door": "all mobile",
    "Google_Mobile": "all mobile",
}
DEFAULT_SEGMENT = "all paid"

# Platform segments of the cost rollups and the low-risk share.
PLATFORM_SEGMENTS = {
    "Desktop web": ("all desktop", "all web"),
    "Mobile web": ("all mobile", "all web"),
    "Android native": ("all android", "all app"),
    "iOS native": ("all ios", "all app"),
}

# Seasonal factor of paid days per signup by calendar month, January to December.
SEASONAL_FACTORS = (0.93, 0.92, 1.00, 1.07, 1.07, 1.02, 1.06, 1.10, 1.06, 0.95, 0.92, 0.93)

# Share of net revenue kept as contribution before costs (2% goes to processing).
NET_REVENUE_KEEP = 0.98

# Age buckets: 30 days for actuals, 28 days for model predictions.
ACTUAL_BUCKET_DAYS = 30
MODEL_BUCKET_DAYS = 28

# Predictions count only when made this many days after signup (inclusive).
PREDICTION_AGE_DAYS = (30, 60)

# Activation-model snapshot days that were dated one day late (moved to the month end before).
ACTIVATION_LATE_SNAPSHOTS = (dt.date(2021, 10, 1), dt.date(2023, 9, 1))

# Horizons of the curves and the cohort triangle.
CONVOLUTION_HORIZON = 24
TARGET_HORIZON = 12
TRIANGLE_INCREMENTS = 60

# First trip months counted by the cost and mix actuals.
FIRST_TRIP_MONTH = dt.date(2017, 1, 1)
# First month of the trailing cost rates and the window of trip-end months they pool (m-11..m-4).
RATES_FIRST_MONTH = dt.date(2018, 1, 1)
RATES_LAGS = tuple(range(4, 12))
# First trip month of the low-risk share and the years the seasonality index trains on.
LOW_RISK_FIRST_MONTH = dt.date(2022, 1, 1)
SEASONALITY_FIRST_MONTH = dt.date(2023, 1, 1)

# Size of the notional next-month cohort of the paid-days forecast.
NOTIONAL_COHORT_SIGNUPS = 1000
# Cohort without a model (skipped by the paid-days forecast).
COHORT_WITHOUT_MODEL = dt.date(2023, 6, 1)
