"""Default business settings, used by jobs when the caller does not override them."""

from datetime import date

# The first day the shop took orders; weekly windows are aligned to this date.
HISTORY_START = date(2021, 2, 1)

# Jobs never read the system clock, so a rerun loads the same days. Schedulers pass their own run date.
RUN_DATE = date(2024, 12, 28)

STORES = ("alfa", "beta", "gama")
MAIN_STORE = "alfa"

# Train/test split dates: models are trained on earlier days and evaluated on later ones.
MODEL_CUTOFF = date(2024, 7, 1)
FORECAST_START = date(2024, 9, 2)
