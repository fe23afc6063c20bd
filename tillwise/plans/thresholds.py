"""Business thresholds shared across jobs."""

from datetime import datetime

# Thresholds on freight as a percentage of price, for monitoring, review and repricing.
FREIGHT_WATCH_PCT = 20
FREIGHT_FLAG_PCT = 25
FREIGHT_ADJUST_PCT = 30

# Minimum mean review scores for the good and fair ratings.
GOOD_SCORE = 4.0
FAIR_SCORE = 3.5

# Lower bound for proposed prices.
MIN_PRICE = 0.01

# Default reference time. A fixed value instead of the system clock keeps reruns deterministic.
AS_OF = datetime(2025, 1, 1)

# Default start of the holdout period, used for model evaluation and excluded from training.
HOLDOUT_START = datetime(2024, 10, 1)
