"""Business constants. Timestamps are timezone-naive and interpreted as UTC."""

from datetime import datetime, timedelta
from decimal import Decimal

# Timestamp of the database export, used as the default as-of time by every job that needs one.
EXPORT_TIME = datetime(2025, 1, 1)

# Cache TTLs, measured from login for sessions, the last update for carts, and build time for rankings.
SESSION_TTL = timedelta(seconds=180)
CART_TTL = timedelta(seconds=180)
RANKING_TTL = timedelta(seconds=3600)

# Size of the best-seller ranking, and the number of entries returned when a request specifies no limit.
RANKING_SIZE = 100
DEFAULT_LIST_LENGTH = 10

# Order value that earns one loyalty point.
AMOUNT_PER_POINT = 10_000

# Maximum value that a price or fee column can hold.
MAX_PRICE = Decimal("99999999.99")

# A log record is late when its ingestion time exceeds its event time by more than this.
LATE_ARRIVAL_THRESHOLD = timedelta(hours=1)
