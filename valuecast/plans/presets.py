"""Named windows, activity sources and the betting-site column names.

Column names of the delivered tables appear here and in the job modules
only; operators take them as arguments.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

ENTITY = "client_id"
HOUR = "timestamp_hour"


@dataclass(frozen=True)
class Window:
    """A fixed-length look-back or look-around window."""
    name: str
    length: timedelta


def _days(n: float) -> timedelta:
    return timedelta(days=n)


# Calendar models: trailing windows that end just before each cutoff.
CALENDAR_WINDOWS = (
    Window("3_hours", timedelta(hours=3)),
    Window("12_hours", timedelta(hours=12)),
    Window("1_day", _days(1)),
    Window("2_days", _days(2)),
    Window("1_week", _days(7)),
    Window("1_month", _days(30)),
    Window("2_month", _days(60)),
)

# Early-life models: windows that end at the prediction time.
EARLY_LIFE_WINDOWS = (
    Window("1_day", _days(1)),
    Window("2_days", _days(2)),
    Window("1_week", _days(7)),
    Window("2_weeks", _days(14)),
    Window("1_month", _days(30)),
    Window("6_weeks", _days(42)),
    Window("2_month", _days(60)),
)

# As-of snapshots: long look-back windows with no upper bound.
LONG_WINDOWS = (
    Window("last_week", _days(7)),
    Window("last_3_weeks", _days(21)),
    Window("last_2_months", _days(60)),
    Window("last_half_year", _days(182)),
    Window("last_year", _days(365)),
    Window("last_2_years", _days(730)),
)

# Weekly cutoff grid of the calendar backfill.
BACKFILL_START = datetime(2020, 1, 1, tzinfo=timezone.utc)
BACKFILL_END = datetime(2023, 6, 1, tzinfo=timezone.utc)
BACKFILL_STEP = _days(7)
DEFAULT_CUTOFF = datetime(2023, 6, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Source:
    """An activity table: its entity and time columns and what to leave out
    of the automatic aggregation spec."""
    name: str
    table: str
    time_col: str = HOUR
    exclude: tuple[str, ...] = ()
    segments: tuple[tuple[str, str, bool], ...] = ()
    prefix: str = ""


FINANCE = Source(
    "finance", "finance_hourly",
    exclude=("client_id", "timestamp_hour", "partner_id", "currency_id"),
    prefix="fin_")
BETS = Source(
    "bets", "sportsbook_bets",
    exclude=("client_id", "timestamp_hour", "report_dts", "partner_id",
             "source_name", "bet_type_name", "currency_id"),
    prefix="bet_")
SELECTIONS = Source(
    "selections", "bet_selections",
    exclude=("client_id", "timestamp_hour", "partner_id", "source_name",
             "bet_type_name", "currency_id"),
    prefix="sel_")
CASINO_FLAGS = ("is_bonus", "is_rake_transaction", "is_calculated",
                "is_rollbacked", "is_tournament_transaction")
CASINO = Source(
    "casino", "casino_spins",
    exclude=("client_id", "timestamp_hour", "casino_player_id", "partner_id",
             "currency_id", "game_id", "provider_id", "product_id",
             "bonus_id", "tournament_id", "tournament_partner_id")
    + CASINO_FLAGS,
    segments=(("is_bonus_true", "is_bonus", True),
              ("is_bonus_false", "is_bonus", False),
              ("is_rake_transaction_true", "is_rake_transaction", True),
              ("is_rake_transaction_false", "is_rake_transaction", False)),
    prefix="cas_")
ACTIVITY_SOURCES = (FINANCE, BETS, SELECTIONS, CASINO)

SESSION_TABLE = "client_sessions"
SESSION_CATEGORICALS = ("device_id", "product", "login_type", "logout_source")
DIMENSION_TABLE = "client_details"
DIMENSION_KEY = "id"

# Player attributes that feed models as categories; the rest of the
# dimension is identifiers or free text.
DIMENSION_CATEGORIES = ("client_gender", "language", "status_name", "region")
DIMENSION_NUMBERS = ("age", "status", "sportsbook_profile_id")
DIMENSION_FLAGS = ("is_verified",)

# Attributes that models take as categories, and columns they never take: ids,
# descriptive text, and flags that hold today's state instead of that at
# prediction time.
MODEL_CATEGORIES = ("client_gender", "region", "product", "login_type",
                    "logout_source")
NOT_MODEL_INPUTS = ("sportsbook_profile_id", "status", "is_verified",
                    "status_name", "language")

# Model decision thresholds above this are the high-precision setting.
HIGH_PRECISION_ABOVE = 0.2

FINANCE_MEASURES = (
    ("deposit", "deposit_amount_eur"),
    ("withdrawal", "withdrawal_amount_eur"),
    ("paid_bonus", "paid_bonus_amount_eur"),
    ("cashback", "cashback_bonus_amount_eur"),
)


@dataclass(frozen=True)
class Horizon:
    """An early-life model: anchor milestone and offset to prediction."""
    model: str
    anchor: str
    offset_days: int
    thresholds: tuple[float, ...] = field(default=())
