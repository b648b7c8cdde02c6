"""Default parameters for the standard reports.

Queries use these when an argument is omitted. Dates are pinned rather than read from the system clock,
so results are reproducible; scheduled runs pass ``Lookback.ending_today()``.
"""

from datetime import UTC, date, datetime

from pegflow.config import Load, Lookback, Scope

WINDOW = Lookback(as_of=date(2025, 3, 31), days=30)

HOLDER_SYMBOL = "ORVD"

# Hold out the last complete week of the window to evaluate the forecast.
FORECAST_TRAINED_THROUGH = date(2025, 3, 23)

SCOPE = Scope(
    start=date(2025, 3, 8),
    end=date(2025, 3, 28),
    symbols=("ORVD", "QLRS"),
    segment="EOAs",
)

# Symbol filters to compute range estimates for; an empty tuple means all symbols.
SYMBOL_CHOICES = ((), SCOPE.symbols)

_SECOND_LOAD_START = datetime(2025, 3, 20, tzinfo=UTC)
_THIRD_LOAD_START = datetime(2025, 3, 29, tzinfo=UTC)
LOADS = (
    Load(1, Lookback(date(2025, 3, 19)), before=_SECOND_LOAD_START),
    Load(
        2,
        Lookback(date(2025, 3, 28)),
        since=_SECOND_LOAD_START,
        before=_THIRD_LOAD_START,
    ),
    Load(3, WINDOW, since=_THIRD_LOAD_START),
)

# Full rebuilds: one from the first load only, and one from all data.
REBUILDS = (LOADS[0], Load(2, WINDOW))
