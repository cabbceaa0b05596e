"""Parameters of a beta study.

Every threshold the study applies lives here, with the customary value of
the weekly beta method as its default, so that a study can be rerun
with other rules without touching the operators.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class BetaParams:
    """Rules of one beta study run.

    Attributes:
        date_format: Spark pattern of the day/month/four-digit-year dates.
        min_price, max_price: prices must lie strictly between these bounds.
        start_date: first trade date kept, inclusive; ``None`` keeps all history.
        min_rows: a series needs at least this many clean rows (more than 50).
        min_stocks: a panel date needs this many priced stocks, benchmark excluded.
        horizons: look-back horizons in calendar years, longest first.
        weekdays: weekday anchors, Monday = 0 to Friday = 4.
        strict: apply the two-pass 7-day cadence rule to the weekly samples.
        step_days: the cadence step of the strict rule.
        min_return, max_return: a return outside (min_return, max_return) removes its date.
        zero_eps: an absolute return below this counts as zero.
        max_zero_share: a date with more than this share of flat stocks is stale.
        min_obs: a sample needs at least this many usable return dates.
        method: estimator of the fits, 'ols' (least squares) or 'moments'.
        p_mode: p-values of the fits, 'student_t' or 'threshold'.
        se_ddof: divisor offset of the slope standard error (0 gives SSE/n, 2 the textbook SSE/(n-2)).
        horizon_weights: weight of each horizon beta in the weighted beta.
        blend_weights: target weight of each recommended blend, in report order.
        recommended: the blend marked as the recommendation.
        bins: bins of the peer histogram.
    """

    date_format: str = "d/M/yyyy"
    min_price: float = 0.0
    max_price: float = 1_000_000.0
    start_date: dt.date | None = dt.date(2015, 1, 1)
    min_rows: int = 51
    min_stocks: int = 5
    horizons: tuple[int, ...] = (10, 5, 3)
    weekdays: tuple[int, ...] = (0, 1, 2, 3, 4)
    strict: bool = True
    step_days: int = 7
    min_return: float = -0.5
    max_return: float = 1.0
    zero_eps: float = 0.0001
    max_zero_share: float = 0.5
    min_obs: int = 20
    method: str = "ols"
    p_mode: str = "student_t"
    se_ddof: int = 0
    # Horizon weights of the weighted beta: 10 years 25%, 5 years 25%, 3 years 50%.
    horizon_weights: tuple[tuple[int, float], ...] = ((10, 0.25), (5, 0.25), (3, 0.5))
    # Recommended blends and their target weights, in report order.
    blend_weights: tuple[tuple[str, float], ...] = field(
        default=(
            ("target_specific", 1.0),
            ("pure_industry_mean", 0.0),
            ("blended_70_30", 0.7),
            ("blended_60_40", 0.6),
            ("blended_80_20", 0.8),
        )
    )
    recommended: str = "blended_70_30"
    bins: int = 6

    def with_(self, **changes) -> "BetaParams":
        """Return a copy with some parameters changed."""
        return replace(self, **changes)

    def with_horizons(self, *weights: tuple[int, float]) -> "BetaParams":
        """Return a copy with other (years, weight) horizons, longest first."""
        return self.with_(horizons=tuple(years for years, _ in weights), horizon_weights=weights)


DEFAULT_PARAMS = BetaParams()
