"""Parameters and column names of the hedge model."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, get_args

from tenorline.errors import InputError

GammaMode = Literal["segment", "direct"]

LIABILITY = "Liability"
BOND = "Bond"
BANK = "Bank"

# Maps each hedge program to its holding class.
PROGRAM_HOLDINGS = {
    "GH_01": LIABILITY,
    "GH_02": BOND,
    "GH_09": BOND,
    "GH_14": BOND,
    "MB_01": BANK,
}

# Every stage includes the quarter end column, so one plan can process any number of quarters.
QUARTER_COLUMN = "quarter_end"
CURRENCY_COLUMN = "security_currency"
BOOK_KEY = ("program_code", "legal_id", CURRENCY_COLUMN)
# Losses are reported per holding: books grouped by currency, holding class, portfolio and legal entity.
HOLDING_KEY = (CURRENCY_COLUMN, "asset_holding", "portfolio", "legal_id")

# Maps each holding class to its first-order loss column.
LINEAR_MEASURES = {
    LIABILITY: "losses_liab_no_gamma",
    BOND: "losses_ha_bond",
    BANK: "losses_bank",
}
COMPONENT_COLUMNS = (
    "losses_liab_no_gamma",
    "losses_liab_with_gamma",
    "losses_ha_bond",
    "losses_bank",
)
# Reported measures: "liab_with_gamma" is the gamma term only, "ha_liab" sums both liability terms, "ha" is the total.
MEASURES = {
    name: f"losses_{name}"
    for name in ("liab_no_gamma", "liab_with_gamma", "ha_liab", "ha_bond", "bank", "ha")
}


@dataclass(frozen=True)
class HedgeSettings:
    """Hedge model parameters.

    Attributes:
        base_currency: reporting currency, the only one whose FX rate defaults to 1.
        fallback_currency: currency whose shocks are used for currencies that have none.
        holdings: holding class by program code; other programs appear in exposures but are not priced.
        tenor_places: decimal places to which tenors in years are rounded for matching.
        loss_multiplier: basis points per unit of shock, as shocks are in percentage points.
        gamma_multiplier: coefficient of the second-order term.
        default_gamma: gamma used when a portfolio and currency have none.
        confidence: confidence level of the reported percentile.
        gamma_mode: whether gamma rows are keyed by portfolio segment (``segment``) or by portfolio (``direct``).
        gamma_by_currency: false if the gamma table has no currencies, in which case its values apply to all of them.
    """

    base_currency: str = "CAD"
    fallback_currency: str = "USD"
    holdings: Mapping[str, str] = field(default_factory=PROGRAM_HOLDINGS.copy)
    tenor_places: int = 6
    loss_multiplier: float = 100.0
    gamma_multiplier: float = 0.5
    default_gamma: float = 0.0
    confidence: float = 0.95
    gamma_mode: GammaMode = "segment"
    gamma_by_currency: bool = True

    def __post_init__(self):
        if not 0 < self.confidence <= 1:
            raise InputError(
                f"The confidence must be above 0 and at most 1, not {self.confidence}"
            )
        if self.gamma_mode not in get_args(GammaMode):
            raise InputError(
                f"The gamma mode must be segment or direct, not {self.gamma_mode!r}"
            )
        if unknown_classes := set(self.holdings.values()) - set(LINEAR_MEASURES):
            raise InputError(f"Unknown holding classes {sorted(unknown_classes)}")
