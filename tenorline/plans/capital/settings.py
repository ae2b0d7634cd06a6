"""Parameters, labels and column names for the capital forecast."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, get_args

from tenorline.errors import InputError
from tenorline.operators.interpolate import Boundary, Extrapolation
from tenorline.operators.ordered import DecumulationMethod

WingDivisor = Literal["as_written", "matched"]
# Coefficient of the 100 bp total in each wing divisor.
WING_FACTORS = {"as_written": 2, "matched": 3}

# Grain of the capital output. The tax indicator and components are constant, so SERIES_KEY is also a unique key.
REPORTING_KEY = (
    "country_name",
    "portfolio",
    "tax_indicator_name",
    "balance_sheet_component_name",
    "ifrs_earnings_component_name",
    "currency_code",
    "product_type",
)
SERIES_KEY = ("country_name", "portfolio", "currency_code", "product_type")
# Sensitivities are reported per GROUP_KEY but delivered per country and portfolio, regardless of currency and product.
GROUP_KEY = (*REPORTING_KEY, "forecast_type", "model_input")
PORTFOLIO_KEY = ("country_name", "portfolio")
MODEL_INPUT_KEY = (*PORTFOLIO_KEY, "model_input")

# File name substring that identifies each sensitivity delivery.
DELIVERIES = {1: "part 1", 2: "part 2"}

TAX_INDICATOR = "Pre-Tax, Pre-MI"
FORECAST_TYPE = "Net"
# Balance-sheet and earnings components of each model input. The forecast ignores all other combinations.
COMPONENT_COLUMNS = ("balance_sheet_component_name", "ifrs_earnings_component_name")
MODEL_INPUTS = {
    "Gross BE": ("Net Impact", "P&L"),
    "Gross RA": ("Net Impact", "OCI"),
    "Gross Excess CoG": ("Net Impact", "Impacts absorbed by CSM"),
    "Modco BE": ("Liabilities Detail", "RA"),
}
# Best estimate, risk adjustment and cost of guarantees, as abbreviated in model input names.
CATEGORIES = ("BE", "RA", "COG")
# Constant reporting labels applied to revalued amounts.
REPORTED_LABELS = {
    "tax_indicator_name": TAX_INDICATOR,
    "balance_sheet_component_name": "Net",
    "ifrs_earnings_component_name": "OCI",
}

# Shift in basis points for each grid column.
GRID = {
    "neg_200": -200,
    "neg_100": -100,
    "neg_50": -50,
    "base": 0,
    "pos_50": 50,
    "pos_100": 100,
    "pos_200": 200,
}
# Bucketed shifts are delivered per tenor bucket; wing shifts are delivered only as parallel shifts.
BUCKETED_SHIFTS = (-100, -50, 50, 100)
WING_SHIFTS = (-200, 200)
# Bucket upper bounds in years. A parallel shift covers the whole curve, so it maps to the last bucket.
BUCKET_TENORS = (2, 5, 7, 10, 20, 30)
SCENARIO_NAMES = (
    *(
        f"Partial RF{bp:+d}, all tenors up to {years}yr"
        for bp in BUCKETED_SHIFTS
        for years in BUCKET_TENORS[:-1]
    ),
    *(f"RF {bp:+d}bps" for bp in sorted(BUCKETED_SHIFTS + WING_SHIFTS)),
)

GOVERNMENT = "GOVT"
CREDIT_RATINGS = ("AAA", "AA", "A", "BBB", "BB")
RATINGS = (GOVERNMENT, *CREDIT_RATINGS)
# Asset mixes label BB as BIG ("below investment grade").
RATING_ALIASES = {"BIG": "BB"}

# Additional up/down shift used to compute the forecast sensitivities.
FORECAST_SHIFT_BP = 50
CAPITAL_SCENARIO = "FC"


@dataclass(frozen=True)
class CapitalSettings:
    """Capital model parameters.

    Attributes:
        extra_rate: whole basis points added to every rate move.
        overrides: mapping from exact portfolio name to liability segment; takes precedence over the hierarchy.
        bucket_method: whether a bucket subtracts all preceding cumulative amounts (``prior_sum``) or the last (``lag``).
        wing_divisor: divisor for the 200 bp points. ``as_written`` uses 2*T100 - 2*T50; ``matched`` uses
            3*T100 - 2*T50, which makes the points sum to the delivered parallel amount.
        boundary: spline boundary conditions.
        extrapolation: spline extrapolation method beyond +/-200 bp.
    """

    extra_rate: int = 0
    overrides: Mapping[str, str] = field(default_factory=dict)
    bucket_method: DecumulationMethod = "prior_sum"
    wing_divisor: WingDivisor = "as_written"
    boundary: Boundary = "natural"
    extrapolation: Extrapolation = "cubic"

    def __post_init__(self):
        if not isinstance(self.extra_rate, int):
            raise InputError(
                f"The extra rate must be whole basis points, not {self.extra_rate!r}"
            )
        literal_types = {
            "bucket_method": DecumulationMethod,
            "wing_divisor": WingDivisor,
            "boundary": Boundary,
            "extrapolation": Extrapolation,
        }
        for name, literal_type in literal_types.items():
            if getattr(self, name) not in get_args(literal_type):
                raise InputError(
                    f"{name} must be one of {get_args(literal_type)}, not {getattr(self, name)!r}"
                )
