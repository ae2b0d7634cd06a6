"""Default reporting cycle parameters for the predefined queries."""

from datetime import date, datetime

from tenorline.plans.capital.settings import CapitalSettings

RUN_DATE = date(2026, 5, 11)

CAPITAL_SETTINGS = CapitalSettings(overrides={"Harbour Surplus": "USD Risk Free"})

# As-of timestamp for reproducing a forecast from the loads available at that time.
KNOWLEDGE_CUTOFF = datetime(2026, 4, 22)

# One cutoff per run of each incremental job. A run reads loads ingested before its cutoff; None means no cutoff.
POSITION_REFRESH_CUTOFFS = (datetime(2026, 4, 10), None, None)
PUBLICATION_CUTOFFS = (datetime(2026, 5, 1), None, None)
