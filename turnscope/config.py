"""Weights, thresholds and code lists of the scoring model, kept in one frozen object.

Every value here is part of the model's definition: changing one changes the scores. The
defaults are the published model; pass a modified copy (``dataclasses.replace``) to experiment.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Weight profiles of the difficulty score. Each maps an input column to its weight; the inputs
# are min-max normalised within the day, except master_complexity_index, which enters as it is.
WEIGHT_PROFILES: dict[str, tuple[tuple[str, float], ...]] = {
    "base": (
        ("delay_pos", 0.20),
        ("ground_pressure_pos", 0.20),
        ("transfer_to_checked_ratio", 0.15),
        ("ssr_per_pax", 0.15),
        ("load_pct", 0.10),
    ),
    "advanced": (
        ("delay_pos", 0.15),
        ("ground_pressure_pos", 0.15),
        ("transfer_to_checked_ratio", 0.05),
        ("ssr_per_pax", 0.05),
        ("load_pct", 0.05),
        ("passenger_complexity_score", 0.15),
        ("baggage_complexity_score", 0.10),
        ("operational_pressure_score", 0.15),
    ),
    "full": (
        ("delay_pos", 0.1275),
        ("ground_pressure_pos", 0.1275),
        ("transfer_to_checked_ratio", 0.0425),
        ("ssr_per_pax", 0.0425),
        ("load_pct", 0.0425),
        ("passenger_complexity_score", 0.1275),
        ("baggage_complexity_score", 0.085),
        ("operational_pressure_score", 0.1275),
        ("master_complexity_index", 0.15),
    ),
    "batch": (
        ("delay_pos", 0.15),
        ("ground_pressure_pos", 0.15),
        ("transfer_to_checked_ratio", 0.05),
        ("ssr_per_pax", 0.05),
        ("load_pct", 0.05),
        ("passenger_complexity_score", 0.12),
        ("baggage_complexity_score", 0.08),
        ("operational_pressure_score", 0.10),
        ("master_complexity_index", 0.25),
    ),
}

# Inputs that enter the score without per-day normalisation.
UNNORMALISED_INPUTS = ("master_complexity_index",)

# Aircraft families, matched in this order as substrings of the upper-cased fleet type.
AIRCRAFT_FAMILIES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Regional", ("CRJ", "ERJ", "EMB", "E170", "E175")),
    ("Narrow Body", ("A319", "A320", "A321", "737")),
    ("Wide Body", ("A330", "A340", "A350", "767", "787")),
    ("Large Body", ("A380", "747", "777")),
)

# Destinations treated as international.
INTERNATIONAL_CODES = ("ZRH", "MEX", "LHR", "CDG", "FRA", "NRT", "ICN")

# First digits of express flight numbers.
EXPRESS_PREFIXES = ("2", "3", "4", "5")

# Season base weather risk, and destinations with extra weather exposure.
SEASON_WEATHER_RISK = (("Winter", 2.5), ("Spring", 1.2), ("Summer", 0.8), ("Fall", 1.5))
WEATHER_EXPOSED_CODES = ("BOS", "DEN", "SEA")

# Per-category factors of the fuel and boarding scores.
FUEL_CATEGORY_FACTOR = (
    ("Regional", 1.0), ("Narrow Body", 1.2), ("Wide Body", 2.5), ("Large Body", 3.0), ("Unknown", 1.5),
)
BOARDING_CATEGORY_FACTOR = (
    ("Regional", 1.0), ("Narrow Body", 1.5), ("Wide Body", 2.5), ("Large Body", 3.0),
)
BOARDING_DEFAULT_FACTOR = 1.5

# Competitive pressure by destination; every other destination scores 1.
COMPETITIVE_PRESSURE = (
    (("LAX", "SFO", "DEN"), 2.5),
    (("BOS", "SEA", "LHR"), 1.8),
    (("ZRH",), 1.2),
)

# Weights of the raw master complexity index, in summation order.
MASTER_INDEX_WEIGHTS = (
    ("weather_risk_score", 0.15),
    ("crew_complexity_score", 0.12),
    ("gate_pressure_score", 0.10),
    ("fuel_complexity_score", 0.08),
    ("boarding_complexity_score", 0.12),
    ("maintenance_risk_score", 0.10),
    ("revenue_complexity_score", 0.08),
    ("competitive_pressure_score", 0.08),
    ("security_complexity_score", 0.12),
    ("operational_pressure_score", 0.05),
)


@dataclass(frozen=True)
class ScoringConfig:
    """Thresholds of classification and reports, and the tie tolerance of ranking."""

    profile: str = "batch"
    difficult_percentile: float = 0.33
    medium_percentile: float = 0.66
    tie_tolerance: float = 1e-12
    rush_hours: tuple[int, ...] = (6, 7, 8, 17, 18, 19)
    peak_gate_hours: tuple[int, ...] = (6, 7, 8, 9, 17, 18, 19, 20)
    tight_ground_minutes: float = 45.0
    high_score: float = 0.3
    priority_high: float = 0.4
    priority_medium: float = 0.2
    very_high_score: float = 0.7
    min_destination_flights: int = 10
    min_route_flights: int = 5
    international_codes: tuple[str, ...] = INTERNATIONAL_CODES
    weights: dict = field(default_factory=lambda: dict(WEIGHT_PROFILES))

    def profile_weights(self, profile: str | None = None, columns=None) -> tuple[tuple[str, float], ...]:
        """Weights of a named profile. ``auto`` picks the richest profile whose inputs the table
        has: full with a master index, advanced with the complexity scores, else base."""
        name = profile or self.profile
        if name == "auto":
            cols = set(columns or ())
            if "master_complexity_index" in cols:
                name = "full"
            elif {"passenger_complexity_score", "baggage_complexity_score", "operational_pressure_score"} <= cols:
                name = "advanced"
            else:
                name = "base"
        if name not in self.weights:
            raise ValueError(f"unknown weight profile {name!r}; known: {sorted(self.weights)}")
        return self.weights[name]


DEFAULT_CONFIG = ScoringConfig()
