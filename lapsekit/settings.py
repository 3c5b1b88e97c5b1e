"""Frozen settings shared by every job.

Each literal of the churn method is a parameter here, with the value the
method was designed with as default.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class TierRule:
    """One pricing rule: a relationship value and a potential-revenue range."""

    relation: str
    min_potential: float | None
    max_potential: float | None
    cost: float
    tier: str


# Contact cost and tier by relationship quality and potential revenue:
# relation, lower bound (inclusive), upper bound (exclusive), cost, tier name.
DEFAULT_TIER_RULES: tuple[TierRule, ...] = (
    TierRule("Agreeable client", None, 10000.0, 25.0, "Low Hanging Fruits"),
    TierRule("Agreeable client", 10000.0, None, 100.0, "Prime"),
    TierRule("Demanding client", None, 9500.0, 100.0, "Nice to Have"),
    TierRule("Demanding client", 9500.0, None, 250.0, "Valuable"),
    TierRule("Difficult client", 9800.0, None, 400.0, "High Efforts & Return"),
)

# Order channels as the source system spells them; each gets a count column.
DEFAULT_CHANNELS: tuple[str, ...] = (
    "at the store",
    "by phone",
    "online",
    "sales rep visit",
    "other",
)

# The three relationship qualities the sales team uses.
KNOWN_RELATIONS: tuple[str, ...] = (
    "Agreeable client",
    "Demanding client",
    "Difficult client",
)


@dataclass(frozen=True)
class ModelSettings:
    """Boosted trees: 100 of depth 6, learning rate 0.3, seed 0; the random forest they are compared with has its own."""

    max_iter: int = 100
    max_depth: int = 6
    step_size: float = 0.3
    max_bins: int = 256
    seed: int = 0
    missing_value: float = -1.0
    forest_trees: int = 100
    forest_depth: int = 8


@dataclass(frozen=True)
class Settings:
    horizon_days: int = 60
    folds: int = 5
    threshold: float = 0.2
    channels: tuple[str, ...] = DEFAULT_CHANNELS
    value_lookback_days: int = 365
    tenure_cap_days: int = 365
    segment_quantile: float = 0.8
    tier_rules: tuple[TierRule, ...] = DEFAULT_TIER_RULES
    gain_factor: float = 0.5
    accuracy_divisor: float = 0.78
    budget: float = 100000.0
    preview_rows: int = 10
    top_k: int = 30
    histogram_bins: int = 100
    gap_threshold_days: int = 60
    # Features whose values moved further than this since the model learned are reported (0 to 1).
    drift_limit: float = 0.1
    model: ModelSettings = field(default_factory=ModelSettings)
    # Largest share of a load's lines that may fail a quality check before the load is held back.
    load_limits: Mapping[str, float] = field(default_factory=lambda: {
        "null_client_id": 0.2, "null_sales_net": 0.2, "off_list_channel": 0.5, "repeated_row": 0.8})


DEFAULT_SETTINGS = Settings()
