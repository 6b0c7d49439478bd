"""Business parameters. The defaults reflect the current business rules."""

import tomllib
from dataclasses import asdict, dataclass, replace
from typing import Self


@dataclass(frozen=True)
class CleaningRules:
    """The cancellation prefix, and the quantity at or above which a line is excluded as a bulk order."""

    cancellation_prefix: str = "C"
    quantity_cap: float = 1000.0


@dataclass(frozen=True)
class SegmentRules:
    """RFM thresholds for the five segments: recency in days, frequency in invoices, monetary in GBP."""

    champion_recency: int = 30
    champion_monetary: float = 500.0
    loyal_recency: int = 60
    loyal_frequency: int = 8
    risk_recency: int = 120
    risk_monetary: float = 200.0
    new_frequency: int = 2


@dataclass(frozen=True)
class LapsedRule:
    """Win-back thresholds, both of which a customer must exceed. Stricter than the At-Risk segment rule."""

    recency: int = 120
    monetary: float = 500.0


@dataclass(frozen=True)
class ClusterSettings:
    """K-means hyperparameters."""

    k: int = 4
    seed: int = 1
    max_iterations: int = 20


@dataclass(frozen=True)
class Settings:
    """All parameters of an end-to-end job."""

    cleaning: CleaningRules = CleaningRules()
    segments: SegmentRules = SegmentRules()
    lapsed: LapsedRule = LapsedRule()
    clusters: ClusterSettings = ClusterSettings()

    @classmethod
    def from_toml(cls, text: str) -> Self:
        """Override the defaults from a TOML document with one table per field, such as ``[segments]``."""
        defaults, overrides = cls(), tomllib.loads(text)
        known_settings = asdict(defaults)
        for table, values in overrides.items():
            if table not in known_settings or not isinstance(values, dict):
                raise ValueError(
                    f"{table} is none of the settings tables {', '.join(known_settings)}"
                )
            if unknown_keys := values.keys() - known_settings[table].keys():
                raise ValueError(
                    f"[{table}] has no setting {', '.join(sorted(unknown_keys))}"
                )
        return cls(
            **{
                table: replace(getattr(defaults, table), **values)
                for table, values in overrides.items()
            }
        )
