"""Thresholds that map customer spend to a loyalty tier."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TierThresholds:
    """Tier names from lowest to highest, and the minimum spend for each tier after the first."""

    names: tuple[str, ...]
    thresholds: tuple[float, ...]

    def __post_init__(self) -> None:
        if len(self.names) != len(self.thresholds) + 1:
            raise ValueError("a ladder needs one name more than it has thresholds")
        if list(self.thresholds) != sorted(set(self.thresholds)):
            raise ValueError("thresholds must increase")

    def tier(self, spend: Column) -> Column:
        """Return the lowest tier whose upper bound exceeds `spend`, or the top tier if none does or `spend` is null."""
        cases = [
            F.when(spend < threshold, name)
            for name, threshold in zip(self.names, self.thresholds)
        ]
        return F.coalesce(*cases, F.lit(self.names[-1]))


# Default loyalty tiers: Silver starts at a spend of 100, Gold at 500.
LOYALTY_TIERS = TierThresholds(
    names=("Bronze", "Silver", "Gold"), thresholds=(100, 500)
)
