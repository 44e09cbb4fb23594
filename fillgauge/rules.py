"""Token pair definitions and the rules for matching and aggregating swaps."""

from dataclasses import dataclass
from typing import Self

# Allowed values for each rule.
CHOICES = {
    "last_point": ("never", "own_time"),
    "pick": ("farthest", "nearest"),
    "grain": ("timestamp", "swap"),
    "sides": ("buys", "both"),
    "denominator": ("all", "priced"),
}


@dataclass(frozen=True)
class Pair:
    """An on-chain token pair and the exchange symbol that serves as its baseline."""

    base: str
    quote: str
    symbol: str

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse a ``base,quote,symbol`` string, such as ``WETH,USDC,ETHUSDC``."""
        base, quote, symbol = text.split(",")
        return cls(base, quote, symbol)

    @property
    def spellings(self) -> list[str]:
        return [f"{self.base}-{self.quote}", f"{self.quote}-{self.base}"]


@dataclass(frozen=True)
class Rules:
    """Configuration for matching swaps to exchange prices and aggregating the results.

    A price point is valid until the next one on the same day. It is a *candidate* for every swap that falls within that
    interval or less than ``tolerance_ms`` outside it.

    Attributes:
        last_point: the day's last price point is ``never`` a candidate, or its interval ends at its ``own_time``.
        pick: use the candidate ``farthest`` from or ``nearest`` to the swap as its baseline. Ties go to the earliest.
        grain: keep one swap per ``timestamp`` (lowest ``order_uid``, then ``tx_hash``), or every ``swap``.
        sides: keep only ``buys`` of the base token, or ``both`` sides. Applied after ``grain``.
        denominator: the weighted mean divides by the weight of ``all`` rows, or only of the ``priced`` ones.
        fail_on_zero: fail the job on division by zero instead of returning null.
    """

    last_point: str
    pick: str
    grain: str
    sides: str
    denominator: str
    tolerance_ms: int = 10_000
    fail_on_zero: bool = False

    def __post_init__(self) -> None:
        for rule, allowed in CHOICES.items():
            if getattr(self, rule) not in allowed:
                raise ValueError(
                    f"{rule} must be one of {allowed}, not {getattr(self, rule)!r}"
                )
        if self.tolerance_ms <= 0:
            raise ValueError("tolerance_ms must be positive")


WETH_USDC = Pair(base="WETH", quote="USDC", symbol="ETHUSDC")

# Rules for the staging table and its headline metric, retained so new results stay comparable with published ones.
CLASSIC = Rules(
    last_point="never",
    pick="farthest",
    grain="timestamp",
    sides="buys",
    denominator="all",
)

# Rules for new analyses: match every buy and sell to the nearest price.
CORRECTED = Rules(
    last_point="own_time",
    pick="nearest",
    grain="swap",
    sides="both",
    denominator="priced",
)
