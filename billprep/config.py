"""Constants and parameters of the billing cycle, gathered in one frozen object."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

DEFAULT_AS_OF = dt.datetime(2026, 4, 1, 0, 0, 0)


@dataclass(frozen=True)
class BillingConfig:
    """Parameters shared by staging, rating, export and retention.

    The defaults are the production settings of the billing cycle: a 24-hour
    look-back, a 32-hour retention horizon for exported rows and batches of
    50,000 records.
    """

    as_of: dt.datetime = DEFAULT_AS_OF
    lookback_hours: int = 24
    retention_hours: int = 32
    max_rec: int = 50_000
    # Record types: SMS (duration is the segment count) and service request.
    sms_type: int = 7
    service_type: int = 6
    # Direction whose called number is replaced by the subscriber (inbound).
    inbound_dir: int = 0
    # The billable switch result, and the handler exempt from that test.
    billable_result: int = 1280
    exempt_handler: int = 8
    # The overall quota group, and the group that keeps its own code once the
    # overall quota is spent.
    total_group: str = "TOTAL"
    total_exempt_group: str = "MTS"
    # Trunk prefix, the minimum number length for stripping it, and the
    # separator of composite called numbers (number:::phone).
    trunk_prefix: str = "8"
    trunk_min_len: int = 11
    composite_sep: str = ":::"
    # Records, in id order, that are ranked and summed together: a hot key or the
    # whole backlog is split into ranges of this many.
    id_bucket_width: int = 1 << 20
    # Fraction of rows above which a join key is treated as hot and salted.
    hot_key_fraction: float = 0.001
    hot_key_salts: int = 32

    def with_(self, **changes) -> "BillingConfig":
        return replace(self, **changes)

    def validate(self) -> "BillingConfig":
        """Reject settings under which the cycle would export rows twice."""
        if self.lookback_hours <= 0:
            raise ValueError("lookback_hours must be positive")
        if self.retention_hours <= self.lookback_hours:
            raise ValueError(
                "retention_hours must exceed lookback_hours, otherwise exported "
                "rows leave the pool while still inside the look-back and are "
                "staged again"
            )
        if self.max_rec <= 0:
            raise ValueError("max_rec must be positive")
        if self.id_bucket_width <= 0:
            raise ValueError("id_bucket_width must be positive")
        return self


DEFAULT_CONFIG = BillingConfig()
