"""Operating parameters of a board refresh."""

from __future__ import annotations

from dataclasses import dataclass

#: The key of a board row: one agency's call, identified by incident, call number and entry stamp.
CALL_KEY = ("eid", "num_1", "ad_ts")


@dataclass(frozen=True)
class BoardConfig:
    """Windows, limits and codes of one refresh.

    lookback_min: calls entered in this many minutes are (re)collected with
        their address and comments.
    unit_lookback_min: calls entered in this many minutes get their arrived
        unit count refreshed.
    retention_min: board rows entered longer ago than this are evicted.
    tick_s: seconds between refreshes.
    separator / max_chars: how comment lines are joined and where the text is cut.
    arrived_status: the unit status that means a unit is on scene.
    """

    lookback_min: int = 8
    unit_lookback_min: int = 25
    retention_min: int = 120
    tick_s: int = 120
    separator: str = " "
    max_chars: int = 4000
    arrived_status: str = "AR"
