"""Default thresholds of the detectors and table-maintenance jobs.

Every value can be overridden per call; these are the defaults the tracker
pipeline ships with.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class DataGapParams:
    gap_s: int = 180          # pause of at least three minutes
    distance_m: int = 500     # reappearing at least this far away
    speed: int = 10           # both events at least this fast (km/h)


@dataclass(frozen=True)
class FuelJumpParams:
    n: int = 6                # trailing window size in events
    spike_pct: int = 10       # step of at least this many percent


@dataclass(frozen=True)
class PowerLostParams:
    n: int = 5                # trailing window size in events
    zeros: int = 2            # last events that must report no power
    speed: int = 2            # every event faster than this (km/h)


@dataclass(frozen=True)
class SignalLostParams:
    timeout_s: int = 600      # data older than this counts as stale
    speed: int = 5            # last event faster than this (km/h)
    power: int = 11           # and with power above this
    period_s: int = 60        # arrival pane length


@dataclass(frozen=True)
class AdmissionParams:
    min_date: str = "1970-01-01"
    max_date: str = "2024-07-01"
    max_id_len: int = 50
    max_info_len: int = 3000


@dataclass(frozen=True)
class RetentionParams:
    keep_days: int = 30
    ahead_days: int = 30


#: Alert types, as they appear on the wire and in the alert log.
SIGNAL_LOST = "SIGNAL_LOST"
TRACKER_DATA_GAP = "TRACKER_DATA_GAP"
FUEL_LEVEL_JUMP = "FUEL_LEVEL_JUMP"
POWER_LOST = "POWER_LOST"
ALERT_TYPES = (SIGNAL_LOST, TRACKER_DATA_GAP, FUEL_LEVEL_JUMP, POWER_LOST)
