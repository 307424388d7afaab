"""Fleet-wide constants and configurable rules for the energy calculation."""

from dataclasses import dataclass

# Labels that identify this job's records in the application database.
METRICS_TYPE = "OnGrid_report_metrics"
LOG_TYPE = "OnGrid_report_metrics_log"
SOLAR_FLAG = "solar"
KEY_SUFFIX = "inv"
SUCCESS = "success"
FAILURE = "failure"

LOCAL_ZONE = "Asia/Kolkata"
RUN_PERIOD_S = 600

# Sentinel value reported by a panel power sensor when its 16-bit register overflows.
OVERFLOW_W = 65535


@dataclass(frozen=True)
class Rules:
    """Reading filters and validation thresholds for the energy report.

    Attributes:
        device_prefix: Topic prefix that selects the device family to process.
        zone: Time zone that defines the local day.
        first_hour: Local hour at which the solar day starts (inclusive).
        end_hour: Local hour at which the solar day ends (exclusive).
        capacity_kw: System capacity used to validate the grid counters.
        output_capacity_kw: System capacity used to validate the output counter.
        spike_factor: Multiple of capacity above which a counter's rate of increase is a spike.
        gap_tolerance: A gap longer than this many logging intervals is an outage.
        tail_size: Number of readings used to detect the logging interval.
        interval_s: Fixed logging interval that overrides the detected one.
        key_suffix: Suffix of the record key for each device-day.
    """

    device_prefix: str = "EZMCOGX"
    zone: str = LOCAL_ZONE
    first_hour: int = 5
    end_hour: int = 19
    capacity_kw: float = 3.3
    output_capacity_kw: float = 3.3
    spike_factor: float = 20.0
    gap_tolerance: float = 1.3
    tail_size: int = 100
    interval_s: float | None = None
    key_suffix: str = KEY_SUFFIX

    def __post_init__(self) -> None:
        if not 0 <= self.first_hour < self.end_hour <= 24:
            raise ValueError(
                "solar hours must satisfy 0 <= first_hour < end_hour <= 24"
            )
        if (
            min(
                self.capacity_kw,
                self.output_capacity_kw,
                self.spike_factor,
                self.tail_size,
            )
            <= 0
        ):
            raise ValueError("capacities, spike_factor and tail_size must be positive")
        if self.interval_s is not None and self.interval_s < 0:
            raise ValueError("interval_s must not be negative")

    def fixed_interval(self) -> float:
        """Return ``interval_s``, required when totals must not depend on batch boundaries."""
        if self.interval_s is None:
            raise ValueError(
                "this job needs a fixed interval_s: a detected one varies by batch"
            )
        return self.interval_s


DEFAULT_RULES = Rules()
FIVE_MINUTE_RULES = Rules(interval_s=300.0)
ALL_FAMILIES = Rules(device_prefix="")
