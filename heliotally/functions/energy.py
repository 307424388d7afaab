"""Column expressions that compute energy from consecutive readings."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from heliotally.functions.times import HOUR_S

_NOISE_DECIMALS = 9


def to_wh(kwh: Column) -> Column:
    """Convert kWh to Wh."""
    return kwh * 1000


def to_kwh(wh: Column) -> Column:
    """Round to the nearest Wh (half to even) and convert to kWh.

    Floating-point summation error is rounded off first, so row order cannot affect how ties
    are rounded. Adding zero normalizes -0.0 to 0.0.
    """
    return F.rint(F.round(wh, _NOISE_DECIMALS)) / 1000 + 0.0


def is_outage(gap_s: Column, interval_s: Column, tolerance: float) -> Column:
    """Return whether the gap exceeds ``tolerance`` times the logging interval."""
    return gap_s > interval_s * tolerance


def clamp_gap(gap_s: Column, interval_s: Column, tolerance: float) -> Column:
    """Return the seconds attributed to a reading: its gap, or one interval after an outage."""
    return F.when(is_outage(gap_s, interval_s, tolerance), interval_s).otherwise(gap_s)


def interval_energy(power_w: Column, seconds: Column) -> Column:
    """Return the energy in Wh delivered at constant power over ``seconds``."""
    return power_w * seconds / HOUR_S


def capacity_ceiling(
    seconds: Column, capacity_kw: Column | float, spike_factor: float
) -> Column:
    """Return the maximum plausible counter increase in Wh for a system of this capacity."""
    return interval_energy(F.lit(capacity_kw * 1000), seconds) * spike_factor


@dataclass(frozen=True, eq=False)
class CounterStep:
    """A cumulative counter's delta, with expressions to classify and clean it.

    A negative delta is a dip, caused by a reset or a bad sample. The next delta is a recovery,
    which may only restore the true value, so both are excluded. Any other increase above the
    ceiling is a spike, which is either dropped or clipped.
    """

    delta_wh: Column
    previous_delta_wh: Column
    ceiling_wh: Column

    @property
    def is_dip(self) -> Column:
        return self.delta_wh < 0

    @property
    def follows_dip(self) -> Column:
        return self.previous_delta_wh < 0

    @property
    def verdict(self) -> Column:
        """The first matching classification: ``dip``, ``recovery``, ``spike`` or ``ok``."""
        return (
            F.when(self.is_dip, "dip")
            .when(self.follows_dip, "recovery")
            .when(self.delta_wh > self.ceiling_wh, "spike")
            .otherwise("ok")
        )

    def mask_dips(self) -> Column:
        """Return the delta in Wh with dips set to 0."""
        return F.when(self.is_dip, 0.0).otherwise(self.delta_wh)

    def mask_recoveries(self) -> Column:
        """Return the delta in Wh with dips and recoveries set to 0."""
        return F.when(self.follows_dip, 0.0).otherwise(self.mask_dips())

    def drop_spikes(self) -> Column:
        """Return the cleaned delta in Wh with spikes set to 0."""
        return F.when(self.delta_wh > self.ceiling_wh, 0.0).otherwise(
            self.mask_recoveries()
        )

    def clip_spikes(self) -> Column:
        """Return the cleaned delta in Wh with spikes capped at the ceiling."""
        return F.least(self.mask_recoveries(), self.ceiling_wh)
