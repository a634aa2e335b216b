"""Column expressions shared by the operators; all stay inside the JVM."""

from ripplewatch.functions.sensors import (
    finite_or_null,
    input_power_proxy,
    normalise_sensors,
    output_power,
    temp_rise_per_watt,
)
from ripplewatch.functions.display import (
    fixed_decimals,
    round_half_even,
    top_class,
)

__all__ = [
    "finite_or_null",
    "normalise_sensors",
    "input_power_proxy",
    "output_power",
    "temp_rise_per_watt",
    "round_half_even",
    "fixed_decimals",
    "top_class",
]
