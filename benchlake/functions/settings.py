"""Defaults, scheduler constraints and override precedence for the ten block device settings."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from benchlake.functions.text import parse_integer

# Default value for each setting, in the run table's column order.
DEFAULTS = {
    "nr_requests": 128,
    "max_sectors_kb": 512,
    "read_ahead_kb": 128,
    "queue_depth": 64,
    "io_scheduler": "none",
    "wbt_lat_usec": 0,
    "rotational": 1,
    "mqdeadline_fifo_batch": 16,
    "mqdeadline_writes_starved": 2,
    "bfq_low_latency": 1,
}

# Valid schedulers. Each requires its own options and allows no others.
SCHEDULER_OPTIONS = {
    "none": (),
    "mq-deadline": ("mqdeadline_fifo_batch", "mqdeadline_writes_starved"),
    "bfq": ("bfq_low_latency",),
}

SCHEDULER = "io_scheduler"
SCHEDULER_BY_OPTION = {
    option: scheduler
    for scheduler, options in SCHEDULER_OPTIONS.items()
    for option in options
}
INTEGER_SETTINGS = tuple(name for name in DEFAULTS if name != SCHEDULER)
COMMON_SETTINGS = tuple(
    name for name in INTEGER_SETTINGS if name not in SCHEDULER_BY_OPTION
)

# Settings that have a machine-specific numeric default and can be computed by a formula.
TUNABLE_SETTINGS = (
    "nr_requests",
    "max_sectors_kb",
    "read_ahead_kb",
    "queue_depth",
    "wbt_lat_usec",
)


class LaunchOptions(NamedTuple):
    """Benchmark launch options: CPU pinning and the number of hardware queues."""

    schedtool: bool = False
    nr_hw_queues: int | None = 1

    def columns(self) -> list[Column]:
        """Return the options as literal columns."""
        return [
            lit(self.schedtool).alias("schedtool"),
            lit(self.nr_hw_queues).cast("int").alias("nr_hw_queues"),
        ]


def kernel_column(setting: str) -> str:
    """Return a setting's column name in the run and plan tables."""
    return f"kernel_{setting}"


def play_variable_name(setting: str) -> str:
    """Return a setting's name in play variables and agendas."""
    return f"disk_kernel_{setting}"


KERNEL_COLUMNS = tuple(kernel_column(name) for name in DEFAULTS)


def parse_setting(setting: str, text: Column) -> Column:
    """Parse a setting from text, returning null if it is unset. An empty string counts as unset, but 0 does not."""
    return when(text != "", text) if setting == SCHEDULER else parse_integer(text)


def is_valid_scheduler(scheduler: Column) -> Column:
    """Check whether `scheduler` exactly matches a valid scheduler name."""
    return scheduler.isin(*SCHEDULER_OPTIONS)


def resolve_setting_layers(*layers: Mapping[str, Column]) -> dict[str, Column]:
    """Resolve each setting to its first non-null value across `layers`, or its default, keyed by column name.

    Options that don't apply to the resolved scheduler are null.
    """
    resolved = {
        name: coalesce(
            *(layer[name] for layer in layers if name in layer), lit(default)
        )
        for name, default in DEFAULTS.items()
    }
    for option, scheduler in SCHEDULER_BY_OPTION.items():
        resolved[option] = when(resolved[SCHEDULER] == scheduler, resolved[option])
    return {kernel_column(name): value for name, value in resolved.items()}
