"""Composite keys that identify runs, sweeps and markets. Key columns are never null."""

from collections.abc import Sequence

Keys = Sequence[str]

# Strategy names to filter by, or None for all strategies.
Strategies = Sequence[str] | None

# Identifies a market: the traded symbol and its bar timeframe.
MARKET_KEYS = ("symbol", "timeframe")

# Identifies a sweep: a strategy tested on one market across parameter values and periods.
SWEEP_KEYS = ("strategy", *MARKET_KEYS)

# Identifies one combination of parameter values within a sweep.
PARAMETER_SET_KEYS = (*SWEEP_KEYS, "param_values")

# Natural key of a run, as used in the tester's files.
RUN_KEYS = (*SWEEP_KEYS, "period_end")

# Surrogate key of a run, as used in the loaded tables.
RUN_ID_KEYS = ("run_id",)
