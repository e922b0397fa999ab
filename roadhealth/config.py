"""Job parameters.

The reports were first written for three large municipalities, three states and a fixed span of years.
Every one of those choices is a parameter here, so the same jobs can run for a handful of cities or for
the whole country (``None`` means "no restriction").
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# The 27 Brazilian federative units, in alphabetical order of their two-letter codes.
ALL_STATES: tuple[str, ...] = (
    "AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO", "MA", "MG", "MS", "MT", "PA",
    "PB", "PE", "PI", "PR", "RJ", "RN", "RO", "RR", "RS", "SC", "SE", "SP", "TO",
)

# Default municipalities: Rio de Janeiro, Brasília and São Paulo (7-digit IBGE codes).
DEFAULT_MUNICIPALITIES: tuple[int, ...] = (3304557, 5300108, 3550308)

# Their states.
DEFAULT_STATES: tuple[str, ...] = ("DF", "RJ", "SP")


@dataclass(frozen=True)
class JobConfig:
    """Parameters shared by the loaders and reports.

    municipalities: 7-digit IBGE codes to keep, or None for all.
    states: states whose monthly admission files are read, or None for all 27.
    admission_years / months: the file grid of the monthly admission files.
    series_years: years of the transport-death series kept in the wide table.
    diagnosis_prefix / excluded_prefix: the secondary-diagnosis rule for land-transport
        accidents (ICD-10 V01-V89 is "starts with V, not with V9").
    broadcast_max_rows: largest dimension table that is broadcast to every task; a larger one is
        joined with a shuffle instead.
    """

    municipalities: tuple[int, ...] | None = DEFAULT_MUNICIPALITIES
    states: tuple[str, ...] | None = DEFAULT_STATES
    admission_years: tuple[int, ...] = tuple(range(2015, 2022))
    months: tuple[int, ...] = tuple(range(1, 13))
    series_years: tuple[int, ...] = tuple(range(2010, 2021))
    diagnosis_prefix: str = "V"
    excluded_prefix: str = "V9"
    broadcast_max_rows: int = 5_000_000

    def __post_init__(self) -> None:
        if self.states is not None:
            unknown = sorted(set(self.states) - set(ALL_STATES))
            if unknown:
                raise ValueError(f"unknown states {unknown}; states are two-letter codes such as 'SP'")
        if any(not 1 <= int(m) <= 12 for m in self.months):
            raise ValueError(f"months must lie in 1-12, got {list(self.months)}")
        if self.municipalities is not None:
            bad = [c for c in self.municipalities if not isinstance(c, int) or c <= 0]
            if bad:
                raise ValueError(f"municipality codes must be positive integers, got {bad}")
        if self.broadcast_max_rows < 0:
            raise ValueError("broadcast_max_rows must not be negative")

    @property
    def state_list(self) -> tuple[str, ...]:
        return ALL_STATES if self.states is None else tuple(self.states)

    @property
    def municipality_keys(self) -> tuple[int, ...] | None:
        """The 6-digit codes used by hospital data: the 7-digit code without its check digit."""
        if self.municipalities is None:
            return None
        return tuple(int(c) // 10 for c in self.municipalities)

    def nationwide(self) -> "JobConfig":
        """The same job for every municipality and state."""
        return replace(self, municipalities=None, states=None)

    def with_(self, **changes) -> "JobConfig":
        return replace(self, **changes)


DEFAULT = JobConfig()
NATIONWIDE = DEFAULT.nationwide()
