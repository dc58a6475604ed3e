"""The pattern value: named stages, contiguity, repetition and a time bound.

A pattern is immutable; every builder method returns a new one.  Two shapes are
supported, which together cover the login and payment detectors in ``sequin.plans``:

* a chain of single-row stages, each after the first joined to its predecessor by
  ``next`` (strict: the key's very next usable row must qualify) or ``followed_by``
  (relaxed: the first later row that qualifies is bound, rows in between are skipped);
* one stage repeated ``n`` or more times (``times_or_more``), rows that do not qualify
  skipped, where every unbroken run of at least ``n`` qualifying rows is a match.

Matching rules shared by the batch and streaming engines:

1. Rows are ordered per key by (time, tie-break column).
2. Every row that satisfies the first stage starts its own candidate; matches overlap.
3. A strict stage ends the candidate on any non-qualifying row of the same key.
4. A relaxed stage binds only the first later qualifying row; later rows are not tried.
5. A repeated stage yields every run of at least ``n`` consecutive qualifying rows.
6. The bound is exclusive and anchored at the first event: last time - first time < bound.
7. A null predicate is false; rows with a null key or time take no part.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

BEGIN = "begin"
STRICT = "strict"
RELAXED = "relaxed"


def _as_column(condition) -> Column:
    if isinstance(condition, Column):
        return condition
    if isinstance(condition, str):
        return F.expr(condition)
    raise TypeError(f"a stage condition must be a Column or SQL text, not {type(condition)!r}")


@dataclass(frozen=True, eq=False)
class Stage:
    """One named stage: a row predicate and how it attaches to the previous stage."""

    name: str
    condition: Column
    contiguity: str

    @property
    def flag(self) -> Column:
        """The predicate with null read as false."""
        return F.coalesce(self.condition, F.lit(False))


@dataclass(frozen=True, eq=False)
class Pattern:
    """A sequence pattern; build with ``Pattern.begin(...)``."""

    stages: tuple
    min_repeats: int | None = None
    bound: timedelta | None = None

    @staticmethod
    def begin(name: str, condition) -> "Pattern":
        return Pattern(stages=(Stage(name, _as_column(condition), BEGIN),))

    def _append(self, name: str, condition, contiguity: str) -> "Pattern":
        if self.min_repeats is not None:
            raise ValueError("a repeated stage cannot be followed by another stage")
        if any(s.name == name for s in self.stages):
            raise ValueError(f"duplicate stage name {name!r}")
        return replace(self, stages=self.stages + (Stage(name, _as_column(condition), contiguity),))

    def next(self, name: str, condition) -> "Pattern":
        """Strict contiguity: the key's next usable row must satisfy ``condition``."""
        return self._append(name, condition, STRICT)

    def followed_by(self, name: str, condition) -> "Pattern":
        """Relaxed contiguity: bind the first later row that satisfies ``condition``."""
        return self._append(name, condition, RELAXED)

    def times_or_more(self, n: int) -> "Pattern":
        """Repeat the single stage ``n`` or more times, skipping rows that do not qualify."""
        if len(self.stages) != 1:
            raise ValueError("times_or_more applies to a pattern of exactly one stage")
        if int(n) < 1:
            raise ValueError("times_or_more needs n >= 1")
        return replace(self, min_repeats=int(n))

    def within(self, bound: timedelta) -> "Pattern":
        """Exclusive time bound from the first to the last event of a match."""
        if not isinstance(bound, timedelta) or bound <= timedelta(0):
            raise ValueError("the bound must be a positive timedelta")
        return replace(self, bound=bound)

    @property
    def is_repeat(self) -> bool:
        return self.min_repeats is not None

    @property
    def bound_us(self) -> int | None:
        if self.bound is None:
            return None
        return self.bound // timedelta(microseconds=1)

    @property
    def names(self) -> list:
        return [s.name for s in self.stages]

    def validate(self) -> "Pattern":
        if not self.stages or self.stages[0].contiguity != BEGIN:
            raise ValueError("a pattern starts with Pattern.begin")
        for s in self.stages[1:]:
            if s.contiguity not in (STRICT, RELAXED):
                raise ValueError(f"unsupported contiguity {s.contiguity!r}")
        return self
