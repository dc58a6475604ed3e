"""sequin: time-bounded event-sequence matching on Spark.

A pattern is a chain of named stages, each with a column predicate, joined by strict
(``next``) or relaxed (``followed_by``) contiguity, or one stage repeated ``n`` or more
times, all within a time bound.  Applying a pattern to a DataFrame gives one row per
match.  Batch matching is expressed with window functions over rows partitioned by key
and time slice; streaming detectors apply the same plans to rows that have become final.

Subpackages:

* ``operators`` -- the pattern value and the batch matchers (chains, repetition, slicing).
* ``sources``   -- readers with declared schemas, parsers, validation and sinks.
* ``functions`` -- column helpers: UTC clock fields and the text renderings of records.
* ``plans``     -- ready-made detectors, monitors and table-level jobs.
* ``streaming`` -- the same detectors on streams, with event-time lateness and state.
"""

from sequin.operators.pattern import Pattern
from sequin.operators.match import find_matches

__all__ = ["Pattern", "find_matches"]
