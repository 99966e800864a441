"""Interpretation profiles for the play data.

The historical report job mixes time units and loses some mobile lines.  The
``faithful`` profile reproduces those answers exactly so old reports can be
regenerated; the ``corrected`` profile is the one to use for new analysis.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Profile:
    """Switches that change how raw plays are read and compared.

    normalize_units
        Multiply mobile times and subscription bounds (epoch seconds) by 1000
        so every time is in epoch milliseconds, like the web feed.
    keep_trailing_blanks
        Also keep a mobile line that has exactly eleven fields when trailing
        empty fields are counted (a blank last field is otherwise lost).
    web_timezone
        Zone in which web date text is read.
    """

    name: str
    normalize_units: bool
    keep_trailing_blanks: bool
    web_timezone: str = "UTC"


FAITHFUL = Profile("faithful", normalize_units=False, keep_trailing_blanks=False)
CORRECTED = Profile("corrected", normalize_units=True, keep_trailing_blanks=True)
