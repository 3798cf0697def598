"""Parameters that several jobs share."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FeedStates:
    """The full state name of each single-state later-year feed."""

    county: str
    positional: str
    formatted: str


@dataclass(frozen=True)
class LandedFeeds:
    """The folder or files of each later-year feed as it landed: comma files with
    a header, those of the hand-collected feed with bare carriage returns as line
    ends, and headerless semicolon files for the positional feed."""

    county: str | list[str]
    positional: str | list[str]
    formatted: str | list[str]
    candidate: str | list[str]
