"""Sales channel definitions and their channel-specific reporting settings."""

from __future__ import annotations

from dataclasses import dataclass

from tallybook.functions.expressions import Sql, is_in

US_FEED = "us"
CANADA_FEED = "ca"


@dataclass(frozen=True)
class Channel:
    key: str
    name: str
    risk_feed: str
    has_shops: bool = False
    has_profiles: bool = False
    has_house_state: bool = False
    pads_leg_ids: bool = False
    unflagged_is_test: bool = False

    @property
    def table(self) -> str:
        return f"legs_{self.key}"


ONLINE = Channel(
    "online", "US Online", US_FEED, has_profiles=True, has_house_state=True
)
RETAIL = Channel("retail", "US Retail", US_FEED, has_shops=True, pads_leg_ids=True)
CANADA = Channel("canada", "Canada Online", CANADA_FEED, unflagged_is_test=True)
CHANNELS = (ONLINE, RETAIL, CANADA)


def channel_has_trait(trait: str) -> Sql:
    """Build a predicate matching rows from channels whose ``trait`` attribute is true.

    ``channel`` is a literal in each branch of the legs union, so Spark constant-folds this predicate per table.
    """
    return is_in(
        "channel", [channel.name for channel in CHANNELS if getattr(channel, trait)]
    )
