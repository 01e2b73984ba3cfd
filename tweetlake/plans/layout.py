"""Where the tables of a warehouse lie."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Warehouse:
    """Paths of the warehouse tables under one root folder."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def wide(self) -> str:
        return self.table("tweets_wide")

    @property
    def rejects(self) -> str:
        return self.table("rejects")

    @property
    def ledger(self) -> str:
        return self.table("ledger")

    @property
    def tweets(self) -> str:
        return self.table("tweets")

    @property
    def users(self) -> str:
        return self.table("users")

    @property
    def languages(self) -> str:
        return self.table("languages")

    @property
    def hashtags(self) -> str:
        return self.table("hashtags")

    @property
    def erased(self) -> str:
        return self.table("erased")

    @property
    def history(self) -> str:
        return self.table("user_history")

    @property
    def latest_tweets(self) -> str:
        return self.table("latest_tweets")

    @property
    def load_reports(self) -> str:
        return self.table("load_reports")

    @property
    def known_ids(self) -> str:
        return self.table("known_ids")
