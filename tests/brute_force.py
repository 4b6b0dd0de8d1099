"""Brute-force reference implementation of the ad job: plain Python, one batch at a time."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from typing import NamedTuple

from tests.support import EPOCH, millis_to_datetime


class Click(NamedTuple):
    message_id: int
    batch: object
    day: object
    area: str
    city: str
    user: str
    ad: str


@dataclass
class ReplayResult:
    admitted: list[Click] = field(default_factory=list)
    dropped: list[Click] = field(default_factory=list)
    bans: dict = field(default_factory=dict)
    lifts: Counter = field(default_factory=Counter)

    def count(self, *fields: str) -> list[tuple]:
        counts = Counter(
            tuple(getattr(click, name) for name in fields) for click in self.admitted
        )
        return sorted((*key, click_count) for key, click_count in counts.items())

    def edit(self, user: str | None, edit_kind: str | None) -> None:
        if edit_kind == "add" and user is not None:
            self.bans.setdefault(user, None)
        elif edit_kind == "remove" and user in self.bans:
            del self.bans[user]
            self.lifts[user] += 1

    def history(self) -> list[tuple]:
        users = self.bans.keys() | self.lifts.keys()
        return sorted((user, user in self.bans, self.lifts[user]) for user in users)

    def verdicts(self) -> list[tuple]:
        admitted_counts = Counter(click.user for click in self.admitted)
        dropped_counts = Counter(click.user for click in self.dropped)
        return sorted(
            (user, admitted_counts[user], dropped_counts[user])
            for user in admitted_counts | dropped_counts
        )


def parse(message: tuple, interval: int = 5) -> Click | None:
    message_id, arrived_at, line = message
    fields = (line or "").rstrip(" ").split(" ")
    if len(fields) < 5 or not re.fullmatch("[0-9]{1,13}", fields[0]):
        return None
    batch_start = millis_to_datetime(
        (arrived_at - EPOCH).total_seconds() // interval * interval * 1000
    )
    return Click(
        message_id, batch_start, millis_to_datetime(int(fields[0])).date(), *fields[1:5]
    )


def replay(
    messages, banned_users=(), edits=(), threshold: int = 100, settle: bool = False
) -> ReplayResult:
    """For each batch in order, apply due edits, filter and count clicks, then ban users.

    If `settle` is set, also apply any edits still pending after the last batch.
    """
    batches = defaultdict(list)
    for click in filter(None, map(parse, messages)):
        batches[click.batch].append(click)
    pending_edits = sorted(edits, key=lambda edit: (edit[1], edit[0]))
    result = ReplayResult(bans=dict.fromkeys(banned_users))
    counters = Counter()
    for batch_start in sorted(batches):
        while pending_edits and pending_edits[0][1] <= batch_start:
            result.edit(*pending_edits.pop(0)[2:])
        admitted_clicks = [
            click for click in batches[batch_start] if click.user not in result.bans
        ]
        result.dropped += [
            click for click in batches[batch_start] if click.user in result.bans
        ]
        result.admitted += admitted_clicks
        for click in admitted_clicks:
            counters[click.day, click.user, click.ad] += 1
            if counters[click.day, click.user, click.ad] >= threshold:
                result.bans[click.user] = batch_start
    while settle and pending_edits:
        result.edit(*pending_edits.pop(0)[2:])
    return result
