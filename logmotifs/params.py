"""Tunable parameters of the mining and matching jobs, with their usual defaults."""

from __future__ import annotations

from dataclasses import dataclass

TOPIC = "log-entry"


@dataclass(frozen=True)
class Params:
    """Settings shared by the miner, the matcher and the dashboards.

    min_occurrence: a phrase must occur this often in one window to be frequent.
    top_k: phrases kept per window; the matcher's dictionary draws on the newest 2 * top_k ranked rows.
    max_tokens: the longest phrase mined, in tokens.
    mine_window_s: length of the mining window in seconds (epoch aligned, half open).
    mine_delay_s: how far behind the newest record time a message may arrive before the miner drops it.
    idle_s: a topic partition that is silent while others move on by this long no longer holds windows open.
    rollup_window_ms: bucket of the dashboard rollup in milliseconds.
    match_delay_s: lateness allowed by the streaming rollup.
    tail_horizon_s: the tail only reports hits younger than this.
    """

    min_occurrence: int = 300
    top_k: int = 20
    max_tokens: int = 10
    mine_window_s: int = 60
    mine_delay_s: int = 5
    idle_s: int = 600
    rollup_window_ms: int = 1000
    match_delay_s: int = 1
    tail_horizon_s: int = 300

    @property
    def dictionary_rows(self) -> int:
        return 2 * self.top_k


DEFAULTS = Params()
