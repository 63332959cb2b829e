"""Structured Streaming jobs that update tables with exactly-once semantics across restarts."""

from coembed.streaming.cost_monitor import CostMonitor
from coembed.streaming.counts import DailyWordCounts, TripleFileTotals
from coembed.streaming.daily_training import DailyTraining
from coembed.streaming.scoring import PairScorer

__all__ = [
    "CostMonitor",
    "DailyTraining",
    "DailyWordCounts",
    "PairScorer",
    "TripleFileTotals",
]
