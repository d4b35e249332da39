"""Registry of streaming jobs, keyed by CLI name."""

from cartilha.streaming.consumer import Consumer
from cartilha.streaming.landing import EventLanding, FeedMonitor
from cartilha.streaming.live_rates import LiveRates
from cartilha.streaming.messages import MessageParsing, TargetRevisions
from cartilha.streaming.upserts import ResultUpserts, StudentUpserts
from cartilha.streaming.verdicts import AttainmentChanges

JOBS: dict[str, type[Consumer]] = {
    "landing": EventLanding,
    "monitor": FeedMonitor,
    "results": ResultUpserts,
    "verdicts": AttainmentChanges,
    "students": StudentUpserts,
    "rates": LiveRates,
    "messages": MessageParsing,
    "targets": TargetRevisions,
}
