"""Agent states on a live stream, also while no event arrives.

The state of an agent changes without an event: the call ends, then the wrap-up.
Each agent's last event is kept in Spark's keyed state with a timer for the next
change, so an idle stream costs nothing but the timers that are due.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from ..operators.realtime import FREE_STATUSES, TIME_SCALE

CHANGES = "agent_id string, changed_us bigint, seq bigint, state string"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_LAST_EVENT = "arrived_us bigint, seq bigint, call_end_us bigint, busy_end_us bigint, told_us bigint"


def state_at(now_us: int, call_end_us: int, busy_end_us: int) -> str:
    return "in_call" if now_us < call_end_us else "wrap_up" if now_us < busy_end_us else "free"


def changes_between(after_us: int, until_us: int, call_end_us: int, busy_end_us: int) -> list[tuple[int, str]]:
    """Instants in (after, until] at which the state changes by itself, and the new state."""
    ends = sorted({end for end in (call_end_us, busy_end_us) if after_us < end <= until_us})
    found, state = [], state_at(after_us, call_end_us, busy_end_us)
    for end in ends:
        new = state_at(end, call_end_us, busy_end_us)
        if new != state:
            found.append((end, new))
            state = new
    return found


class AgentStates(StatefulProcessor):
    """Turns events of one agent into changes of state, in order of time."""

    def __init__(self, time_scale: float):
        self.time_scale = time_scale

    def init(self, handle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", _LAST_EVENT)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        last = self.last.get() if self.last.exists() else None
        for event in sorted(rows, key=lambda r: (r.arrived_us, r.seq)):
            if last and (event.arrived_us, event.seq) <= (last[0], last[1]):
                continue
            if last:
                yield from self._told(key, last, event.arrived_us - 1)
            free = event.status in FREE_STATUSES
            ends = [event.arrived_us if free else math.ceil(event.arrived_us + seconds * 1_000_000 / self.time_scale)
                    for seconds in (event.talk_seconds, event.talk_seconds + event.wrap_up_seconds)]
            last = (event.arrived_us, event.seq, *ends, event.arrived_us)
            yield Row(agent_id=key[0], changed_us=event.arrived_us, seq=event.seq, state=state_at(event.arrived_us, *ends))
        yield from self._move_on(key, last, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield from self._move_on(key, self.last.get(), timerValues)

    def _told(self, key, last: tuple, until_us: int) -> Iterator[Row]:
        for at, state in changes_between(last[4], until_us, last[2], last[3]):
            yield Row(agent_id=key[0], changed_us=at, seq=last[1], state=state)

    def _move_on(self, key, last: tuple, timerValues) -> Iterator[Row]:
        """Tell the changes that are due and set a timer for the next one."""
        now_us = timerValues.getCurrentProcessingTimeInMs() * 1000
        yield from self._told(key, last, now_us)
        told = max(last[4], now_us)
        self.last.update((*last[:4], told))
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        ahead = [end for end in last[2:4] if end > told]
        if ahead:
            self.handle.registerTimer(-(-min(ahead) // 1000))


def agent_state_changes(events: DataFrame, time_scale: float = TIME_SCALE) -> DataFrame:
    """Changes of state of every agent, from a stream of decoded events.

    ``events`` is a stream with the columns of ``operators.realtime.realtime_events``.
    A change is told once its time has come: ``agent_id``, ``changed_us`` (microseconds
    of the epoch), ``seq`` of the event behind it and ``state``.  An event that arrives
    after a later one of its agent changes nothing.
    """
    events.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # A missing wait or talk time is zero, as it is where events are decoded.
    rows = events.where("agent_id != ''").select(
        "agent_id", F.unix_micros("arrived_at").alias("arrived_us"), "seq", "status",
        F.coalesce("talk_seconds", F.lit(0)).alias("talk_seconds"),
        F.coalesce("wrap_up_seconds", F.lit(0)).alias("wrap_up_seconds"))
    return rows.groupBy("agent_id").transformWithState(AgentStates(time_scale), CHANGES, "Update", "ProcessingTime")


def latest_states(changes: DataFrame) -> DataFrame:
    """The last change of every agent."""
    last = F.max_by(F.struct("changed_us", "seq", "state"), F.struct("changed_us", "seq"))
    return changes.groupBy("agent_id").agg(last.alias("last")).select("agent_id", "last.*")
