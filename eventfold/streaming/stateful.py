"""Keyed state for the streaming replay (per owner) and the fold (per entity).

Both keep one state entry per item or field and read each
micro-batch in seq order, a bounded number of records at a time.  So a batch
changes only the entries that it touches, and neither a long history nor a busy
key needs memory.  A key's records arrive in seq order, so each key remembers
only the last seq it applied: whatever is not newer is a redelivered copy and
is skipped.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor

ROWS_AT_ONCE = 10_000

# Spark starts keyed state in a Python process beside its driver that does not get the files sent to the workers, so
# the processors travel with their code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def in_order(records: DataFrame, key: str, *order: str) -> DataFrame:
    """Each micro-batch dealt by ``key`` and sorted by it and ``order``.

    Keyed state needs no further shuffle or sort then, and hands every key its
    records in this order.  Start the query with ``sorted_batches``.
    """
    return records.repartition(key).sortWithinPartitions(key, *order)


class OrderedProcessor(StatefulProcessor):
    """Applies each key's new records one by one and emits the rows that :meth:`apply` yields.

    Subclasses set ``OUT``, the columns of these rows.
    """

    OUT: str

    @classmethod
    def over(cls, records: DataFrame, key: str, *order: str) -> DataFrame:
        return in_order(records, key, *order).groupBy(key).transformWithStateInPandas(cls(), cls.OUT, "append", "none")

    def start(self, key) -> None:
        """Called before the records of a key."""

    def apply(self, record) -> Iterator[dict]:
        """Rows of one record."""
        raise NotImplementedError

    def finish(self) -> Iterator[dict]:
        """Rows after the last record; the place to store what changed."""
        yield from ()

    def records(self, frames: Iterator[pd.DataFrame]) -> Iterator:
        """The records one by one, missing values as None."""
        last = None
        for frame in frames:
            frame = frame.astype(object).where(frame.notna(), None)
            for record in frame.itertuples(index=False):
                if last is not None and record.seq < last:
                    raise RuntimeError(f"record {record.seq} came after {last}; records must be read through in_order")
                last = record.seq
                yield record

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        columns = [column.split()[0] for column in self.OUT.split(", ")]

        def produced():
            self.start(key[0])
            for record in self.records(rows):
                yield from self.apply(record)
            yield from self.finish()

        held = []
        for row in produced():
            held.append([row.get(column) for column in columns])
            if len(held) >= ROWS_AT_ONCE:
                yield pd.DataFrame(held, columns=columns, dtype=object)
                held = []
        yield pd.DataFrame(held, columns=columns, dtype=object)


class OwnerReplay(OrderedProcessor):
    """Replays an owner's actions on one entry per live item: open items in one map, completed ones in another.

    Actions with a reason are invalid and only go to the dead letters.
    """

    # Facts, bulk expansions, dead letters, targets that are no live item, and footer counts.
    OUT = ("out string, seq long, owner_id long, kind string, entity string, name string, "
           "value_json string, type string, id string, reason string, payload string, added long, "
           "live long, completed long")

    def init(self, handle) -> None:
        self.items = {done: handle.getMapState(name, "id string", "seq long") for done, name in ((False, "open"), (True, "completed"))}
        self.totals = handle.getValueState("totals", "added long, open long, completed long, last_seq long")

    def start(self, key) -> None:
        self.owner = int(key)
        self.added, self.open, self.completed, self.last = self.totals.get() if self.totals.exists() else (0, 0, 0, None)

    def row(self, out: str, seq: int, **values) -> dict:
        return dict(out=out, seq=seq, owner_id=self.owner, **values)

    def asserted(self, seq: int, entity: str, name: str, value: str) -> dict:
        return self.row("fact", seq, kind="value-assertion", entity=entity, name=name, value_json=value)

    def apply(self, r) -> Iterator[dict]:
        seq = int(r.seq)
        if self.last is not None and seq <= self.last:
            return  # a redelivered copy
        self.last = seq
        if r.reason is not None:
            yield self.row("dead", seq, reason=r.reason, payload=r.payload)
        elif r.type == "ADD_TODO":
            self.items[False].updateValue((f"e-{seq}",), (seq,))
            self.added += 1
            self.open += 1
            yield self.asserted(seq, f"e-{seq}", "text", json.dumps(r.text, ensure_ascii=False))
            yield self.asserted(seq, f"e-{seq}", "completed", "false")
        elif r.type in ("COMPLETE_ALL", "CLEAR_COMPLETED"):
            yield from self.apply_to_all(seq, r.type)
        else:
            yield from self.apply_to_target(seq, r.type, r.id, r.text)

    def apply_to_target(self, seq: int, action: str, target: str | None, text: str | None) -> Iterator[dict]:
        done = next((d for d, items in self.items.items() if target is not None and items.containsKey((target,))), None)
        if action == "DELETE_TODO" and target is not None:
            yield self.row("fact", seq, kind="entity-retraction", entity=target)
        if done is None:
            yield self.row("miss", seq, type=action, id=target, reason="null_id" if target is None else "no_live_item")
        elif action == "EDIT_TODO":
            yield self.asserted(seq, target, "text", json.dumps(text, ensure_ascii=False))
        elif action == "DELETE_TODO":
            self.items[done].removeKey((target,))
            self.completed -= done
            self.open -= not done
        else:
            yield self.asserted(seq, target, "completed", "true")
            if not done:
                self.items[False].removeKey((target,))
                self.items[True].updateValue((target,), (seq,))
                self.completed += 1
                self.open -= 1

    def apply_to_all(self, seq: int, action: str) -> Iterator[dict]:
        clear = action == "CLEAR_COMPLETED"
        if not (self.completed if clear else self.open):
            return
        for (item,) in self.items[clear].keys():
            if clear:
                yield self.row("fact", seq, kind="entity-retraction", entity=item)
            else:
                self.items[True].updateValue((item,), (seq,))
                yield self.asserted(seq, item, "completed", "true")
            yield self.row("bulk", seq, type="DELETE_TODO" if clear else "COMPLETE_TODO", id=item)
        self.items[clear].clear()
        self.completed, self.open = (0, self.open) if clear else (self.completed + self.open, 0)

    def finish(self) -> Iterator[dict]:
        self.totals.update((self.added, self.open, self.completed, self.last))
        yield self.row("counts", self.last, added=self.added, live=self.open + self.completed, completed=self.completed)


def replay_owners(actions: DataFrame) -> DataFrame:
    """Stateful replay of classified actions (seq, owner_id, type, text, id, reason, payload) per owner."""
    return OwnerReplay.over(actions, "owner_id", "seq")


class EntityFold(OrderedProcessor):
    """Folds an entity's facts into its fields, one state entry per field."""

    # Full updates and expanded facts.
    OUT = ("out string, seq long, pos int, sub int, kind string, entity string, name string, "
           "value_json string, fields map<string,string>")

    def init(self, handle) -> None:
        self.stored = handle.getMapState("fields", "name string", "value_json string")
        self.applied = handle.getValueState("applied", "last_seq long")

    def start(self, key) -> None:
        self.entity = key
        self.fields = {name: value for (name,), (value,) in self.stored.iterator()}
        self.before = dict(self.fields)
        self.last = self.applied.get()[0] if self.applied.exists() else None
        self.at = None  # seq and pos of the fact applied last

    def row(self, out: str, seq: int, **values) -> dict:
        return dict(out=out, seq=seq, entity=self.entity, **values)

    def update(self) -> Iterator[dict]:
        """The whole entity after the transaction that was read last."""
        if self.at:
            yield self.row("update", self.at[0], fields=dict(sorted(self.fields.items())) or None)

    def apply(self, f) -> Iterator[dict]:
        seq, pos = int(f.seq), int(f.pos)
        if self.last is not None and seq <= self.last or self.at == (seq, pos):
            return  # of a redelivered copy
        if self.at and self.at[0] != seq:
            yield from self.update()
        self.at = seq, pos
        if f.kind == "entity-retraction":
            for sub, name in enumerate(sorted(self.fields)):
                yield self.row("fact", seq, pos=pos, sub=sub, kind="attribute-retraction", name=name)
            self.fields = {}
            return
        yield self.row("fact", seq, pos=pos, sub=0, kind=f.kind, name=f.name, value_json=f.value_json)
        if f.kind == "value-assertion":
            self.fields[f.name] = f.value_json
        else:
            self.fields.pop(f.name, None)

    def finish(self) -> Iterator[dict]:
        yield from self.update()
        for name in self.before.keys() - self.fields.keys():
            self.stored.removeKey((name,))
        for name, value in self.fields.items():
            if self.before.get(name) != value:
                self.stored.updateValue((name,), (value,))
        if self.at:
            self.applied.update((self.at[0],))


def fold_entities(facts: DataFrame) -> DataFrame:
    """Stateful fold of facts (seq, pos, kind, entity, name, value_json) per entity."""
    return EntityFold.over(facts, "entity", "seq", "pos")
