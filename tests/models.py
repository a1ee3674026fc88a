"""Small sequential models of the replay and of the fact fold, for checking the Spark jobs."""

from __future__ import annotations

import json
from collections import defaultdict


def canonical(text):
    """JSON text in a canonical form, so equal parsed values compare equal."""
    if text is None:
        return None
    return json.dumps(json.loads(text), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


class Item:
    def __init__(self, owner, born, text):
        self.owner, self.born, self.text = owner, born, text
        self.done = self.dead = None
        self.last = born


def replay(actions):
    """Apply valid actions (dicts with seq, owner_id, type, text, id) one at a time, in seq order."""
    items, by_owner = {}, defaultdict(list)
    facts, rejected, expansions = [], [], []

    def fact(seq, owner, kind, entity, name, value):
        facts.append((f"t-{seq}", seq, owner, kind, entity, name, value))

    for a in sorted(actions, key=lambda r: r["seq"]):
        s, o, t = a["seq"], a["owner_id"], a["type"]
        if t == "ADD_TODO":
            e = f"e-{s}"
            items[e] = Item(o, s, a["text"])
            by_owner[o].append(e)
            fact(s, o, "value-assertion", e, "text", json.dumps(a["text"]))
            fact(s, o, "value-assertion", e, "completed", "false")
        elif t in ("DELETE_TODO", "EDIT_TODO", "COMPLETE_TODO"):
            it = items.get(a["id"]) if a["id"] is not None else None
            live = it is not None and it.owner == o and it.dead is None
            if t == "DELETE_TODO":
                if a["id"] is not None:
                    fact(s, o, "entity-retraction", a["id"], None, None)
                if live:
                    it.dead = s
            elif t == "EDIT_TODO" and live:
                it.text, it.last = a["text"], s
                fact(s, o, "value-assertion", a["id"], "text", json.dumps(a["text"]))
            elif t == "COMPLETE_TODO" and live:
                it.done = it.done or s
                it.last = s
                fact(s, o, "value-assertion", a["id"], "completed", "true")
            if not live:
                reason = ("null_id" if a["id"] is None else "never_added" if it is None
                          else "other_owner" if it.owner != o else "not_live")
                rejected.append((s, o, t, a["id"], reason))
        elif t == "COMPLETE_ALL":
            for e in by_owner[o]:
                it = items[e]
                if it.dead is None and it.done is None:
                    it.done, it.last = s, s
                    fact(s, o, "value-assertion", e, "completed", "true")
                    expansions.append((s, o, "COMPLETE_TODO", e))
        elif t == "CLEAR_COMPLETED":
            for e in by_owner[o]:
                it = items[e]
                if it.dead is None and it.done is not None:
                    it.dead = s
                    fact(s, o, "entity-retraction", e, None, None)
                    expansions.append((s, o, "DELETE_TODO", e))
    return items, facts, rejected, expansions


def fold(facts):
    """Apply facts (dicts with seq, pos, kind, entity, name, value_json) in (seq, pos) order.

    Returns the final maps, the map after each (seq, entity) touch, and the
    fact list with entity retractions expanded into attribute retractions.
    """
    state, after, expanded = defaultdict(dict), {}, []
    ordered = sorted(facts, key=lambda f: (f["seq"], f["pos"]))
    for f in ordered:
        e, kind = f["entity"], f["kind"]
        if kind == "entity-retraction":
            for i, name in enumerate(sorted(state[e])):
                expanded.append((f["seq"], f["pos"], i, "attribute-retraction", e, name, None))
            state[e] = {}
        else:
            expanded.append((f["seq"], f["pos"], 0, kind, e, f["name"], canonical(f["value_json"])))
            if kind == "value-assertion":
                state[e][f["name"]] = canonical(f["value_json"])
            else:
                state[e].pop(f["name"], None)
        after[(f["seq"], e)] = dict(state[e]) or None
    final = {e: m for e, m in state.items() if m}
    return final, after, expanded
