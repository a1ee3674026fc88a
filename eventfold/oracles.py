"""Reference SQL (DuckDB) for queries whose result plain SQL can state.

Each statement reads the raw tables as views named after them and is written
independently of the Spark jobs, to check them.  Queries that return JSON
text, maps or approximate values have no entry here; their tests compare
them with sequential models instead.
"""

from eventfold.plans import action_sql as a
from eventfold.plans import transaction_sql as t

ORACLES: dict[str, str] = {
    "decode_actions": a.DECODE_ACTIONS,
    "action_dead_letters": a.ACTION_DEAD_LETTERS,
    "dedupe_action_log": a.DEDUPE_ACTION_LOG,
    "derive_transactions": a.DERIVE_TRANSACTIONS,
    "derive_updates": a.DERIVE_UPDATES,
    "actions_to_entities": a.ACTIONS_TO_ENTITIES,
    "hot_owners": a.HOT_OWNERS,
    "late_arrivals": a.LATE_ARRIVALS,
    "owner_activity_daily": a.OWNER_ACTIVITY_DAILY,
    "daily_active_owners": a.DAILY_ACTIVE_OWNERS,
    "owner_retention_weekly": a.OWNER_RETENTION_WEEKLY,
    "item_lifecycle": a.ITEM_LIFECYCLE,
    "complete_all": a.COMPLETE_ALL,
    "clear_completed": a.CLEAR_COMPLETED,
    "owner_item_counts": a.OWNER_ITEM_COUNTS,
    "rejected_targets": a.REJECTED_TARGETS,
    "edits_after_delete": a.EDITS_AFTER_DELETE,
    "daily_live_item_counts": a.DAILY_LIVE_ITEM_COUNTS,
    "completion_rate_daily": a.COMPLETION_RATE_DAILY,
    "todo_items_current": a.TODO_ITEMS_CURRENT,
    "transaction_dead_letters": t.TRANSACTION_DEAD_LETTERS,
    "transaction_size_profile": t.TRANSACTION_SIZE_PROFILE,
    "explode_facts": t.EXPLODE_FACTS,
    "redelivery_report": t.REDELIVERY_REPORT,
    "pending_transactions": t.PENDING_TRANSACTIONS,
    "assembly_latency": t.ASSEMBLY_LATENCY,
    "fact_conflicts": t.FACT_CONFLICTS,
    "namespace_collisions": t.NAMESPACE_COLLISIONS,
}
