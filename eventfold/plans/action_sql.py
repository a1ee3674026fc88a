"""Reference SQL (DuckDB dialect) for the action-log jobs, used to check them.

The statements read the raw ``action_log`` table and re-derive validity with
DuckDB's own JSON functions, independently of the Spark decoders.
"""

# Valid, de-duplicated actions with their decoded fields, or a rejection reason.
ACTIONS_CLASSIFIED = """
WITH r AS (SELECT DISTINCT * FROM action_log),
k AS (
  SELECT *,
    CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN json_type(payload) END AS kind,
    CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
         AND json_type(payload, '$.type') = 'VARCHAR' THEN payload ->> '$.type' END AS tag
  FROM r),
c AS (
  SELECT *,
    CASE WHEN payload IS NULL THEN 'null_payload'
         WHEN NOT json_valid(payload) THEN 'bad_json'
         WHEN kind <> 'OBJECT' THEN 'not_object'
         WHEN tag IS NULL OR tag NOT IN ('ADD_TODO','DELETE_TODO','EDIT_TODO','COMPLETE_TODO',
                                         'COMPLETE_ALL','CLEAR_COMPLETED') THEN 'unknown_type'
         WHEN len(list_filter(json_keys(payload), lambda x: NOT list_contains(
                CASE tag WHEN 'ADD_TODO' THEN ['type','text'] WHEN 'DELETE_TODO' THEN ['type','id']
                         WHEN 'EDIT_TODO' THEN ['type','id','text'] WHEN 'COMPLETE_TODO' THEN ['type','id']
                         ELSE ['type'] END, x))) > 0 THEN 'unknown_property'
         WHEN coalesce(json_type(payload, '$.text'), 'NULL') NOT IN ('VARCHAR', 'NULL')
           OR coalesce(json_type(payload, '$.id'), 'NULL') NOT IN ('VARCHAR', 'NULL') THEN 'bad_value'
    END AS reason
  FROM k)
SELECT seq, log_partition, owner_id, payload, sent_at, logged_at, reason,
  CASE WHEN reason IS NULL THEN tag END AS type,
  CASE WHEN reason IS NULL AND json_type(payload, '$.text') = 'VARCHAR' THEN payload ->> '$.text' END AS text,
  CASE WHEN reason IS NULL AND json_type(payload, '$.id') = 'VARCHAR' THEN payload ->> '$.id' END AS id
FROM c
"""

VALID_ACTIONS = f"SELECT * FROM ({ACTIONS_CLASSIFIED}) WHERE reason IS NULL"

DECODE_ACTIONS = f"""
SELECT seq, owner_id, type, text, id, sent_at, logged_at FROM ({VALID_ACTIONS})
"""

ACTION_DEAD_LETTERS = f"""
SELECT seq, owner_id, payload, reason, logged_at FROM ({ACTIONS_CLASSIFIED}) WHERE reason IS NOT NULL
"""

DEDUPE_ACTION_LOG = "SELECT DISTINCT * FROM action_log"

DERIVE_TRANSACTIONS = f"""
WITH v AS ({VALID_ACTIONS})
SELECT 't-' || seq AS tx_id, seq, owner_id, 'value-assertion' AS kind, 'e-' || seq AS entity,
       'todo-item' AS namespace, 'text' AS name, 'java.lang.String' AS value_type,
       coalesce(to_json(text)::VARCHAR, 'null') AS value_json
FROM v WHERE type = 'ADD_TODO'
UNION ALL
SELECT 't-' || seq, seq, owner_id, 'value-assertion', 'e-' || seq, 'todo-item', 'completed',
       'java.lang.Boolean', 'false'
FROM v WHERE type = 'ADD_TODO'
UNION ALL
SELECT 't-' || seq, seq, owner_id, 'entity-retraction', id, NULL, NULL, NULL, NULL
FROM v WHERE type = 'DELETE_TODO'
"""

DERIVE_UPDATES = f"""
WITH v AS ({VALID_ACTIONS})
SELECT 't-' || seq AS tx_id, seq, owner_id, id AS entity, 'todo-item' AS namespace,
  CASE type WHEN 'EDIT_TODO' THEN 'text' ELSE 'completed' END AS name,
  CASE type WHEN 'EDIT_TODO' THEN 'java.lang.String' ELSE 'java.lang.Boolean' END AS value_type,
  CASE type WHEN 'EDIT_TODO' THEN coalesce(to_json(text)::VARCHAR, 'null') ELSE 'true' END AS value_json
FROM v WHERE type IN ('EDIT_TODO', 'COMPLETE_TODO')
"""

ACTIONS_TO_ENTITIES = f"""
WITH v AS ({VALID_ACTIONS})
SELECT seq, owner_id,
  CASE WHEN type = 'ADD_TODO' THEN 'e-' || seq ELSE id END AS entity,
  type = 'DELETE_TODO' AS deleted,
  CASE WHEN type = 'ADD_TODO' THEN text END AS text,
  CASE WHEN type = 'ADD_TODO' THEN false END AS completed
FROM v WHERE type IN ('ADD_TODO', 'DELETE_TODO')
"""

HOT_OWNERS = """
WITH r AS (SELECT DISTINCT seq, owner_id, log_partition FROM action_log),
n AS (SELECT count(*) AS total FROM r)
SELECT owner_id, count(*) AS records, count(*) / any_value(total) AS share,
       count(DISTINCT log_partition) AS partitions
FROM r, n GROUP BY owner_id HAVING count(*) >= 0.01 * any_value(total)
"""

LATE_ARRIVALS = """
WITH r AS (SELECT DISTINCT seq, log_partition, sent_at, logged_at FROM action_log),
l AS (SELECT *, epoch_us(logged_at) - epoch_us(sent_at) AS lag FROM r)
SELECT CAST(logged_at AS DATE) AS day, log_partition, count(*) AS records,
  count(*) FILTER (WHERE sent_at IS NULL) AS no_clock,
  count(*) FILTER (WHERE lag > 3600000000) AS late,
  count(*) FILTER (WHERE sent_at > logged_at) AS ahead,
  CAST(floor(max(lag) / 1000000) AS BIGINT) AS max_lag_s
FROM l GROUP BY ALL
"""

OWNER_ACTIVITY_DAILY = f"""
SELECT owner_id, CAST(logged_at AS DATE) AS day,
  count(*) FILTER (WHERE type = 'ADD_TODO') AS adds,
  count(*) FILTER (WHERE type = 'DELETE_TODO') AS deletes,
  count(*) FILTER (WHERE type = 'EDIT_TODO') AS edits,
  count(*) FILTER (WHERE type = 'COMPLETE_TODO') AS completes,
  count(*) FILTER (WHERE type = 'COMPLETE_ALL') AS complete_alls,
  count(*) FILTER (WHERE type = 'CLEAR_COMPLETED') AS clears,
  count(*) AS total
FROM ({VALID_ACTIONS}) GROUP BY ALL
"""

DAILY_ACTIVE_OWNERS = f"""
SELECT CAST(logged_at AS DATE) AS day, count(DISTINCT owner_id) AS owners, count(*) AS actions
FROM ({VALID_ACTIONS}) GROUP BY ALL
"""

OWNER_RETENTION_WEEKLY = f"""
WITH w AS (SELECT DISTINCT owner_id, CAST(date_trunc('week', logged_at) AS DATE) AS week FROM ({VALID_ACTIONS})),
c AS (SELECT owner_id, min(week) AS cohort FROM w GROUP BY owner_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT c.cohort, CAST((w.week - c.cohort) / 7 AS INTEGER) AS week_offset, s.cohort_size, count(*) AS active
FROM w JOIN c USING (owner_id) JOIN s USING (cohort) GROUP BY ALL
"""

# The replay: born, done and dead positions of every item.
LIFECYCLE = f"""
WITH va AS ({VALID_ACTIONS}),
b AS (SELECT owner_id, 'e-' || seq AS entity, seq AS born, logged_at AS born_at FROM va WHERE type = 'ADD_TODO'),
f AS (
  SELECT b.entity,
    min(a.seq) FILTER (WHERE a.type = 'COMPLETE_TODO') AS c1,
    min(a.seq) FILTER (WHERE a.type = 'DELETE_TODO') AS d1
  FROM b JOIN va a ON a.owner_id = b.owner_id AND a.id = b.entity AND a.seq > b.born
  GROUP BY b.entity),
ca AS (
  SELECT b.entity, min(a.seq) AS ca FROM b JOIN va a
    ON a.owner_id = b.owner_id AND a.type = 'COMPLETE_ALL' AND a.seq > b.born GROUP BY b.entity),
dn AS (
  SELECT b.*, f.d1,
    CASE WHEN least(f.c1, ca.ca) < coalesce(f.d1, 9223372036854775807) THEN least(f.c1, ca.ca) END AS done
  FROM b LEFT JOIN f USING (entity) LEFT JOIN ca USING (entity)),
cc AS (
  SELECT dn.entity, min(a.seq) AS cc FROM dn JOIN va a
    ON a.owner_id = dn.owner_id AND a.type = 'CLEAR_COMPLETED' AND a.seq > dn.done GROUP BY dn.entity),
life AS (SELECT dn.*, least(dn.d1, cc.cc) AS dead, cc.cc FROM dn LEFT JOIN cc USING (entity))
SELECT life.*, t1.logged_at AS done_at, t2.logged_at AS dead_at,
  t1.type AS done_type, t2.type AS dead_type
FROM life LEFT JOIN va t1 ON t1.seq = life.done LEFT JOIN va t2 ON t2.seq = life.dead
"""

ITEM_LIFECYCLE = f"""
SELECT entity, owner_id, born AS born_seq, done AS done_seq, dead AS dead_seq, born_at, done_at, dead_at
FROM ({LIFECYCLE})
"""

COMPLETE_ALL = f"""
SELECT done AS source_seq, owner_id, 'COMPLETE_TODO' AS type, entity AS id
FROM ({LIFECYCLE}) WHERE done_type = 'COMPLETE_ALL'
"""

CLEAR_COMPLETED = f"""
SELECT dead AS source_seq, owner_id, 'DELETE_TODO' AS type, entity AS id
FROM ({LIFECYCLE}) WHERE dead_type = 'CLEAR_COMPLETED'
"""

OWNER_ITEM_COUNTS = f"""
WITH l AS ({LIFECYCLE})
SELECT owner_id, count(*) AS added, count(*) FILTER (WHERE dead IS NULL) AS live,
  count(*) FILTER (WHERE dead IS NULL AND done IS NULL) AS active,
  count(*) FILTER (WHERE dead IS NULL AND done IS NOT NULL) AS completed,
  count(*) FILTER (WHERE dead IS NOT NULL) AS removed
FROM l GROUP BY owner_id
"""

REJECTED_TARGETS = f"""
WITH va AS ({VALID_ACTIONS}), l AS ({LIFECYCLE}),
t AS (SELECT a.seq, a.owner_id, a.type, a.id, l.owner_id AS item_owner, l.born, l.dead
      FROM va a LEFT JOIN l ON l.entity = a.id
      WHERE a.type IN ('DELETE_TODO', 'EDIT_TODO', 'COMPLETE_TODO')),
j AS (SELECT *,
  CASE WHEN id IS NULL THEN 'null_id'
       WHEN born IS NULL OR born >= seq THEN 'never_added'
       WHEN item_owner <> owner_id THEN 'other_owner'
       WHEN type = 'DELETE_TODO' AND dead = seq THEN NULL
       WHEN type <> 'DELETE_TODO' AND (dead IS NULL OR seq < dead) THEN NULL
       ELSE 'not_live' END AS reason FROM t)
SELECT seq, owner_id, type, id, reason FROM j WHERE reason IS NOT NULL
"""

EDITS_AFTER_DELETE = f"""
WITH va AS ({VALID_ACTIONS}),
b AS (SELECT 'e-' || seq AS entity, owner_id, seq AS born FROM va WHERE type = 'ADD_TODO'),
d AS (SELECT b.entity, min(a.seq) AS deleted_seq FROM b JOIN va a
      ON a.type = 'DELETE_TODO' AND a.id = b.entity AND a.seq > b.born GROUP BY b.entity)
SELECT b.entity, b.owner_id, d.deleted_seq, min(a.seq) AS first_revive_seq, count(*) AS revivals
FROM b JOIN d USING (entity) JOIN va a ON a.type IN ('EDIT_TODO', 'COMPLETE_TODO') AND a.id = b.entity
  AND a.seq > d.deleted_seq
GROUP BY ALL
"""

DAILY_LIVE_ITEM_COUNTS = f"""
WITH va AS ({VALID_ACTIONS}), l AS ({LIFECYCLE}),
days AS (SELECT CAST(unnest(generate_series(min(CAST(logged_at AS DATE)), max(CAST(logged_at AS DATE)),
                                            INTERVAL 1 DAY)) AS DATE) AS day FROM va)
SELECT day,
  (SELECT count(*) FROM l WHERE CAST(born_at AS DATE) <= day
     AND NOT coalesce(CAST(dead_at AS DATE) <= day, false)) AS live,
  (SELECT count(*) FROM l WHERE CAST(born_at AS DATE) <= day
     AND NOT coalesce(CAST(dead_at AS DATE) <= day, false) AND CAST(done_at AS DATE) <= day) AS completed,
  (SELECT count(*) FROM l WHERE CAST(born_at AS DATE) = day) AS added,
  (SELECT count(*) FROM l WHERE CAST(dead_at AS DATE) = day) AS removed
FROM days
"""

COMPLETION_RATE_DAILY = f"""
SELECT CAST(born_at AS DATE) AS day, count(*) AS added,
  count(*) FILTER (WHERE done_at <= born_at + INTERVAL 7 DAY) AS done_7d,
  count(*) FILTER (WHERE done_at <= born_at + INTERVAL 7 DAY) / count(*) AS rate
FROM ({LIFECYCLE}) GROUP BY ALL
"""

TODO_ITEMS_CURRENT = f"""
WITH va AS ({VALID_ACTIONS}), l AS ({LIFECYCLE}),
acc AS (SELECT a.*, l.entity FROM va a JOIN l ON l.entity = a.id AND l.owner_id = a.owner_id
        WHERE a.type IN ('EDIT_TODO', 'COMPLETE_TODO') AND a.seq > l.born AND (l.dead IS NULL OR a.seq < l.dead)),
e AS (SELECT entity, arg_max(text, seq) FILTER (WHERE type = 'EDIT_TODO') AS edit_text,
        max(seq) FILTER (WHERE type = 'EDIT_TODO') AS edit_seq, max(seq) AS touch FROM acc GROUP BY entity)
SELECT l.entity, l.owner_id, CASE WHEN e.edit_seq IS NOT NULL THEN e.edit_text ELSE a.text END AS text,
  l.done IS NOT NULL AS completed, l.born AS added_seq,
  greatest(l.born, e.touch, CASE WHEN l.done_type = 'COMPLETE_ALL' THEN l.done END) AS last_seq
FROM l JOIN va a ON a.seq = l.born LEFT JOIN e USING (entity) WHERE l.dead IS NULL
"""
