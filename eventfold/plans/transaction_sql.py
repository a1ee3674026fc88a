"""Reference SQL (DuckDB dialect) for the transaction-log jobs, used to check them."""

# Every tx_log record with the first rejection reason (null when valid).
TX_CLASSIFIED = """
WITH r AS (SELECT DISTINCT * FROM tx_log),
k AS (
  SELECT *, payload IS NOT NULL AND json_valid(payload) AS parsed FROM r),
e AS (
  SELECT *,
    CASE WHEN parsed AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.facts') = 'ARRAY'
         THEN CAST(json_extract(payload, '$.facts') AS JSON[]) END AS elems
  FROM k),
c AS (
  SELECT *,
    CASE WHEN payload IS NULL THEN 'null_payload'
         WHEN NOT parsed THEN 'bad_json'
         WHEN json_type(payload) <> 'OBJECT' THEN 'not_object'
         WHEN len(list_filter(json_keys(payload), lambda x: x <> 'facts')) > 0 THEN 'unknown_property'
         WHEN coalesce(json_type(payload, '$.facts'), '') <> 'ARRAY' THEN 'missing_facts'
         WHEN len(list_filter(elems, lambda f: NOT coalesce(
              json_type(f) = 'OBJECT'
              AND json_type(f, '$."@type"') = 'VARCHAR'
              AND (f ->> '$."@type"') IN ('value-assertion', 'entity-retraction', 'attribute-retraction')
              AND json_type(f, '$.entity') = 'VARCHAR'
              AND len(list_filter(json_keys(f), lambda x: NOT list_contains(
                    CASE f ->> '$."@type"'
                      WHEN 'value-assertion' THEN ['@type', 'entity', 'attribute', 'value']
                      WHEN 'entity-retraction' THEN ['@type', 'entity']
                      ELSE ['@type', 'entity', 'attribute'] END, x))) = 0
              AND ((f ->> '$."@type"') = 'entity-retraction' OR (
                    json_type(f, '$.attribute') = 'OBJECT'
                    AND json_type(f, '$.attribute.name') = 'VARCHAR'
                    AND len(list_filter(json_keys(f, '$.attribute'),
                                        lambda x: x NOT IN ('namespace', 'name', 'type'))) = 0)),
              false))) > 0 THEN 'bad_fact'
    END AS reason
  FROM e)
SELECT * FROM c
"""

TRANSACTION_DEAD_LETTERS = f"""
SELECT seq, tx_key, owner_id, payload, reason FROM ({TX_CLASSIFIED}) WHERE reason IS NOT NULL
"""

# One row per fact of every valid transaction; value_json is DuckDB's JSON text of the value.
FACTS = f"""
WITH v AS (SELECT * FROM ({TX_CLASSIFIED}) WHERE reason IS NULL),
x AS (SELECT seq, tx_key, owner_id, logged_at, unnest(elems) AS f,
             unnest(generate_series(0, len(elems) - 1)) AS pos FROM v)
SELECT seq, tx_key, owner_id, logged_at, CAST(pos AS INTEGER) AS pos,
  f ->> '$."@type"' AS kind, f ->> '$.entity' AS entity,
  CASE WHEN f ->> '$."@type"' <> 'entity-retraction' THEN f ->> '$.attribute.namespace' END AS namespace,
  CASE WHEN f ->> '$."@type"' <> 'entity-retraction' THEN f ->> '$.attribute.name' END AS name,
  CASE WHEN f ->> '$."@type"' <> 'entity-retraction' THEN f ->> '$.attribute.type' END AS value_type,
  CASE WHEN f ->> '$."@type"' = 'value-assertion'
       THEN coalesce(CAST(json_extract(f, '$.value') AS VARCHAR), 'null') END AS value_json
FROM x
"""

TRANSACTION_SIZE_PROFILE = f"""
WITH v AS (SELECT * FROM ({TX_CLASSIFIED}) WHERE reason IS NULL)
SELECT CAST(len(elems) AS INTEGER) AS facts,
  CAST(len(list_distinct(list_transform(elems, lambda f: f ->> '$.entity'))) AS INTEGER) AS entities,
  count(*) AS transactions
FROM v GROUP BY ALL
"""

EXPLODE_FACTS = f"""
SELECT seq, tx_key, owner_id, pos, kind, entity, namespace, name, value_type, value_json FROM ({FACTS})
"""

# Entity log records with the first rejection reason.
ENTITY_CLASSIFIED = """
WITH r AS (SELECT DISTINCT * FROM entity_log)
SELECT *,
  CASE WHEN entity IS NULL THEN 'null_entity'
       WHEN fields IS NULL THEN NULL
       WHEN NOT json_valid(fields) THEN 'bad_json'
       WHEN json_type(fields) <> 'OBJECT' THEN 'not_object' END AS reason
FROM r
"""

ENTITY_DEAD_LETTERS = f"""
SELECT seq, entity, fields, reason, logged_at FROM ({ENTITY_CLASSIFIED}) WHERE reason IS NOT NULL
"""

LATEST_BY_KEY = f"""
WITH v AS (SELECT * FROM ({ENTITY_CLASSIFIED}) WHERE reason IS NULL),
n AS (SELECT entity, max(seq) AS seq FROM v GROUP BY entity)
SELECT v.entity, v.seq, v.fields FROM v JOIN n USING (entity, seq) WHERE v.fields IS NOT NULL
"""

COMPACT_ENTITY_LOG = """
WITH r AS (SELECT DISTINCT * FROM entity_log WHERE entity IS NOT NULL),
n AS (SELECT entity, max(seq) AS seq FROM r GROUP BY entity)
SELECT r.entity, r.seq, r.fields, r.logged_at FROM r JOIN n USING (entity, seq)
"""

COMPACT_WITH_RETENTION = f"""
SELECT * FROM ({COMPACT_ENTITY_LOG})
WHERE NOT (fields IS NULL AND logged_at < (SELECT max(logged_at) FROM entity_log) - INTERVAL 7 DAY)
"""

REDELIVERY_REPORT = """
WITH c AS (
  SELECT 'action_log' AS log, log_partition, seq, count(*) AS n FROM action_log GROUP BY ALL
  UNION ALL SELECT 'tx_log', NULL, seq, count(*) FROM tx_log GROUP BY ALL
  UNION ALL SELECT 'fact_log', NULL, seq, count(*) FROM fact_log GROUP BY ALL
  UNION ALL SELECT 'entity_log', NULL, seq, count(*) FROM entity_log GROUP BY ALL)
SELECT log, CAST(log_partition AS INTEGER) AS log_partition, CAST(sum(n) AS BIGINT) AS rows,
  count(*) AS records, count(*) FILTER (WHERE n > 1) AS redelivered, CAST(sum(n) - count(*) AS BIGINT) AS extra
FROM c GROUP BY ALL
"""

# Loose-fact groups with their declared count and the first reason they are incomplete.
FACT_GROUPS = f"""
WITH r AS (SELECT DISTINCT * FROM fact_log),
v AS (
  SELECT r.*, CASE WHEN json_valid(fact) THEN (json_type(fact) = 'OBJECT'
    AND json_type(fact, '$."@type"') = 'VARCHAR'
    AND (fact ->> '$."@type"') IN ('value-assertion', 'entity-retraction', 'attribute-retraction')
    AND json_type(fact, '$.entity') = 'VARCHAR'
    AND len(list_filter(json_keys(fact), lambda x: NOT list_contains(
          CASE fact ->> '$."@type"'
            WHEN 'value-assertion' THEN ['@type', 'entity', 'attribute', 'value']
            WHEN 'entity-retraction' THEN ['@type', 'entity']
            ELSE ['@type', 'entity', 'attribute'] END, x))) = 0
    AND ((fact ->> '$."@type"') = 'entity-retraction' OR (
          json_type(fact, '$.attribute') = 'OBJECT' AND json_type(fact, '$.attribute.name') = 'VARCHAR'
          AND len(list_filter(json_keys(fact, '$.attribute'),
                              lambda x: x NOT IN ('namespace', 'name', 'type'))) = 0))) IS TRUE
    ELSE false END AS ok
  FROM r),
p AS (SELECT tx_key, pos, count(DISTINCT fact) AS texts FROM v GROUP BY ALL),
g AS (
  SELECT tx_key, min(owner_id) AS owner_id, count(DISTINCT fact_count) AS counts, min(fact_count) AS n,
    bool_and(ok) AS all_ok, min(pos) AS min_pos, max(pos) AS max_pos, count(DISTINCT pos) AS received,
    max(seq) AS released_seq, count(*) AS records, min(logged_at) AS first_at, max(logged_at) AS last_at
  FROM v GROUP BY tx_key)
SELECT g.*, CASE WHEN counts <> 1 THEN NULL ELSE n END AS fact_count,
  CASE WHEN counts <> 1 THEN 'conflicting_count'
       WHEN NOT all_ok THEN 'bad_fact'
       WHEN (SELECT max(texts) FROM p WHERE p.tx_key = g.tx_key) > 1 THEN 'conflicting_fact'
       WHEN min_pos < 0 OR max_pos >= n THEN 'out_of_range'
       WHEN received < n THEN 'missing' END AS reason
FROM g
"""

PENDING_TRANSACTIONS = f"""
SELECT tx_key, owner_id, CAST(fact_count AS INTEGER) AS fact_count, CAST(received AS INTEGER) AS received,
  reason, first_at, last_at
FROM ({FACT_GROUPS}) WHERE reason IS NOT NULL
"""

ASSEMBLY_LATENCY = f"""
SELECT tx_key, first_at, last_at,
  CAST(floor((epoch_us(last_at) - epoch_us(first_at)) / 1000) AS BIGINT) AS latency_ms, records
FROM ({FACT_GROUPS}) WHERE reason IS NULL
"""

FACT_CONFLICTS = f"""
WITH f AS ({FACTS})
SELECT seq, entity, 'value_conflict' AS conflict, name FROM f WHERE kind = 'value-assertion'
GROUP BY seq, entity, name HAVING count(DISTINCT json(value_json)) > 1
UNION ALL
SELECT seq, entity, 'mixed_retraction', NULL FROM f GROUP BY seq, entity
HAVING count(*) FILTER (WHERE kind = 'entity-retraction') > 0 AND count(*) FILTER (WHERE kind = 'value-assertion') > 0
"""

NAMESPACE_COLLISIONS = f"""
WITH f AS ({FACTS})
SELECT entity, name, list_sort(list_distinct(list(namespace))) AS namespaces, count(*) AS assertions
FROM f WHERE kind = 'value-assertion' GROUP BY entity, name HAVING count(DISTINCT namespace) >= 2
"""

