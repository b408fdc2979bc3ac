-- Row versions valid on 2025-02-15 beside the rows of a replay to that time.
WITH history AS (
WITH ev AS (SELECT DISTINCT * FROM loan_changes WHERE id IS NOT NULL OR __m_op = 'T'),
r AS (SELECT *, CASE WHEN __m_op = 'B' THEN 0 ELSE 1 END AS rk FROM ev),
c AS (
  SELECT *, lead(__tx_commit_ts) OVER (PARTITION BY id ORDER BY __tx_commit_ts, __tx_id, __m_ord, rk) AS next_ts
  FROM r WHERE __m_op IN ('I', 'U', 'D')
), t AS (SELECT __tx_commit_ts AS tts, __tx_id AS ttx, __m_ord AS tord FROM r WHERE __m_op = 'T'),
v AS (
  SELECT c.*, (SELECT min(tts) FROM t WHERE (tts, ttx, tord, 1) > (c.__tx_commit_ts, c.__tx_id, c.__m_ord, c.rk)) AS next_t
  FROM c WHERE __m_op IN ('I', 'U')
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY __tx_commit_ts, __tx_id, __m_ord, rk) AS version,
       __tx_commit_ts AS valid_from,
       CASE WHEN next_ts IS NULL THEN next_t WHEN next_t IS NULL THEN next_ts ELSE least(next_ts, next_t) END AS valid_to,
       __m_op AS op, created_at, updated_at, user_id, product_id, interest_rate, amount, interest, duration, first_due_date, last_due_date, is_paid_off, note
FROM v
), v AS (
  SELECT * FROM history WHERE valid_from <= TIMESTAMPTZ '2025-02-15 00:00:00+00'
    AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2025-02-15 00:00:00+00')
), e AS (
  SELECT *, (__tx_commit_ts, __tx_id, __m_ord, CASE WHEN __m_op = 'B' THEN 0 ELSE 1 END) AS pos FROM loan_changes
  WHERE __tx_commit_ts <= TIMESTAMPTZ '2025-02-15 00:00:00+00' AND (id IS NOT NULL OR __m_op = 'T')
), l AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos DESC) AS rn FROM e
  WHERE __m_op <> 'T' AND coalesce(pos > (SELECT max(pos) FROM e WHERE __m_op = 'T'), true)
), r AS (SELECT * FROM l WHERE rn = 1 AND __m_op IN ('I', 'U')),
j AS (
  SELECT coalesce(v.id, r.id) AS id, v.version, v.valid_from, v.valid_to, v.op, v.created_at, v.updated_at, v.user_id, v.product_id, v.interest_rate, v.amount, v.interest, v.duration, v.first_due_date, v.last_due_date, v.is_paid_off, v.note,
    r.id IS NOT NULL AS in_replica, v.id IS NOT NULL AS in_history,
    list_filter([CASE WHEN v.created_at IS DISTINCT FROM r.created_at THEN 'created_at' END,
    CASE WHEN v.updated_at IS DISTINCT FROM r.updated_at THEN 'updated_at' END,
    CASE WHEN v.user_id IS DISTINCT FROM r.user_id THEN 'user_id' END,
    CASE WHEN v.product_id IS DISTINCT FROM r.product_id THEN 'product_id' END,
    CASE WHEN v.interest_rate IS DISTINCT FROM r.interest_rate THEN 'interest_rate' END,
    CASE WHEN v.amount IS DISTINCT FROM r.amount THEN 'amount' END,
    CASE WHEN v.interest IS DISTINCT FROM r.interest THEN 'interest' END,
    CASE WHEN v.duration IS DISTINCT FROM r.duration THEN 'duration' END,
    CASE WHEN v.first_due_date IS DISTINCT FROM r.first_due_date THEN 'first_due_date' END,
    CASE WHEN v.last_due_date IS DISTINCT FROM r.last_due_date THEN 'last_due_date' END,
    CASE WHEN v.is_paid_off IS DISTINCT FROM r.is_paid_off THEN 'is_paid_off' END,
    CASE WHEN v.note IS DISTINCT FROM r.note THEN 'note' END], lambda x: x IS NOT NULL) AS differs
  FROM v FULL JOIN r ON v.id = r.id
)
SELECT id, version, valid_from, valid_to, op, created_at, updated_at, user_id, product_id, interest_rate, amount, interest, duration, first_due_date, last_due_date, is_paid_off, note,
  CASE WHEN NOT in_replica THEN 'version_only' WHEN NOT in_history THEN 'replica_only'
       WHEN len(differs) > 0 THEN 'changed' ELSE 'match' END AS status,
  CASE WHEN in_replica AND in_history THEN differs ELSE [] END AS differing
FROM j
