-- uses: answered_calls, last_snapshots
SELECT ts::DATE AS call_day, p, purchased_within_session AS y
FROM answered_calls JOIN last_snapshots USING (session_id)
