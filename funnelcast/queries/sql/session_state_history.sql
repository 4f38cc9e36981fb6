-- uses: funnel_states
SELECT * EXCLUDE (line_up, run, event_type, n_events) FROM funnel_states WHERE line_up = 'event_time'
