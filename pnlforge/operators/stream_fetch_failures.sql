-- Final state of the streamed list of failed latest fetches.
SELECT tenant, source, load_day, attempts, http_status, error FROM {{latest_fetch_outcome}} WHERE NOT ok
