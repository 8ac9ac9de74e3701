-- Lines landed more than once.
SELECT rrd_id, any_value(tenant) AS tenant, any_value(load_day) AS load_day, count(*) AS copies
FROM ledger_lines GROUP BY rrd_id HAVING count(*) > 1
