SELECT kind AS set_name, bib_id, control_number, count(DISTINCT holding_id) AS n_holdings
FROM titles JOIN holdings USING (bib_id)
WHERE suppressed IS NOT TRUE AND kind IN ('physical', 'electronic')
GROUP BY ALL
