SELECT * EXCLUDE (snapshot_date) FROM lake_orders
WHERE snapshot_date = (SELECT max(snapshot_date) FROM lake_orders)
