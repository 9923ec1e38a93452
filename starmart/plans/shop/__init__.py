"""Web shop pipeline: paginated JSON to dated snapshots, an order line star schema and two marts."""
